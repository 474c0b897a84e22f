SELECT log_partition, log_offset, alarm, channel, false AS is_stop
FROM keyed WHERE channel IS NOT NULL
UNION ALL
SELECT log_partition, log_offset, alarm,
       lag(channel) OVER (PARTITION BY log_partition, alarm ORDER BY log_offset) AS earlier, true
FROM keyed
QUALIFY earlier IS NOT NULL AND earlier IS DISTINCT FROM channel
