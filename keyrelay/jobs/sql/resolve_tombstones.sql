SELECT log_partition, log_offset, alarm, channel, start_offset, started_at,
       row_number() OVER (PARTITION BY log_partition, start_offset ORDER BY log_offset) AS stop_no
FROM commands
WHERE is_stop
