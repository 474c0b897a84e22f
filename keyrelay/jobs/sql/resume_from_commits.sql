SELECT log_partition, log_offset, alarm, channel, is_stop
FROM commands
LEFT JOIN (SELECT * FROM positions WHERE group_name = 'translator') USING (log_partition)
WHERE next_offset IS NULL OR log_offset >= next_offset
