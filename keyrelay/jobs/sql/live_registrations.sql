SELECT alarm, log_partition, log_offset, log_time, kind, pv, action, location, screencommand
FROM last_records
WHERE NOT is_tombstone
