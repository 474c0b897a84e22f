SELECT alarm, any_value(log_partition) AS log_partition, max(log_offset) AS tombstone_offset,
       arg_max(log_time, log_offset) AS deleted_at, count(*) AS records_removed
FROM keyed
GROUP BY alarm
HAVING count(DISTINCT keyed.log_partition) = 1 AND arg_max(is_tombstone, log_offset)
   AND deleted_at < (SELECT max(log_time) FROM records) - to_hours(24)
