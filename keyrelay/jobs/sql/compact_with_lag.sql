SELECT * FROM (
  SELECT log_offset, log_time, command_key, command_value,
         log_time < max(log_time) OVER () - to_seconds(300) AS is_old
  FROM logged
)
QUALIFY NOT is_old OR log_offset = max(log_offset) OVER (PARTITION BY command_key, is_old)
