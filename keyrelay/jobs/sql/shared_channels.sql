SELECT alarm, channel, count(*) OVER (PARTITION BY channel) AS sharers,
       first_value(alarm) OVER (
         PARTITION BY channel ORDER BY is_head DESC, log_time DESC, log_partition DESC
       ) AS newest_alarm
FROM (
  SELECT *, log_offset = max(log_offset) OVER (PARTITION BY channel, log_partition) AS is_head
  FROM wanted
)
QUALIFY sharers >= 2
