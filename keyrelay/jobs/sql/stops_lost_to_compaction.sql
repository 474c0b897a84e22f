WITH around AS (
  SELECT log_partition, alarm,
         arg_max(is_stop, log_offset) FILTER (log_offset < next_offset) AS was_stopped,
         arg_min({is_stop: is_stop, channel: channel, log_offset: log_offset}, log_offset)
           FILTER (log_offset >= next_offset) AS unread
  FROM commands JOIN positions USING (log_partition)
  WHERE group_name = 'translator'
  GROUP BY ALL
), survivors AS (
  SELECT * FROM keyed QUALIFY log_offset = max(log_offset) OVER (PARTITION BY log_partition, alarm)
)
SELECT log_partition, alarm, unread.channel, unread.log_offset AS stop_offset
FROM around JOIN survivors s USING (log_partition, alarm)
WHERE NOT was_stopped AND unread.is_stop
  AND NOT s.is_tombstone AND s.channel IS DISTINCT FROM unread.channel
