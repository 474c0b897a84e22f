SELECT command_key, min(log_offset) AS start_offset,
       max(log_offset) FILTER (command_value IS NULL) AS stop_offset,
       arg_min(log_time, log_offset) AS started_at,
       max(log_time) FILTER (command_value IS NULL) AS stopped_at,
       count(command_value) AS commands,
       arg_max(command_value, log_offset) FILTER (command_value IS NOT NULL) AS final_value
FROM (
  SELECT *, count(*) FILTER (command_value IS NULL) OVER (
              PARTITION BY command_key ORDER BY log_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stops_before
  FROM logged
)
GROUP BY command_key, stops_before
HAVING count(command_value) > 0
