SELECT to_timestamp(floor(epoch(log_time) / 300) * 300) AS span_start,
       count(command_value) AS starts, count(*) - count(command_value) AS stops,
       count(DISTINCT command_key) AS distinct_keys
FROM logged
GROUP BY span_start
