SELECT log_day, count(*) FILTER (step = 1) AS opened, count(*) FILTER (step = -1) AS closed,
       CAST(sum(sum(step)) OVER (ORDER BY log_day) AS BIGINT) AS monitored
FROM (
  SELECT timezone('UTC', max(log_time) OVER in_order)::DATE AS log_day,
         (command_value IS NOT NULL)::INT - (lag(command_value) OVER in_order IS NOT NULL)::INT
           AS step
  FROM logged
  WINDOW in_order AS (PARTITION BY command_key ORDER BY log_offset)
)
GROUP BY log_day
