WITH paused AS (
  SELECT *, epoch_us(log_time) - epoch_us(lag(log_time) OVER (PARTITION BY alarm ORDER BY log_time))
            > 600000000 AS after_pause
  FROM keyed
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY alarm ORDER BY log_time) AS burst
  FROM paused
)
SELECT alarm, min(log_time) AS first_at, max(log_time) AS last_at,
       count(*) FILTER (NOT is_tombstone) AS upserts, count(*) FILTER (is_tombstone) AS tombstones
FROM numbered
GROUP BY alarm, burst
HAVING upserts >= 2 AND tombstones >= 2
