WITH per_instant AS (
  SELECT *, (SELECT max(log_time) FROM records) - to_hours(unnest([24, 168, 672])) AS as_of
  FROM records
), kept AS (
  SELECT * FROM per_instant
  QUALIFY max(log_time) OVER (PARTITION BY as_of, log_partition ORDER BY log_offset) < as_of
), heads AS (
  SELECT * FROM kept WHERE alarm IS NOT NULL
  QUALIFY log_offset = max(log_offset) OVER (PARTITION BY as_of, alarm, log_partition)
)
SELECT as_of, alarm, log_partition, log_offset, kind, pv, action
FROM heads
QUALIFY row_number() OVER (PARTITION BY as_of, alarm ORDER BY log_time DESC, log_partition DESC) = 1
    AND NOT is_tombstone
