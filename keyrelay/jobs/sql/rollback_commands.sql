WITH past AS (
  SELECT * FROM logged
  WHERE log_offset < (
    SELECT min(log_offset) FROM logged
    WHERE log_time >= (SELECT max(log_time) FROM logged) - to_hours(168)
  )
  QUALIFY log_offset = max(log_offset) OVER (PARTITION BY command_key)
)
SELECT command_key, p.command_value, d.command_value AS current_value
FROM deployed d LEFT JOIN past p USING (command_key)
WHERE p.command_value IS DISTINCT FROM d.command_value
