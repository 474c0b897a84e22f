SELECT command_key, arg_min(w.command_value, alarm) AS command_value
FROM wanted w LEFT JOIN deployed d USING (command_key)
GROUP BY command_key
HAVING bool_and(w.command_value IS DISTINCT FROM d.command_value)
UNION ALL
SELECT command_key, NULL
FROM deployed ANTI JOIN wanted USING (command_key)
WHERE command_value IS NOT NULL
  AND starts_with(command_key, '{"topic":"alarm-activations","channel":"')
