SELECT command_key, command_value, 'kept' AS origin
FROM deployed ANTI JOIN commands USING (command_key)
WHERE command_value IS NOT NULL
UNION ALL
SELECT command_key, c.command_value, if(d.command_value IS NULL, 'inserted', 'updated')
FROM last_commands c LEFT JOIN deployed d USING (command_key)
WHERE NOT is_stop
