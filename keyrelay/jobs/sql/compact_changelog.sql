SELECT command_key, command_value, log_offset, log_time
FROM deployed
WHERE command_value IS NOT NULL
