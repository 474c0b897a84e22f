SELECT log_offset, log_time, command_key, command_value
FROM logged
QUALIFY command_value IS DISTINCT FROM
        lag(command_value) OVER (PARTITION BY command_key ORDER BY log_offset)
