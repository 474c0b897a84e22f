SELECT log_partition, log_offset, command_key, command_value FROM commands
