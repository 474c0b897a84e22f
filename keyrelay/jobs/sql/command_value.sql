SELECT log_partition, log_offset, alarm, command_value FROM commands
