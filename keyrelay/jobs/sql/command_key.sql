SELECT log_partition, log_offset, channel, command_key FROM commands
