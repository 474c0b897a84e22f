SELECT log_partition, log_offset, alarm, channel, is_stop FROM commands
