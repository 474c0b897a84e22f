SELECT channel, alarm, log_partition, log_offset FROM last_commands WHERE NOT is_stop
