SELECT log_partition, log_offset, alarm, channel FROM records
