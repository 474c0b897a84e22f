SELECT log_partition, log_offset, TIMESTAMPTZ '2025-05-01 00:00:00+00' AS stamped_at FROM commands
