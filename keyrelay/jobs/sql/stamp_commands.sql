SELECT log_partition, log_offset, is_stop, TIMESTAMPTZ '2025-05-01 00:00:00+00' AS stamped_at,
       'user=svc-alarms;producer=translator;host=unknown' AS header_text
FROM commands
