SELECT log_partition, log_offset, unnest([1, 2, 3]) AS header_no,
       unnest(['user', 'producer', 'host']) AS header_name,
       unnest(['svc-alarms', 'translator', 'unknown']) AS header_value
FROM commands
