SELECT log_partition, log_offset, kind AS route, alarm, false AS is_delete, pv
FROM keyed WHERE kind IS NOT NULL
UNION ALL
SELECT log_partition, log_offset,
       lag(kind) OVER (PARTITION BY log_partition, alarm ORDER BY log_offset) AS earlier,
       alarm, true, NULL
FROM keyed
QUALIFY earlier IS NOT NULL AND earlier IS DISTINCT FROM kind
