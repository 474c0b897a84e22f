SELECT log_partition, log_offset, alarm, channel, is_stop, false AS from_backup FROM commands
UNION ALL
SELECT log_partition, log_offset, alarm, backed_up, true, true
FROM (SELECT * FROM keyed ANTI JOIN commands USING (log_partition, log_offset) WHERE is_tombstone)
JOIN (
  SELECT log_partition, alarm,
         arg_max(coalesce(registration.source.pv, 'null'), log_offset) AS backed_up
  FROM state_backup GROUP BY ALL
) USING (log_partition, alarm)
