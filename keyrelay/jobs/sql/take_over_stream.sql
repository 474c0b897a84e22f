SELECT log_partition, log_offset, command_key, command_value,
       CASE WHEN command_value IS NOT NULL THEN NULL
            WHEN start_offset IS NULL THEN 'backup'
            WHEN start_offset < next_offset THEN 'log'
            ELSE 'stream' END AS learned_from
FROM (
  SELECT log_partition, log_offset, command_key, command_value, start_offset FROM commands
  UNION ALL
  SELECT log_partition, log_offset,
         '{"topic":"alarm-activations","channel":' || to_json(backed_up) || '}', NULL, NULL
  FROM (SELECT * FROM keyed ANTI JOIN commands USING (log_partition, log_offset) WHERE is_tombstone)
  JOIN (
    SELECT log_partition, alarm,
           arg_max(coalesce(registration.source.pv, 'null'), log_offset) AS backed_up
    FROM state_backup GROUP BY ALL
  ) USING (log_partition, alarm)
)
LEFT JOIN (SELECT * FROM positions WHERE group_name = 'translator') USING (log_partition)
WHERE next_offset IS NULL OR log_offset >= next_offset
