SELECT log_partition, log_offset, command_key, command_value,
       CAST(1 + 3 * (log_offset - low) // (high - low + 1) AS INTEGER) AS run_no
FROM commands
JOIN (
  SELECT log_partition, min(log_offset)::HUGEINT AS low, max(log_offset)::HUGEINT AS high
  FROM registrations GROUP BY ALL
) USING (log_partition)
