SELECT log_partition, log_offset, command_key, command_value,
       row_number() OVER (
         PARTITION BY command_key
         ORDER BY 3 * (log_offset - low) // (high - low + 1), log_partition, log_offset
       ) AS key_position
FROM commands
JOIN (
  SELECT log_partition, min(log_offset)::HUGEINT AS low, max(log_offset)::HUGEINT AS high
  FROM registrations GROUP BY ALL
) USING (log_partition)
