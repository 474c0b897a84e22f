SELECT span_start, count(*) AS records, sum(size)::BIGINT AS total_bytes,
       count(*) FILTER (is_superseded) AS superseded_records,
       coalesce(sum(size) FILTER (is_superseded), 0)::BIGINT AS superseded_bytes,
       superseded_bytes * 10 > total_bytes AS is_due
FROM (
  SELECT to_timestamp(floor(epoch(log_time) / 300) * 300) AS span_start,
         strlen(concat(command_key, command_value)) AS size,
         log_offset < max(log_offset) OVER (PARTITION BY command_key) AS is_superseded
  FROM logged
)
GROUP BY span_start
