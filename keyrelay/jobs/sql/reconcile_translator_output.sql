WITH carried AS (
  SELECT *, last_value(started IGNORE NULLS) OVER (
              PARTITION BY log_partition, alarm ORDER BY log_offset
            ) AS channel
  FROM (
    SELECT DISTINCT log_partition, log_offset, log_time, alarm,
           CASE WHEN registration IS NOT NULL
                THEN coalesce(registration.source.pv, 'null') END AS started
    FROM translator_input
    WHERE alarm IS NOT NULL AND (registration IS NULL OR registration.source.kind = 'EPICSSource')
  )
), due AS (
  SELECT *, '{"topic":"alarm-activations","channel":"' || channel || '"}' AS command_key,
         CASE WHEN started IS NOT NULL THEN '{"mask":"a","outkey":"' || alarm || '"}' END AS command_value
  FROM carried WHERE channel IS NOT NULL
), sent AS (
  SELECT DISTINCT log_offset, command_key, command_value FROM translator_output
), per_value AS (
  SELECT command_key, count_if(is_due) AS due_count, count_if(NOT is_due) AS sent_count
  FROM (SELECT command_key, command_value, true AS is_due FROM due
        UNION ALL SELECT command_key, command_value, false FROM sent)
  GROUP BY command_key, command_value
)
SELECT *, expected_value IS NOT DISTINCT FROM written_value AS same_state
FROM (
  SELECT command_key, sum(due_count)::BIGINT AS expected, sum(sent_count)::BIGINT AS written,
         sum(greatest(due_count - sent_count, 0))::BIGINT AS missing,
         sum(greatest(sent_count - due_count, 0))::BIGINT AS surplus
  FROM per_value GROUP BY ALL
)
LEFT JOIN (
  SELECT command_key, command_value AS expected_value
  FROM (SELECT * FROM due
        QUALIFY log_offset = max(log_offset) OVER (PARTITION BY command_key, log_partition))
  QUALIFY row_number() OVER (PARTITION BY command_key ORDER BY log_time DESC, log_partition DESC) = 1
) USING (command_key)
LEFT JOIN (
  SELECT command_key, command_value AS written_value
  FROM sent QUALIFY log_offset = max(log_offset) OVER (PARTITION BY command_key)
) USING (command_key)
