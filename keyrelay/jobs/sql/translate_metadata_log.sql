SELECT log_partition, log_offset,
       '{"topic":"alarm-activations","channel":' || to_json(channel) || '}' AS command_key,
       CASE WHEN metadata IS NOT NULL
            THEN '{"mask":"a","outkey":' || to_json(entry_key) || '}' END AS command_value
FROM (
  SELECT *, last_value(
              if(metadata IS NULL, NULL, coalesce(metadata.type.pv, 'null')) IGNORE NULLS
            ) OVER (PARTITION BY log_partition, entry_key ORDER BY log_offset) AS channel
  FROM entries
  WHERE entry_key IS NOT NULL AND (metadata IS NULL OR metadata.type.kind = 'NativeAlarm')
)
WHERE channel IS NOT NULL
