SELECT log_partition, log_offset, raw_key AS command_key, raw_value AS command_value,
       raw_key <> c.command_key OR raw_value IS DISTINCT FROM c.command_value AS needs_escaping
FROM (
  SELECT *, '{"topic":"alarm-activations","channel":"' || channel || '"}' AS raw_key,
         CASE WHEN NOT is_stop THEN '{"mask":"a","outkey":"' || alarm || '"}' END AS raw_value
  FROM commands
) c
