SELECT log_partition, log_offset,
       row_number() OVER (PARTITION BY log_partition ORDER BY log_offset) AS replay_no,
       entry_key, metadata IS NULL AS is_tombstone, metadata.name, metadata.category,
       metadata.doc_url, metadata.type.kind, metadata.type.pv, metadata.type.jar_path,
       metadata.location, metadata.screen_path
FROM entries
