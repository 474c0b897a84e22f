SELECT log_partition, log_offset, metadata.name AS alarm, false AS is_tombstone,
       if(metadata.type.kind = 'NativeAlarm', 'EPICSSource', metadata.type.kind) AS kind,
       metadata.type.pv, if(metadata.location IS NULL, NULL, [metadata.location]) AS location,
       metadata.screen_path AS screencommand
FROM entries
WHERE entry_key IS NOT NULL AND metadata.name IS NOT NULL
UNION ALL
SELECT log_partition, log_offset,
       lag(metadata.name) OVER (PARTITION BY log_partition, entry_key ORDER BY log_offset)
         AS earlier,
       true, NULL, NULL, NULL, NULL
FROM entries
WHERE entry_key IS NOT NULL
QUALIFY earlier IS NOT NULL AND earlier IS DISTINCT FROM metadata.name
