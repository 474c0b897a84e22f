SELECT log_partition, log_offset, problem, alarm
FROM (
  SELECT log_partition, log_offset, alarm, unnest([
    CASE WHEN alarm IS NULL THEN 'null_alarm' END,
    CASE WHEN NOT is_tombstone AND kind IS NULL THEN 'no_kind' END,
    CASE WHEN channel IS NULL THEN NULL
         WHEN pv IS NULL THEN 'null_pv'
         WHEN regexp_full_match(pv, ' *') THEN 'blank_pv'
         WHEN pv LIKE ' %' OR pv LIKE '% ' THEN 'padded_pv' END,
    CASE WHEN channel IS NOT NULL AND to_json(pv)::VARCHAR <> '"' || pv || '"' THEN 'unsafe_pv' END,
    CASE WHEN channel IS NOT NULL AND to_json(alarm)::VARCHAR <> '"' || alarm || '"'
         THEN 'unsafe_alarm' END
  ]) AS problem
  FROM records
)
WHERE problem IS NOT NULL
