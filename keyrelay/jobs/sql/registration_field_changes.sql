WITH fields AS (
  SELECT *, unnest(['kind', 'pv', 'action', 'location', 'screencommand']) AS field_name,
         unnest([kind, pv, action, to_json(location)::VARCHAR, screencommand]) AS exact,
         unnest([kind, pv, action,
                 CASE WHEN location IS NOT NULL
                      THEN coalesce(array_to_string(location, ','), '') END,
                 screencommand]) AS shown
  FROM keyed
)
SELECT log_partition, log_offset, field_name, alarm, lag(shown) OVER in_order AS old_value,
       shown AS new_value, coalesce(text, 'unknown') AS editor
FROM fields
LEFT JOIN header_texts ON bytes = list_filter(headers, lambda h: h.key = 'user')[-1].value
WINDOW in_order AS (PARTITION BY log_partition, alarm, field_name ORDER BY log_offset)
QUALIFY NOT is_tombstone AND NOT lag(is_tombstone) OVER in_order
    AND exact IS DISTINCT FROM lag(exact) OVER in_order
