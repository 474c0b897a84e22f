SELECT log_name, coalesce(u.text, 'unknown') AS user_name, coalesce(p.text, 'unknown') AS producer,
       coalesce(o.text, 'unknown') AS host, count(*) AS records,
       count(*) FILTER (is_tombstone) AS deletes, count(DISTINCT alarm) AS distinct_keys,
       min(log_time) AS first_at, max(log_time) AS last_at
FROM (
  SELECT 'registrations' AS log_name, log_time, alarm, is_tombstone, headers FROM records
  UNION ALL
  SELECT 'command_log', log_time, command_key, command_value IS NULL, headers FROM logged
)
LEFT JOIN header_texts u ON u.bytes = list_filter(headers, lambda h: h.key = 'user')[-1].value
LEFT JOIN header_texts p ON p.bytes = list_filter(headers, lambda h: h.key = 'producer')[-1].value
LEFT JOIN header_texts o ON o.bytes = list_filter(headers, lambda h: h.key = 'host')[-1].value
GROUP BY ALL
