SELECT log_partition, count(*) AS records, stored_rows - count(*) AS repeated_rows,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (is_tombstone) AS tombstones, count(*) FILTER (alarm IS NULL) AS keyless,
       count(*) FILTER (is_late) AS late_records, count(DISTINCT alarm) AS alarms,
       count(DISTINCT alarm) FILTER (is_split) AS split_alarms
FROM (
  SELECT *,
         log_time < max(log_time) OVER (PARTITION BY log_partition ORDER BY log_offset) AS is_late,
         count(DISTINCT log_partition) OVER (PARTITION BY alarm) > 1 AS is_split
  FROM records
)
JOIN (SELECT log_partition, count(*) AS stored_rows FROM registrations GROUP BY ALL)
  USING (log_partition)
GROUP BY log_partition, stored_rows
