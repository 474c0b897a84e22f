WITH framed AS (
  SELECT log_time,
         CASE WHEN hex(raw_value) LIKE '00________%'
              THEN CAST('0x' || hex(raw_value)[3:10] AS BIGINT) END AS schema_id,
         raw_key IS NOT NULL
           AND log_offset = max(log_offset) OVER (PARTITION BY log_partition, raw_key) AS is_live
  FROM (SELECT DISTINCT * FROM wire_records)
)
SELECT schema_id, subject, schema_version, count(log_time) AS records,
       count(*) FILTER (is_live) AS live_records, max(log_time) AS last_written_at
FROM (SELECT * FROM framed WHERE schema_id IS NOT NULL) FULL JOIN schema_versions USING (schema_id)
GROUP BY ALL
