WITH contents AS (
  SELECT *, CASE WHEN NOT is_tombstone
                 THEN json_array(kind, pv, action, location, screencommand)::VARCHAR END AS content
  FROM keyed
), turns AS (
  SELECT * FROM contents
  QUALIFY is_tombstone OR content IS DISTINCT FROM
          lag(content) OVER (PARTITION BY log_partition, alarm ORDER BY log_offset)
)
SELECT log_partition, alarm, count(content) OVER in_order AS version_no,
       log_offset AS from_offset, lead(log_offset) OVER in_order AS to_offset,
       log_time AS valid_from, lead(log_time) OVER in_order AS valid_to,
       lead(if(is_tombstone, 'delete', 'change')) OVER in_order AS ended_by,
       kind, pv, action, location, screencommand
FROM turns
WINDOW in_order AS (PARTITION BY log_partition, alarm ORDER BY log_offset)
QUALIFY NOT is_tombstone
