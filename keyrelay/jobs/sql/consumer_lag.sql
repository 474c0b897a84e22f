SELECT group_name, p.log_partition, next_offset, count(log_offset) AS unread,
       count(*) FILTER (is_tombstone) AS unread_tombstones,
       arg_min(log_time, log_offset) AS next_record_at
FROM positions p
LEFT JOIN records r ON r.log_partition = p.log_partition AND r.log_offset >= p.next_offset
GROUP BY ALL
