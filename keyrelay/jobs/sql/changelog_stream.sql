SELECT log_partition, log_offset, log_time, timezone('UTC', log_time)::DATE AS log_day, alarm,
       is_tombstone, kind, pv, action, location, screencommand,
       coalesce(len(headers), 0)::INTEGER AS header_count
FROM records
