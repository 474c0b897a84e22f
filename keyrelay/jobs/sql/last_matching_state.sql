SELECT log_partition, alarm, log_offset, pv, action, location, screencommand,
       log_offset < max(log_offset) OVER same_key AS is_stale
FROM keyed
WINDOW same_key AS (PARTITION BY log_partition, alarm)
QUALIFY log_offset = max(log_offset) FILTER (kind = 'EPICSSource') OVER same_key
