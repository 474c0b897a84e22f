SELECT log_partition, log_offset, alarm, kind, pv, action, location, screencommand
FROM records
WHERE kind = 'EPICSSource'
