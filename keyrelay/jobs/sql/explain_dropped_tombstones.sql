SELECT log_partition, log_offset, alarm,
       CASE WHEN alarm IS NULL THEN 'null_alarm'
            WHEN EXISTS (FROM state_backup b
                         WHERE b.alarm = t.alarm AND b.log_partition = t.log_partition)
              THEN 'in_backup'
            WHEN EXISTS (FROM keyed k WHERE k.alarm = t.alarm AND k.kind = 'EPICSSource'
                         AND k.log_partition <> t.log_partition)
              THEN 'other_partition'
            WHEN EXISTS (FROM keyed k WHERE k.alarm = t.alarm AND NOT k.is_tombstone
                         AND k.log_partition = t.log_partition AND k.log_offset < t.log_offset)
              THEN 'other_source'
            ELSE 'not_registered' END AS reason
FROM (SELECT * FROM records ANTI JOIN commands USING (log_partition, log_offset)) t
WHERE is_tombstone
