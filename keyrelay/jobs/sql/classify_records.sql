SELECT log_partition, log_offset, alarm,
       CASE WHEN is_tombstone THEN 'tombstone'
            WHEN kind = 'EPICSSource' THEN 'match' ELSE 'other' END AS record_class
FROM records
