SELECT channel,
       CASE WHEN alarm IS NULL THEN 'missing'
            WHEN wanting IS NULL THEN 'orphaned' ELSE 'wrong_alarm' END AS drift,
       alarm AS monitored_alarm, coalesce(len(wanting), 0) AS wanted_by
FROM (SELECT channel, alarm FROM last_commands WHERE NOT is_stop)
FULL JOIN (SELECT channel, list(alarm) AS wanting FROM wanted GROUP BY channel) USING (channel)
WHERE list_contains(wanting, alarm) IS NOT TRUE
