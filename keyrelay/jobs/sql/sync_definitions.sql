WITH defined AS (
  SELECT alarm, registration.source.kind, registration.source.pv, registration.action,
         registration.location, registration.screencommand
  FROM alarm_definitions
  WHERE alarm IS NOT NULL
  QUALIFY definition_id = max(definition_id) OVER (PARTITION BY alarm) AND registration IS NOT NULL
)
SELECT coalesce(d.alarm, l.alarm) AS alarm,
       CASE WHEN d.alarm IS NULL THEN 'delete'
            WHEN l.alarm IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       d.kind, d.pv, d.action, d.location, d.screencommand
FROM defined d FULL JOIN (SELECT * FROM last_records WHERE NOT is_tombstone) l ON d.alarm = l.alarm
WHERE (d.alarm, d.kind, d.pv, d.action, d.location, d.screencommand) IS DISTINCT FROM
      (l.alarm, l.kind, l.pv, l.action, l.location, l.screencommand)
