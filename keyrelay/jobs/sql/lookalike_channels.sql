SELECT channel, plain_name, count(*) OVER (PARTITION BY plain_name) AS spellings, alarms
FROM (
  SELECT pv AS channel, count(*) AS alarms,
         translate(trim(pv, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
           AS plain_name
  FROM wanted WHERE pv IS NOT NULL GROUP BY pv
)
QUALIFY spellings >= 2
