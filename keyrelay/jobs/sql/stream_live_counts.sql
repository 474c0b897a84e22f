SELECT place AS location, count(*) AS alarms, count(channel) AS channel_alarms
FROM (SELECT DISTINCT alarm, channel, unnest(location) AS place FROM last_records)
WHERE place IS NOT NULL
GROUP BY place
