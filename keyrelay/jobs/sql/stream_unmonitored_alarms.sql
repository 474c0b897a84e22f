SELECT alarm, channel,
       CASE WHEN d.log_offset IS NULL THEN 'never_started'
            WHEN d.command_value IS NULL THEN 'stopped' ELSE 'other_value' END AS reason,
       d.command_value AS deployed_value
FROM wanted w LEFT JOIN deployed d USING (command_key)
WHERE w.command_value IS DISTINCT FROM d.command_value
