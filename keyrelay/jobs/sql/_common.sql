-- Definitions that the queries in this folder share.
WITH records AS (
  SELECT DISTINCT log_partition, log_offset, log_time, alarm,
         registration IS NULL AS is_tombstone,
         registration.source.kind AS kind, registration.source.pv AS pv,
         registration.action AS action, registration.location AS location,
         registration.screencommand AS screencommand, headers,
         CASE WHEN kind = 'EPICSSource' THEN coalesce(pv, 'null') END AS channel
  FROM registrations
), keyed AS (
  SELECT * FROM records WHERE alarm IS NOT NULL
), last_records AS (
  SELECT * FROM (
    SELECT * FROM keyed
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY alarm, log_partition)
  ) QUALIFY row_number() OVER (PARTITION BY alarm ORDER BY log_time DESC, log_partition DESC) = 1
), wanted AS (
  SELECT *,
         '{"topic":"alarm-activations","channel":' || to_json(channel) || '}' AS command_key,
         '{"mask":"a","outkey":' || to_json(alarm) || '}' AS command_value
  FROM last_records WHERE channel IS NOT NULL
), commands AS (
  SELECT r.log_partition, r.log_offset, r.log_time, r.alarm, s.channel, r.is_tombstone AS is_stop,
         s.log_offset AS start_offset, s.log_time AS started_at, s.action AS start_action,
         '{"topic":"alarm-activations","channel":' || to_json(s.channel) || '}' AS command_key,
         CASE WHEN NOT r.is_tombstone
              THEN '{"mask":"a","outkey":' || to_json(r.alarm) || '}' END AS command_value
  FROM (SELECT * FROM keyed WHERE is_tombstone OR channel IS NOT NULL) r
  ASOF JOIN (SELECT * FROM keyed WHERE channel IS NOT NULL) s
    ON r.log_partition = s.log_partition AND r.alarm = s.alarm AND r.log_offset >= s.log_offset
), last_commands AS (
  SELECT * FROM (
    SELECT * FROM commands
    QUALIFY log_offset = max(log_offset) OVER (PARTITION BY channel, log_partition)
  ) QUALIFY row_number() OVER (PARTITION BY channel ORDER BY log_time DESC, log_partition DESC) = 1
), logged AS (
  SELECT DISTINCT * FROM command_log
), deployed AS (
  SELECT * FROM logged QUALIFY log_offset = max(log_offset) OVER (PARTITION BY command_key)
), entries AS (
  SELECT DISTINCT * FROM metadata_log
), positions AS (
  SELECT group_name, log_partition, arg_max(next_offset, commit_offset) AS next_offset
  FROM consumer_commits GROUP BY ALL
), header_texts AS (
  -- The pattern cuts the bytes into UTF-8 sequences, whole or broken off. Broken ones read U+FFFD.
  SELECT bytes, coalesce(array_to_string(list_transform(
           regexp_extract_all(hex(bytes),
             '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9A-CEF][89AB].)([89AB].)?'
             || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..'),
           lambda part: coalesce(try(decode(unhex(part))), chr(65533))), ''), '') AS text
  FROM (
    SELECT DISTINCT header.value AS bytes
    FROM (SELECT unnest(headers) AS header FROM registrations
          UNION ALL SELECT unnest(headers) FROM command_log)
  )
)
