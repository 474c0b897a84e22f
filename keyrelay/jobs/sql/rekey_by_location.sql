WITH pairs AS (
  SELECT *, lag(location) OVER (PARTITION BY log_partition, alarm ORDER BY log_offset) AS earlier
  FROM keyed
), places AS (
  SELECT *, unnest(list_concat(location, earlier)) AS place FROM pairs
)
SELECT DISTINCT log_partition, log_offset, place AS location, alarm,
       list_contains(places.location, place) IS NOT TRUE AS is_delete,
       if(is_delete, NULL, action) AS action
FROM places
WHERE place IS NOT NULL
