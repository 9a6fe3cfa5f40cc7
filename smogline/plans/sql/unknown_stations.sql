WITH rs AS (SELECT DISTINCT run_id, unnest(stations) AS station_id FROM run_settings)
SELECT run_id, station_id FROM rs
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_catalog)
