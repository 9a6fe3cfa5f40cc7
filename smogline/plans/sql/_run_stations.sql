-- shared: distinct known stations of each run, with catalog name and monitors
WITH rs AS (SELECT DISTINCT run_id, unnest(stations) AS station_id FROM run_settings),
sel AS (SELECT rs.run_id, rs.station_id, coalesce(c.station_name, '') AS station_name, c.monitors
        FROM rs JOIN station_catalog c ON c.station_id = rs.station_id WHERE rs.station_id IS NOT NULL)
