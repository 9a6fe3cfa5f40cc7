SELECT count(*) AS total_measurements, count(DISTINCT station_id) AS total_stations,
       count(DISTINCT monitor_code) AS total_monitors, min(timestamp) AS first_date, max(timestamp) AS last_date,
       CAST(floor((epoch(max(timestamp)) - epoch(min(timestamp))) / 86400) AS BIGINT) AS days_of_data
FROM measurements WHERE value IS NOT NULL
