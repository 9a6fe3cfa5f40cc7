SELECT (SELECT count(*) FROM measurements) AS total_measurements, (SELECT count(*) FROM stations) AS total_stations,
       (SELECT count(*) FROM monitors) AS total_monitors, (SELECT min(timestamp) FROM measurements) AS first_date,
       (SELECT max(timestamp) FROM measurements) AS last_date
