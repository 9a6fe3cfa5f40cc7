{view}
SELECT count(*) AS rows, count(DISTINCT station_name) AS station_names, count(DISTINCT monitor_name) AS monitor_names,
       min(timestamp) AS first_date, max(timestamp) AS last_date
FROM v
