{view}
SELECT station_name, monitor_name, count(DISTINCT report_type) AS report_types, count(DISTINCT station_id) AS station_ids,
       count(*) AS rows
FROM v GROUP BY ALL
HAVING count(DISTINCT report_type) > 1 OR count(DISTINCT station_id) > 1
