{view}
SELECT station_name, monitor_name,
       row_number() OVER (PARTITION BY station_name, monitor_name ORDER BY timestamp, monitor_code NULLS FIRST, value, id) AS seq,
       timestamp, value
FROM v
