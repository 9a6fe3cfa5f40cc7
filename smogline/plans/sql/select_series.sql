{view}
, pick AS (SELECT min(station_name) AS s, min(monitor_name) AS m FROM v)
SELECT id, timestamp, value, monitor_code, unit FROM v, pick WHERE station_name = s AND monitor_name = m
