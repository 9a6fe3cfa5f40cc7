{view}
SELECT id, timestamp, value, station_id, station_name, monitor_code, monitor_name, unit FROM v
