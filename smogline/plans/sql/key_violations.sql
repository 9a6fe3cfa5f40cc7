SELECT 'stations' AS table_name, 'primary_key' AS rule, CAST(count(*) - count(DISTINCT (station_id,)) AS BIGINT) AS violations FROM stations
UNION ALL SELECT 'monitors', 'primary_key', count(*) - count(DISTINCT (monitor_id,)) FROM monitors
UNION ALL SELECT 'monitors', 'unique_code', count(*) - count(DISTINCT (monitor_code,)) FROM monitors
UNION ALL SELECT 'measurements', 'primary_key', count(*) - count(DISTINCT (id,)) FROM measurements
UNION ALL SELECT 'measurements', 'natural_key', count(*) - count(DISTINCT (station_id, monitor_code, timestamp, report_type)) FROM measurements
UNION ALL SELECT 'measurements', 'timestamp_not_null', count(*) FILTER (WHERE timestamp IS NULL) FROM measurements
