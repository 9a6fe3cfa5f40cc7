-- shared: readings of type Average with a finite value, and the first stored label of each code
WITH measured AS (
  SELECT id, station_id, monitor_code, timestamp, value, date_trunc('hour', timestamp) AS hour FROM measurements
  WHERE report_type = 'Average' AND station_id IS NOT NULL AND monitor_code IS NOT NULL AND isfinite(value) AND value > -9999
),
labels AS (
  SELECT monitor_code, monitor_name, unit FROM monitors QUALIFY row_number() OVER (PARTITION BY monitor_code ORDER BY monitor_id) = 1
)
