SELECT m.station_id, any_value(s.station_name) AS station_name, count(DISTINCT m.monitor_code) AS monitors,
       count(*) AS rows, count(*) FILTER (WHERE m.value IS NULL) AS null_values,
       count(DISTINCT m.report_type) AS report_types, min(m.timestamp) AS first_ts, max(m.timestamp) AS last_ts
FROM measurements m LEFT JOIN stations s ON s.station_id = m.station_id
GROUP BY m.station_id
