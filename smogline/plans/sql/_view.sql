-- shared: the enriched view (facts with a value, left-joined to names)
WITH v AS (
  SELECT m.id, m.timestamp, m.value, m.station_id, s.station_name, m.monitor_code, mo.monitor_name, mo.unit,
         m.report_type
  FROM measurements m
  LEFT JOIN stations s ON s.station_id = m.station_id
  LEFT JOIN monitors mo ON mo.monitor_code = m.monitor_code
  WHERE m.value IS NOT NULL
)
