{measured},
directions AS (SELECT monitor_code FROM labels WHERE lower(trim(unit)) IN ('deg', 'grados'))
SELECT w.station_id, w.monitor_code AS direction_code, o.monitor_code,
       CAST(floor(((w.value + 11.25) % 360) / 22.5) AS INTEGER) AS sector, count(*) AS readings, avg(o.value) AS mean, max(o.value) AS max
FROM measured w JOIN measured o ON o.station_id = w.station_id AND o.timestamp = w.timestamp
WHERE w.monitor_code IN (FROM directions) AND o.monitor_code NOT IN (FROM directions) AND w.value BETWEEN 0 AND 360
GROUP BY ALL
