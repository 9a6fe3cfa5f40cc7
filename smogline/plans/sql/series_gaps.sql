WITH h AS (SELECT DISTINCT station_id, monitor_code, timestamp FROM measurements WHERE report_type = 'Average'),
l AS (SELECT *, lag(timestamp) OVER (PARTITION BY station_id, monitor_code ORDER BY timestamp) AS prev FROM h)
SELECT station_id, monitor_code, prev + INTERVAL 1 HOUR AS gap_start, timestamp - INTERVAL 1 HOUR AS gap_end,
       CAST((epoch(timestamp) - epoch(prev)) / 3600 - 1 AS BIGINT) AS missing_hours
FROM l WHERE (epoch(timestamp) - epoch(prev)) / 3600 > 1
