{measured},
expected AS (SELECT *, count(*) OVER slot AS n, median(value) OVER slot AS expected FROM measured
             WINDOW slot AS (PARTITION BY station_id, monitor_code, isodow(timestamp), hour(timestamp))),
spread AS (SELECT *, median(abs(value - expected)) OVER (PARTITION BY station_id, monitor_code, isodow(timestamp), hour(timestamp)) AS spread FROM expected)
SELECT id, station_id, monitor_code, timestamp, value, expected, spread, abs(value - expected) / spread AS score
FROM spread WHERE n >= 8 AND spread > 0 AND abs(value - expected) / spread > 8.000001
