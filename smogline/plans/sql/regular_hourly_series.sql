WITH h AS (SELECT station_id, monitor_code, date_trunc('hour', timestamp) AS hour, avg(value) AS value FROM measurements
           WHERE report_type = 'Average' AND value IS NOT NULL AND station_id IS NOT NULL AND monitor_code IS NOT NULL GROUP BY ALL),
s AS (SELECT station_id, monitor_code, min(hour) AS lo, max(hour) AS hi FROM h GROUP BY ALL),
g AS (SELECT station_id, monitor_code, unnest(range(lo, hi + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS hour FROM s),
j AS (SELECT g.*, h.value FROM g LEFT JOIN h ON g.station_id = h.station_id AND g.monitor_code = h.monitor_code AND g.hour = h.hour),
e AS (SELECT *, last_value(CASE WHEN value IS NOT NULL THEN hour END IGNORE NULLS) OVER b AS h0, last_value(value IGNORE NULLS) OVER b AS v0,
             first_value(CASE WHEN value IS NOT NULL THEN hour END IGNORE NULLS) OVER f AS h1, first_value(value IGNORE NULLS) OVER f AS v1
      FROM j WINDOW b AS (PARTITION BY station_id, monitor_code ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    f AS (PARTITION BY station_id, monitor_code ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, monitor_code, hour,
       CASE WHEN value IS NOT NULL THEN value ELSE v0 + (v1 - v0) * date_diff('hour', h0, hour) / date_diff('hour', h0, h1) END AS value,
       value IS NULL AS filled, CASE WHEN value IS NULL THEN date_diff('hour', h0, h1) - 1 ELSE 0 END AS gap_hours FROM e
