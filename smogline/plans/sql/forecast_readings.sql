{measured},
hours AS (SELECT station_id, monitor_code, hour, avg(value) AS value FROM measured GROUP BY ALL),
ends AS (SELECT station_id, monitor_code, max(hour) AS last FROM hours GROUP BY ALL
         HAVING min(hour) <= max(hour) - INTERVAL 47 HOUR - INTERVAL 168 HOUR),
parts AS (SELECT station_id, monitor_code, 'test' AS part, last - INTERVAL 47 HOUR AS start FROM ends
          UNION ALL SELECT station_id, monitor_code, 'next', last + INTERVAL 1 HOUR FROM ends),
past AS (SELECT * FROM parts JOIN hours USING (station_id, monitor_code) WHERE hour < start),
usual AS (SELECT station_id, monitor_code, part, hour(hour) AS clock, median(value) AS usual FROM past
          WHERE hour >= start - INTERVAL 56 DAY GROUP BY ALL),
level AS (SELECT station_id, monitor_code, part, median(value) AS level FROM past GROUP BY ALL),
ahead AS (SELECT station_id, monitor_code, part, unnest(range(start, start + INTERVAL 48 HOUR, INTERVAL 1 HOUR)) AS hour FROM parts)
SELECT station_id, monitor_code, part, hour, value, coalesce(usual, level) AS forecast
FROM ahead JOIN level USING (station_id, monitor_code, part) LEFT JOIN hours USING (station_id, monitor_code, hour)
LEFT JOIN usual ON usual.station_id = ahead.station_id AND usual.monitor_code = ahead.monitor_code AND usual.part = ahead.part AND clock = hour(ahead.hour)
