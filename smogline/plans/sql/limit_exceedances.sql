{measured},
limits AS (SELECT monitor_code, pollutant, limit_value FROM labels
           JOIN (VALUES ('PM2.5', 15.0::DOUBLE), ('PM10', 45.0::DOUBLE)) AS p(pollutant, limit_value) ON lower(trim(monitor_name)) = lower(pollutant)),
hours AS (SELECT station_id, monitor_code, pollutant, limit_value, hour, avg(value) AS value
          FROM measured JOIN limits USING (monitor_code) WHERE value >= 0 GROUP BY ALL),
grid AS (SELECT station_id, monitor_code, pollutant, limit_value,
                unnest(range(min(hour), max(hour) + INTERVAL 24 HOUR, INTERVAL 1 HOUR)) AS hour
         FROM hours GROUP BY station_id, monitor_code, pollutant, limit_value),
means AS (SELECT g.*, avg(h.value) OVER day AS mean, count(h.value) OVER day AS n
          FROM grid g LEFT JOIN hours h USING (station_id, monitor_code, hour)
          WINDOW day AS (PARTITION BY g.station_id, g.monitor_code ORDER BY g.hour ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)),
above AS (SELECT *, hour - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY station_id, monitor_code ORDER BY hour) AS episode
          FROM means WHERE n >= 18 AND mean > limit_value + 0.000001)
SELECT station_id, monitor_code, pollutant, limit_value, min(hour) AS start_hour, max(hour) AS end_hour, count(*) AS hours, max(mean) AS peak
FROM above GROUP BY station_id, monitor_code, pollutant, limit_value, episode
