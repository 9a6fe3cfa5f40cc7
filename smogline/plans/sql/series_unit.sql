{view}
, r AS (SELECT station_name, monitor_name, unit,
               row_number() OVER (PARTITION BY station_name, monitor_name ORDER BY timestamp, monitor_code) AS rn
        FROM v)
SELECT station_name, monitor_name, coalesce(unit, '') AS unit FROM r WHERE rn = 1
