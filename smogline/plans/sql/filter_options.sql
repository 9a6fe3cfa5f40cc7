{view}
, o AS (SELECT DISTINCT 'station' AS dimension, station_name AS option FROM v WHERE station_name IS NOT NULL
        UNION SELECT DISTINCT 'monitor', monitor_name FROM v WHERE monitor_name IS NOT NULL)
SELECT dimension, option, CAST(row_number() OVER (PARTITION BY dimension ORDER BY option) AS INTEGER) AS position,
       row_number() OVER (PARTITION BY dimension ORDER BY option) = 1 AS is_default
FROM o
