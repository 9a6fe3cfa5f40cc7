WITH req AS (SELECT DISTINCT station_id, unnest(monitors) AS monitor_code FROM station_catalog),
rec AS (SELECT station_id, monitor_code, count(*) AS received_rows, count(value) AS non_null_rows
        FROM measurements GROUP BY ALL)
SELECT coalesce(req.station_id, rec.station_id) AS station_id, coalesce(req.monitor_code, rec.monitor_code) AS monitor_code,
       req.station_id IS NOT NULL AS requested, coalesce(received_rows, 0) AS received_rows,
       coalesce(non_null_rows, 0) AS non_null_rows
FROM req FULL OUTER JOIN rec ON req.station_id = rec.station_id AND req.monitor_code = rec.monitor_code
