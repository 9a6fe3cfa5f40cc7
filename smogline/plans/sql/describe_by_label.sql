{view}
, g AS (SELECT monitor_name, count(DISTINCT station_id) AS stations, count(value) AS n, avg(value) AS mean,
               stddev_samp(value) AS std, min(value) AS mn, max(value) AS mx, median(value) AS med,
               list_sort(list(value)) AS vs
        FROM v GROUP BY monitor_name)
SELECT monitor_name, stations, n AS count, mean, std, mn AS min,
       vs[CAST(floor((n - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25, med AS median,
       vs[CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75, mx AS max
FROM g
