{view}
, g AS (SELECT station_name, monitor_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
               min(value) AS mn, max(value) AS mx, median(value) AS med, list_sort(list(value)) AS vs
        FROM v GROUP BY station_name, monitor_name),
d AS (SELECT station_name, monitor_name, n, mean, std, mn,
             vs[CAST(floor((n - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS q25, med,
             vs[CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS q75, mx
      FROM g)
SELECT station_name, monitor_name, position, estadistica AS "Estadistica", valor AS "Valor" FROM (
  SELECT station_name, monitor_name, 1 AS position, 'Conteo' AS estadistica, printf('%d', n) AS valor FROM d
  UNION ALL SELECT station_name, monitor_name, 2, 'Promedio', printf('%.2f', mean) FROM d
  UNION ALL SELECT station_name, monitor_name, 3, 'Desv. Estandar', CASE WHEN std IS NULL THEN NULL ELSE printf('%.2f', std) END FROM d
  UNION ALL SELECT station_name, monitor_name, 4, 'Minimo', printf('%.2f', mn) FROM d
  UNION ALL SELECT station_name, monitor_name, 5, '25%', printf('%.2f', q25) FROM d
  UNION ALL SELECT station_name, monitor_name, 6, 'Mediana', printf('%.2f', med) FROM d
  UNION ALL SELECT station_name, monitor_name, 7, '75%', printf('%.2f', q75) FROM d
  UNION ALL SELECT station_name, monitor_name, 8, 'Maximo', printf('%.2f', mx) FROM d)
