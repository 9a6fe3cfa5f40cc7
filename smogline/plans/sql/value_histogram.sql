{view}
, mm AS (SELECT station_name, monitor_name, min(value) AS mn, max(value) AS mx FROM v GROUP BY ALL),
b AS (SELECT v.station_name, v.monitor_name, mn, mx, (mx - mn) / 30 AS w,
             CASE WHEN mx = mn THEN 1 ELSE least(floor((v.value - mn) / ((mx - mn) / 30)) + 1, 30) END AS bin
      FROM v JOIN mm ON v.station_name IS NOT DISTINCT FROM mm.station_name
                    AND v.monitor_name IS NOT DISTINCT FROM mm.monitor_name)
SELECT station_name, monitor_name, CAST(bin AS INTEGER) AS bin, mn + (bin - 1) * w AS lower, mn + bin * w AS upper,
       count(*) AS count
FROM b GROUP BY station_name, monitor_name, bin, mn, w
