-- shared: weekday box statistics; {label} is the day-name expression over weekday_num
{view}
, w AS (SELECT station_name, monitor_name, CAST(isodow(timestamp) AS INTEGER) AS weekday_num, value FROM v),
g AS (SELECT station_name, monitor_name, weekday_num, count(*) AS n, list_sort(list(value)) AS vs FROM w GROUP BY ALL),
p AS (SELECT *, least(greatest(n * 0.25 - 0.5, 0), n - 1) AS p1, least(greatest(n * 0.5 - 0.5, 0), n - 1) AS p2,
             least(greatest(n * 0.75 - 0.5, 0), n - 1) AS p3 FROM g),
q AS (SELECT station_name, monitor_name, weekday_num, n,
             vs[CAST(floor(p1) AS BIGINT) + 1] + (vs[CAST(ceil(p1) AS BIGINT) + 1] - vs[CAST(floor(p1) AS BIGINT) + 1]) * (p1 - floor(p1)) AS q1,
             vs[CAST(floor(p2) AS BIGINT) + 1] + (vs[CAST(ceil(p2) AS BIGINT) + 1] - vs[CAST(floor(p2) AS BIGINT) + 1]) * (p2 - floor(p2)) AS median,
             vs[CAST(floor(p3) AS BIGINT) + 1] + (vs[CAST(ceil(p3) AS BIGINT) + 1] - vs[CAST(floor(p3) AS BIGINT) + 1]) * (p3 - floor(p3)) AS q3
      FROM p),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.station_name, f.monitor_name, f.weekday_num, {label} AS day_of_week_es, f.n, f.q1, f.median, f.q3,
       min(w.value) FILTER (WHERE w.value >= lo AND w.value <= hi) AS lower_whisker,
       max(w.value) FILTER (WHERE w.value >= lo AND w.value <= hi) AS upper_whisker,
       coalesce(list(w.value ORDER BY w.value) FILTER (WHERE w.value < lo OR w.value > hi), []::DOUBLE[]) AS outliers
FROM f JOIN w ON w.station_name IS NOT DISTINCT FROM f.station_name AND w.monitor_name IS NOT DISTINCT FROM f.monitor_name
             AND w.weekday_num = f.weekday_num
GROUP BY f.station_name, f.monitor_name, f.weekday_num, f.n, f.q1, f.median, f.q3
