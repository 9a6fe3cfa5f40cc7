WITH f AS (
  SELECT file_name, landed_at,
         regexp_extract(file_name, '^([0-9]+)_', 1) AS sid,
         regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})_to_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.json$', 1) AS f_txt,
         regexp_extract(file_name, '_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})_to_([0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2})\.json$', 2) AS t_txt
  FROM report_files),
p AS (SELECT file_name, CAST(sid AS BIGINT) AS station_id, try_strptime(f_txt, '%Y-%m-%d_%H-%M') AS period_from,
             try_strptime(t_txt, '%Y-%m-%d_%H-%M') AS period_to, landed_at
      FROM f WHERE sid <> '' AND t_txt <> '')
SELECT file_name, station_id, period_from, period_to, landed_at,
       CAST(trunc((epoch(landed_at) - epoch(period_to)) / 3600) AS BIGINT) AS lag_hours
FROM p WHERE period_to IS NOT NULL
