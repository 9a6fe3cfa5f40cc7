WITH f AS (SELECT file_name, regexp_replace(file_name, '\.json$', '') AS stem FROM report_files
           WHERE regexp_matches(file_name, '^[0-9]+_'))
SELECT file_name, CAST(regexp_extract(file_name, '^([0-9]+)_', 1) AS BIGINT) AS station_id,
       CASE WHEN regexp_full_match(stem, '[0-9]+_(.*)_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}_to_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}')
            THEN replace(regexp_extract(stem, '^[0-9]+_(.*)_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}_to_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}$', 1), '_', ' ')
            ELSE split_part(stem, '_', 2) END AS station_name
FROM f
