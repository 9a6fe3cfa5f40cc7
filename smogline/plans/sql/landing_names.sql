{plan}
SELECT run_id, station_id,
       CAST(station_id AS VARCHAR) || '_' || replace(station_name, ' ', '_') || '_'
       || strftime(make_timestamp(from_ticks // 10 - 62135596800000000), '%Y-%m-%d_%H-%M') || '_to_'
       || strftime(make_timestamp(to_ticks // 10 - 62135596800000000), '%Y-%m-%d_%H-%M') || '.json' AS file_name
FROM p
