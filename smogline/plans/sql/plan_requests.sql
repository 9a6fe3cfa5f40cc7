{plan}
SELECT run_id, station_id, url, from_ticks, to_ticks, monitor_ids, station_names, granularity_minutes, report_type,
       take, page_size FROM p
