-- shared: planned requests
{run_stations}
, p AS (
  SELECT sel.run_id, sel.station_id, sel.station_name,
         coalesce(r.host, 'http://rmcab.ambientebogota.gov.co') || coalesce(r.base_url, '/Report/GetMultiStationsReportNewAsync') AS url,
         (epoch_us(try_strptime(r.period_from, '%Y-%m-%d %H:%M')) + 62135596800000000) * 10 AS from_ticks,
         (epoch_us(try_strptime(r.period_to, '%Y-%m-%d %H:%M')) + 62135596800000000) * 10 AS to_ticks,
         '[' || array_to_string(list_transform(sel.monitors, lambda x: to_json(x)), ', ') || ']' AS monitor_ids,
         CASE WHEN sel.station_name <> '' THEN '[' || to_json(sel.station_name) || ']' END AS station_names,
         CAST(coalesce(r.granularity_minutes, 60) AS INTEGER) AS granularity_minutes,
         coalesce(r.report_type, 'Average') AS report_type, CAST(coalesce(r.take, 0) AS INTEGER) AS take,
         CAST(coalesce(r.page_size, 0) AS INTEGER) AS page_size
  FROM sel JOIN run_settings r ON r.run_id = sel.run_id)
