WITH h AS (SELECT station_id, monitor_code, timestamp, max(CASE WHEN value IS NOT NULL THEN 1 ELSE 0 END) AS valued
           FROM measurements WHERE report_type = 'Average' GROUP BY ALL),
l AS (SELECT *, (epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY station_id, monitor_code ORDER BY timestamp))) / 3600 AS step FROM h),
a AS (SELECT station_id, monitor_code, min(timestamp) AS first_ts, max(timestamp) AS last_ts,
             CAST((epoch(max(timestamp)) - epoch(min(timestamp))) / 3600 + 1 AS BIGINT) AS expected_hours,
             count(*) AS present_hours, CAST(sum(valued) AS BIGINT) AS valued_hours,
             count(*) FILTER (WHERE step > 1) AS gaps,
             CAST(coalesce(max(step - 1) FILTER (WHERE step > 1), 0) AS BIGINT) AS longest_gap_hours
      FROM l GROUP BY ALL)
SELECT *, 100.0 * valued_hours / expected_hours AS pct_valued FROM a
