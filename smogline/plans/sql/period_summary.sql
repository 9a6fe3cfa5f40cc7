WITH p AS (SELECT *, unnest(['day', 'month', 'year']) AS period FROM measurements WHERE value IS NOT NULL),
s AS (SELECT *, CAST(date_trunc(period, timestamp) AS TIMESTAMP) AS period_start FROM p),
a AS (SELECT station_id, monitor_code, report_type, period, period_start, count(*) AS readings, avg(value) AS mean,
             min(value) AS min, max(value) AS max, count(DISTINCT date_trunc('hour', timestamp)) AS valued_hours,
             CAST(24 * date_diff('day', period_start, period_start + CASE period WHEN 'day' THEN INTERVAL 1 DAY
                                 WHEN 'month' THEN INTERVAL 1 MONTH ELSE INTERVAL 1 YEAR END) AS BIGINT) AS period_hours
      FROM s GROUP BY ALL)
SELECT *, 100.0 * valued_hours / period_hours AS coverage_pct FROM a
