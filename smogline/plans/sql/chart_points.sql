{view},
series AS (SELECT station_name, monitor_name, timestamp, value,
                  row_number() OVER (PARTITION BY station_name, monitor_name ORDER BY timestamp, monitor_code NULLS FIRST, value, id) AS seq FROM v),
edges AS (SELECT *, epoch_us(timestamp) - epoch_us(min(timestamp) OVER s) AS passed, epoch_us(max(timestamp) OVER s) - epoch_us(min(timestamp) OVER s) AS whole
          FROM series WINDOW s AS (PARTITION BY station_name, monitor_name)),
spans AS (SELECT *, CASE WHEN whole = 0 THEN 1 ELSE CAST(least(passed * 1000 // whole + 1, 1000) AS INTEGER) END AS span FROM edges),
ranked AS (SELECT *, row_number() OVER (p ORDER BY seq) AS first, row_number() OVER (p ORDER BY seq DESC) AS last,
                  row_number() OVER (p ORDER BY isnan(value), value, seq) AS low, row_number() OVER (p ORDER BY isnan(value), value DESC, seq) AS high
           FROM spans WINDOW p AS (PARTITION BY station_name, monitor_name, span))
SELECT station_name, monitor_name, seq, span, timestamp, value
FROM ranked WHERE first = 1 OR last = 1 OR (1 IN (low, high) AND NOT isnan(value))
