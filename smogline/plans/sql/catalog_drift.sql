WITH cat AS (SELECT monitor_code, label, unit FROM (
               SELECT *, row_number() OVER (PARTITION BY monitor_code ORDER BY entry_order DESC) AS rn FROM code_labels)
             WHERE rn = 1),
used AS (SELECT DISTINCT monitor_code FROM measurements),
codes AS (SELECT monitor_code FROM used UNION SELECT monitor_code FROM monitors UNION SELECT monitor_code FROM cat),
j AS (SELECT c.monitor_code, u.monitor_code IS NOT NULL AS is_used, mo.monitor_code IS NOT NULL AS is_stored,
             mo.monitor_name, mo.unit AS s_unit, cat.monitor_code IS NOT NULL AS in_cat, cat.label, cat.unit AS c_unit
      FROM codes c LEFT JOIN used u ON u.monitor_code = c.monitor_code
      LEFT JOIN monitors mo ON mo.monitor_code = c.monitor_code
      LEFT JOIN cat ON cat.monitor_code = c.monitor_code),
p AS (SELECT monitor_code,
             CASE WHEN (is_used OR is_stored) AND (NOT in_cat OR label IS NULL) THEN 'unlabelled'
                  WHEN in_cat AND NOT is_used THEN 'unused'
                  WHEN in_cat AND is_stored AND (monitor_name IS DISTINCT FROM label OR coalesce(s_unit, '') <> coalesce(c_unit, ''))
                    THEN 'stale_name' END AS problem
      FROM j)
SELECT monitor_code, min(problem) AS problem FROM p WHERE problem IS NOT NULL GROUP BY monitor_code
