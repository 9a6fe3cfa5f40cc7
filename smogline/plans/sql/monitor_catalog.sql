SELECT monitor_code, label, unit FROM (
  SELECT *, row_number() OVER (PARTITION BY monitor_code ORDER BY entry_order DESC) AS rn FROM code_labels)
WHERE rn = 1
