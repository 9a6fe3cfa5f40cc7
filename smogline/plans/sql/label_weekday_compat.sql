{view}
SELECT id, CAST(isodow(timestamp) AS INTEGER) AS weekday_num,
       CASE WHEN isodow(timestamp) = 7 THEN ''
            ELSE ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(timestamp) + 1] END
         AS day_of_week_es
FROM v
