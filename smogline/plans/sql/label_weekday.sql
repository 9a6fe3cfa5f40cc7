{view}
SELECT id, CAST(isodow(timestamp) AS INTEGER) AS weekday_num,
       ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(timestamp)] AS day_of_week_es
FROM v
