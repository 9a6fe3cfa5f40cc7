{run_stations}
SELECT run_id, station_id, station_name, monitors FROM sel
