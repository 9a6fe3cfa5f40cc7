SELECT station_id, coalesce(station_name, '') AS station_name, monitors FROM station_catalog
