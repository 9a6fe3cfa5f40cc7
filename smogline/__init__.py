"""Spark-native analytics for air-quality monitoring networks.

The package turns raw station reports into a Parquet star schema
(stations, monitors, measurements) and computes the dashboard figures
(time series, statistics, histograms, weekday box plots) for every series
at once, as DataFrame plans that Catalyst can optimise.

Layout:
    functions/  column expressions (timestamps, readings, weekdays, names)
    sources/    catalogs, landing folders and the stored tables
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs that read a folder of tables
    streaming/  incremental versions of the load and the overview figures
"""

__version__ = "0.1.0"
