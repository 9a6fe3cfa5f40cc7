"""End-to-end jobs.

`loading` holds the load job itself. The other modules expose one function
per published query, each taking a SparkSession and the folder holding
the input tables (`<name>.parquet`) and returning a DataFrame.
"""
