"""Named end-to-end jobs.

Each job takes a SparkSession and the folder that holds the raw tables
(`<data_dir>/<table>.parquet`) and returns a DataFrame; jobs that publish
tables write them under the session's output folder
(`stockplan.session.output_dir`).
"""
