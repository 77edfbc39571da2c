"""Runnable jobs: each takes a SparkSession and the folder of landed Parquet
tables, wires operators together and returns the result DataFrame."""
