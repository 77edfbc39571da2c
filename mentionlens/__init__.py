"""mentionlens: brand-sentiment and sales analytics as Spark DataFrame jobs.

The library turns landed forum posts and news articles into scored brand
mentions, an event fact table, dimensions and marts (daily sentiment with
anomaly flags, competitive position, trending topics), dashboard reports,
data-quality checks and retail calendars, plus a bronze/silver/gold sales
build.  Every function takes and returns DataFrames; the ``plans`` package
wires them into runnable jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
