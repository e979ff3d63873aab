"""tessera: batch and streaming analytics on Spark for four data sets.

The library answers questions over game sales, football match events,
encyclopedia articles and building energy readings.  Every job is a Spark
DataFrame plan: sources read Parquet, CSV and XML, functions hold reusable
column expressions, operators hold reusable DataFrame transformations, plans
hold the jobs of each data set and streaming holds the incremental versions.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
