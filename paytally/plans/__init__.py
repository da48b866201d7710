"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries that write output use a session-scoped scratch directory and return the data they wrote.
"""
