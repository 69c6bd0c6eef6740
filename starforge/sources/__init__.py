"""Readers that turn an external source into a DataFrame.

A source is any callable ``(SparkSession) -> DataFrame``; the readers here
cover files, JDBC tables, per-key HTTP lookups and remote Parquet files.
"""
