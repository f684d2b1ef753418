"""Parquet tables in the Spark catalog, addressed as ``project:dataset.table``, and their write operations."""
