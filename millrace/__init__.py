"""Fail-safe JSON ingestion and export on Spark: every record is written to its target table or dead-lettered."""
