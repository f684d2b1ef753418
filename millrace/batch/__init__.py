"""Batch jobs: loading files, exporting tables and recovering dead letters."""
