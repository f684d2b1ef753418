"""Structured Streaming jobs.

Late messages are always processed, so no watermark could evict state from Spark's state store.
Stateful jobs keep their state in partitioned tables instead, and each micro-batch reads only the
affected partitions.
"""
