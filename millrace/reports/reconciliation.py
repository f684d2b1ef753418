"""Reconciliation of a loaded table against its source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.functions import sql, times
from millrace.tables.layout import DAY_COLUMN


def reconcile(source_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return ``source_rows``, ``stored_rows`` and a reconciliation ``status`` for each key.

    Rows are compared by value across all stored columns. The two sides are unioned and aggregated
    rather than joined, which avoids join fan-out when a key has many rows on both sides.
    """
    columns = [sql.name(name) for name in stored_df.columns]
    combined_df = source_df.selectExpr(*columns, "true AS _in_source").union(
        stored_df.selectExpr(*columns, "false")
    )
    row_counts_df = combined_df.groupBy(*columns).agg(
        expr("count_if(_in_source) AS _source"),
        expr("count_if(NOT _in_source) AS _stored"),
    )
    status_expr = """CASE
        WHEN sum(_stored) = 0 THEN 'not_loaded'
        WHEN sum(_source) = 0 THEN 'not_in_source'
        WHEN bool_or(_source = 0 OR _stored = 0) THEN 'differs'
        WHEN sum(_source) != sum(_stored) THEN 'count_differs'
        ELSE 'matches' END"""
    return row_counts_df.groupBy(sql.name(key)).agg(
        expr("sum(_source) AS source_rows"),
        expr("sum(_stored) AS stored_rows"),
        expr(f"{status_expr} AS status"),
    )


def audit_ingest(
    messages_df: DataFrame, target_df: DataFrame, dead_letters_df: DataFrame
) -> DataFrame:
    """Reconcile deliveries with loaded and dead-lettered rows per publish day; ``unaccounted`` should be zero.

    ``target_df`` is an ingestion-time partitioned table, read with its partition day. A positive difference
    indicates lost or unconsumed messages, and a negative one indicates duplicate rows. Payloads are not read.
    """
    indicators_df = (
        messages_df.selectExpr(times.to_utc_date("event_time"), "1", "0", "0")
        .union(target_df.selectExpr(DAY_COLUMN, "0", "1", "0"))
        .union(
            dead_letters_df.selectExpr(times.to_utc_date("timestamp"), "0", "0", "1")
        )
        .toDF("publish_day", "deliveries", "loaded", "dead_lettered")
    )
    totals_df = indicators_df.groupBy("publish_day").agg(
        *(F.sum(name).alias(name) for name in indicators_df.columns[1:])
    )
    return totals_df.selectExpr(
        "*", "deliveries - loaded - dead_lettered AS unaccounted"
    )
