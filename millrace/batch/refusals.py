"""Classify inserts rejected by a table store and route them for retry or to the dead-letter table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions import sql
from millrace.operators.dead_letters import text_error_rows, wrap_insert_errors
from millrace.session import materialize
from millrace.tables.table import Table

# Non-retryable error reasons. All others are transient.
PERMANENT_REASONS = ("invalid", "invalidQuery", "notImplemented")


def classify_failed_inserts(failed_inserts_df: DataFrame) -> DataFrame:
    """Return one row per insert: ``attempts``, ``last_attempt``, ``reasons``, ``route`` and the latest ``row_json``.

    ``errors`` comes from the latest attempt that failed with a permanent error.
    """
    is_permanent = f"reason IN ({sql.string_literals(PERMANENT_REASONS)})"
    exploded_df = failed_inserts_df.selectExpr(
        "*", "explode_outer(array_distinct(errors.reason)) AS reason"
    )
    return exploded_df.groupBy("table_spec", "insert_id").agg(
        expr("count(DISTINCT event_time) AS attempts"),
        expr("max(event_time) AS last_attempt"),
        expr("sort_array(collect_set(reason)) AS reasons"),
        expr(f"if(bool_or({is_permanent}), 'dead_letter', 'retry') AS route"),
        expr("max(struct(event_time, row_json)).row_json AS row_json"),
        expr(
            f"max(if({is_permanent}, struct(event_time, errors), NULL)).errors AS errors"
        ),
    )


def route_failed_inserts(
    failed_inserts_df: DataFrame, retry_folder: str, dead_letters: Table
) -> DataFrame:
    """Write retryable rows partitioned by target table, dead-letter the rest, and return the classification."""
    classified_df = materialize(classify_failed_inserts(failed_inserts_df))
    retryable_df = classified_df.filter("route = 'retry'").select(
        "table_spec", "insert_id", "row_json"
    )
    retryable_df.hint("rebalance", "table_spec").write.partitionBy(
        "table_spec"
    ).parquet(retry_folder)
    non_retryable_df = classified_df.filter("route = 'dead_letter'").selectExpr(
        "last_attempt AS event_time", "row_json", "errors"
    )
    dead_letters.append(text_error_rows(wrap_insert_errors(non_retryable_df)))
    return classified_df.drop("errors")
