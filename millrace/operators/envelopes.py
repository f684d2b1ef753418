"""Envelopes track a record's original value, current payload and error details.

An envelope consists of the columns ``original``, ``payload``, ``error_message`` and ``stacktrace``; any
other columns, such as ``event_time``, pass through. A stage marks a record as failed by setting the two
error columns. Use ``filter_successful`` and ``failed`` to split its output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions import sql


def wrap_in_envelopes(
    df: DataFrame, original_expr: str, payload_expr: str
) -> DataFrame:
    """Build envelopes with null error columns from two SQL expressions over the input columns."""
    null_string = expr("string(NULL)")
    return df.withColumns(
        {
            "original": expr(original_expr),
            "payload": expr(payload_expr),
            "error_message": null_string,
            "stacktrace": null_string,
        }
    )


def wrap_messages(messages: DataFrame) -> DataFrame:
    """Decode each payload as UTF-8, keeping its bytes and attributes as the original."""
    return wrap_in_envelopes(
        messages, "struct(payload, attributes)", sql.decode_utf8("payload")
    ).drop("attributes")


def wrap_texts(df: DataFrame, text_col: str) -> DataFrame:
    """Build envelopes with ``text_col`` as both the original and the payload."""
    return wrap_in_envelopes(df, sql.name(text_col), sql.name(text_col))


def mark_failures(
    envelopes: DataFrame, condition: str, message: str, stacktrace: str
) -> DataFrame:
    """Set the error columns from SQL expressions where ``condition`` is true, and clear them elsewhere."""
    return envelopes.withColumns(
        {
            "error_message": expr(f"if({condition}, {message}, NULL)"),
            "stacktrace": expr(f"if({condition}, {stacktrace}, NULL)"),
        }
    )


def filter_successful(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter("error_message IS NULL")


def failed(envelopes: DataFrame) -> DataFrame:
    return envelopes.filter("error_message IS NOT NULL")
