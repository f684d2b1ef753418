"""Serialize table rows as JSON documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions import rendering, sql
from millrace.operators.envelopes import mark_failures, wrap_in_envelopes

_NON_FINITE_ERROR = "NaN and infinities have no JSON form"


def with_json_documents(df: DataFrame, output_col: str = "document") -> DataFrame:
    """Add a column with each row as compact, markup-safe JSON. Non-finite numbers are serialized as strings."""
    serialized_df = df.withColumn(output_col, expr(rendering.to_json_line("struct(*)")))
    return serialized_df.withColumn(
        output_col, expr(rendering.escape_markup(sql.name(output_col)))
    )


def can_fail_to_serialize(df: DataFrame) -> bool:
    """Return whether the schema allows NaN or infinite values, which JSON cannot represent."""
    return rendering.contains_non_finite("original", df.schema) is not None


def serialize_to_envelopes(df: DataFrame) -> DataFrame:
    """Build envelopes with each row as the original and its JSON document as the payload.

    Rows containing NaN or infinity are marked as failed, and their payload is informational only. Table
    rows have no event time of their own, so ``event_time`` is set to the processing time.
    """
    records_df = df.selectExpr(
        "struct(*) AS original", "current_timestamp() AS event_time"
    )
    records_df = records_df.withColumn(
        "payload", expr(rendering.to_json_line("original"))
    )
    envelopes = wrap_in_envelopes(
        records_df, "original", rendering.escape_markup("payload")
    )
    has_non_finite = rendering.contains_non_finite("original", df.schema) or "false"
    return mark_failures(
        envelopes,
        has_non_finite,
        sql.text(_NON_FINITE_ERROR),
        sql.text(f"render_json: {_NON_FINITE_ERROR}"),
    )


def to_text_envelopes(envelopes: DataFrame, keep_errors: bool = False) -> DataFrame:
    """Serialize each original row to JSON for the text sinks. Errors are cleared by default."""
    text_envelopes = envelopes.withColumn(
        "original", expr(rendering.to_json_line("original"))
    )
    return (
        text_envelopes
        if keep_errors
        else wrap_in_envelopes(text_envelopes, "original", "payload")
    )
