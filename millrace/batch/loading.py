"""Load newline-delimited JSON, as read by ``sources.text_files.read_lines``, into tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.errors import MalformedInputError
from millrace.functions import json_text
from millrace.operators.conform import OK, accepted, conform, refused
from millrace.operators.dead_letters import add_failure_details
from millrace.operators.envelopes import wrap_texts
from millrace.operators.parsing import parse_envelopes
from millrace.operators.skew import join_lookup
from millrace.schema import Field, Schema
from millrace.session import cached, materialize
from millrace.tables.dispositions import WriteOptions, store
from millrace.tables.foreign import Sink

SCHEMALESS_SCHEMA = Schema.of(Field("file_name"), Field("row_json"))


class LoadCounts(NamedTuple):
    loaded: int
    failed: int


def load_lines(
    lines: DataFrame,
    target: Sink,
    write_failures: Callable[[DataFrame], int],
    options: WriteOptions = WriteOptions(),
) -> LoadCounts:
    """Load the lines that match the target schema, using the same validation as streaming ingestion.

    Invalid lines are passed as text envelopes to ``write_failures``, which stores them and returns their count.
    """
    envelopes = wrap_texts(
        lines.selectExpr("line_text", "current_timestamp() AS event_time"), "line_text"
    )
    validated_df = add_failure_details(
        conform(envelopes, target.schema), target.schema
    ).selectExpr(
        "outcome",
        "record",
        "event_time",
        f"if(outcome = '{OK}', NULL, original) AS original",
        "error_message",
        "stacktrace",
    )
    # Materialize rather than cache: unlike a micro-batch, the input can be any size. Each write reads only its columns.
    materialized_df = materialize(validated_df)
    failed_count = write_failures(refused(materialized_df))
    return LoadCounts(store(target, accepted(materialized_df), options), failed_count)


def load_files_strictly(
    lines: DataFrame, target: Sink, abort_on_error: bool = False
) -> DataFrame:
    """Append files to a ``SCHEMALESS_SCHEMA`` table, skipping any file that contains a malformed line.

    Returns one row per file: ``line_count``, ``loaded_rows``, and the first ``bad_line`` with its
    ``error_message``. With ``abort_on_error``, any malformed line raises and no files are loaded.
    """
    parsed_df = parse_envelopes(wrap_texts(lines, "line_text")).selectExpr(
        "file_name",
        "line_id",
        f"{json_text.render('row')} AS row_json",
        "error_message",
    )
    with cached(parsed_df):
        bad_files_df = (
            parsed_df.filter("row_json IS NULL")
            .groupBy("file_name")
            .agg(F.min("line_id").alias("first_bad"))
        )
        # Materializing the lookup gives Spark its size, so the join avoids shuffling the lines when it is small.
        flagged_df = join_lookup(
            parsed_df, materialize(bad_files_df), ["file_name"], "left"
        )
        report_df = materialize(
            flagged_df.groupBy("file_name").agg(
                expr("count(1) AS line_count"),
                expr("count_if(first_bad IS NULL) AS loaded_rows"),
                expr("nullif(count_if(line_id <= first_bad), 0) AS bad_line"),
                expr(
                    "min(error_message) FILTER (WHERE line_id = first_bad) AS error_message"
                ),
            )
        )
        if abort_on_error and (
            failure := report_df.filter("bad_line IS NOT NULL")
            .orderBy("file_name")
            .first()
        ):
            raise MalformedInputError(
                f"{failure.file_name}, line {failure.bad_line}: {failure.error_message}"
            )
        target.append(
            flagged_df.filter("first_bad IS NULL").select(*SCHEMALESS_SCHEMA.names)
        )
    return report_df
