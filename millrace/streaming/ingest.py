"""Streaming ingestion: valid JSON messages go to a target table and the rest to a dead-letter table."""

from pyspark.sql import DataFrame

from millrace.operators.conform import accepted, conform, refused
from millrace.operators.dead_letters import (
    DEAD_LETTER_SCHEMA,
    add_failure_details,
    ingest_dead_letter_expr,
    build_typed_dead_letters,
)
from millrace.operators.envelopes import wrap_messages
from millrace.operators.salvage import unbatch_payloads
from millrace.operators.typed_rows import split_typed_rows
from millrace.operators.user_function import UserFunction, apply_user_function
from millrace.schema import Field, Schema
from millrace.streaming.consumer import Consumer, OutputWriter, StreamJob
from millrace.tables.foreign import Sink
from millrace.tables.layout import INGESTION_TIME
from millrace.tables.table import Load

TARGET = "target"
DEAD_LETTERS = "dead_letters"

# Lineage columns that some jobs store with each record to identify its source.
MESSAGE_ID = Field("message_id", "INTEGER")
POSITION = Field("position", "INTEGER")


def start_ingest(
    messages: DataFrame,
    consumer: Consumer,
    target: Sink,
    dead_letters: Sink | None,
    user_function: UserFunction | None = None,
) -> StreamJob:
    """Append messages that match the target schema to ``target`` and the rest to ``dead_letters``.

    ``user_function`` may transform payloads first. Without a dead-letter table, invalid messages are dropped.
    """
    outputs = {TARGET: make_row_writer(target)}
    if dead_letters:
        outputs[DEAD_LETTERS] = make_dead_letter_writer(dead_letters)
    envelopes = apply_user_function(wrap_messages(messages), user_function)
    extra_columns = ("event_time", "letter") if dead_letters else ("event_time",)
    return StreamJob(
        classify_envelopes(envelopes, target.schema, *extra_columns), consumer, outputs
    )


def start_unbatching_ingest(
    messages: DataFrame, consumer: Consumer, target: Sink, dead_letters: Sink
) -> StreamJob:
    """Like ``start_ingest``, but validate and store each element of a JSON array as a separate record.

    Both tables have ``MESSAGE_ID`` and ``POSITION`` in addition to their usual columns.
    """
    lineage_columns = (MESSAGE_ID.name, POSITION.name)
    records_df = unbatch_payloads(wrap_messages(messages))
    classified_df = classify_envelopes(
        records_df,
        target.schema.without(*lineage_columns),
        *lineage_columns,
        "event_time",
        "letter",
    )
    return StreamJob(
        classified_df,
        consumer,
        {
            TARGET: make_row_writer(target, *lineage_columns),
            DEAD_LETTERS: make_dead_letter_writer(dead_letters),
        },
    )


def start_typed_ingest(
    df: DataFrame,
    consumer: Consumer,
    target: Sink,
    dead_letters: Sink,
    strict: bool = True,
) -> StreamJob:
    """Append typed rows to the target, matching columns by name. Rejected rows go to ``dead_letters``.

    ``strict`` is passed to ``split_typed_rows``; when false, validation is the same as for a batch write.
    """

    def write_valid_rows(batch: DataFrame, load: Load) -> int:
        valid_df, _ = split_typed_rows(batch, target.schema, strict)
        return target.append(valid_df, load)

    def write_dead_letters(batch: DataFrame, load: Load) -> int:
        _, rejected_df = split_typed_rows(batch, target.schema, strict)
        return dead_letters.append(
            build_typed_dead_letters(rejected_df, target.schema), load
        )

    return StreamJob(
        df, consumer, {TARGET: write_valid_rows, DEAD_LETTERS: write_dead_letters}
    )


def classify_envelopes(
    envelopes: DataFrame, schema: Schema, *extra_exprs: str
) -> DataFrame:
    """Validate message envelopes and select ``outcome``, ``record`` and the SQL expressions in ``extra_exprs``.

    The expressions may reference ``letter``, a failed message's dead-letter record. Doing this in the
    streaming plan means it is analysed once, and each batch caches only the columns the outputs need.
    """
    validated_df = add_failure_details(conform(envelopes, schema), schema)
    return validated_df.selectExpr(
        "*", f"{ingest_dead_letter_expr()} AS letter"
    ).selectExpr("outcome", "record", *extra_exprs)


def make_row_writer(table: Sink, *extra_columns: str) -> OutputWriter:
    """Return a writer that appends a classified batch's valid rows, using publish time as ingestion time."""
    return lambda batch, load: table.append(
        accepted(batch, f"event_time AS {INGESTION_TIME}", *extra_columns), load
    )


def make_dead_letter_writer(table: Sink) -> OutputWriter:
    """Return a writer that appends a classified batch's dead letters. Extra table columns come from the batch."""
    extra_columns = [
        name for name in table.schema.names if name not in DEAD_LETTER_SCHEMA.names
    ]
    return lambda batch, load: table.append(
        refused(batch).select(*extra_columns, "letter.*"), load
    )
