"""Route streams of failed records to a dead-letter table, or to an error topic for retry."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from millrace.functions import sql
from millrace.operators.conform import OK, refused
from millrace.operators.dead_letters import (
    errors_to_messages,
    message_error_rows,
    text_error_rows,
)
from millrace.operators.envelopes import wrap_messages
from millrace.operators.user_function import UserFunction, apply_user_function
from millrace.schema import Field
from millrace.sources.topics import Topic
from millrace.streaming.consumer import Consumer, StreamJob
from millrace.streaming.ingest import (
    DEAD_LETTERS,
    TARGET,
    make_dead_letter_writer,
    make_row_writer,
    classify_envelopes,
)
from millrace.tables.foreign import Sink
from millrace.tables.table import Load

FAILED_MESSAGES = "total-failed-messages"

# The original failure time of a redriven record, taken from its error topic message.
FAILED_AT = Field("failed_at_text")


def start_dead_letter_sink(
    failure_streams: Sequence[DataFrame], consumer: Consumer, dead_letter_sink: Sink
) -> StreamJob:
    """Append streams of failed envelopes to one dead-letter table. Envelopes may wrap messages or text."""

    def to_dead_letters(envelopes: DataFrame) -> DataFrame:
        is_text = isinstance(envelopes.schema["original"].dataType, StringType)
        return text_error_rows(envelopes) if is_text else message_error_rows(envelopes)

    dead_letters_df = reduce(
        lambda left, right: left.union(right), map(to_dead_letters, failure_streams)
    )
    return StreamJob(dead_letters_df, consumer, {DEAD_LETTERS: dead_letter_sink.append})


def start_error_publisher(
    failures: DataFrame, consumer: Consumer, error_topic: Topic
) -> StreamJob:
    """Publish a stream of failed text envelopes, counting them as ``FAILED_MESSAGES``.

    The ``message_id`` and ``ordering_key`` columns, if present, are propagated to the published messages.
    """
    key_columns = [
        name for name in ("message_id", "ordering_key") if name in failures.columns
    ]
    return StreamJob(
        errors_to_messages(failures, *key_columns),
        consumer,
        {FAILED_MESSAGES: error_topic.publish},
    )


def start_ingest_with_error_topic(
    messages: DataFrame,
    consumer: Consumer,
    target: Sink,
    error_topic: Topic,
    user_function: UserFunction | None = None,
) -> StreamJob:
    """Ingest messages and publish failures to an error topic, so another consumer can retry with different rules."""
    key_columns = ("message_id", "ordering_key")
    failed_payload_expr = (
        f"if(outcome = '{OK}', NULL, {sql.decode_utf8('original.payload')}) AS original"
    )
    envelopes = apply_user_function(wrap_messages(messages), user_function)
    classified_df = classify_envelopes(
        envelopes,
        target.schema,
        *key_columns,
        "event_time",
        "error_message",
        failed_payload_expr,
    )

    def publish_failures(batch_df: DataFrame, load: Load) -> int:
        return error_topic.publish(
            errors_to_messages(refused(batch_df), *key_columns), load
        )

    return StreamJob(
        classified_df,
        consumer,
        {TARGET: make_row_writer(target), FAILED_MESSAGES: publish_failures},
    )


def start_redrive(
    errors: DataFrame, consumer: Consumer, target: Sink, dead_letter_sink: Sink
) -> StreamJob:
    """Reprocess an error topic. Records that fail again are dead-lettered to prevent an infinite retry loop.

    Both tables have the ``FAILED_AT`` column in addition to their usual columns.
    """
    failed_at_expr = f"original.attributes['timestamp'] AS {FAILED_AT.name}"
    schema = target.schema.without(FAILED_AT.name)
    outputs = {
        TARGET: make_row_writer(target, FAILED_AT.name),
        DEAD_LETTERS: make_dead_letter_writer(dead_letter_sink),
    }
    return StreamJob(
        classify_envelopes(
            wrap_messages(errors), schema, failed_at_expr, "event_time", "letter"
        ),
        consumer,
        outputs,
    )
