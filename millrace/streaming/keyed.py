"""Keyed ingestion: deduplicate messages, or upsert the latest version of each record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from millrace.functions import times
from millrace.operators.conform import accepted
from millrace.operators.envelopes import wrap_messages
from millrace.schema import Field, Schema
from millrace.session import broadcast_limit
from millrace.streaming.consumer import Consumer, StreamJob
from millrace.streaming.ingest import (
    DEAD_LETTERS,
    MESSAGE_ID,
    TARGET,
    make_dead_letter_writer,
    make_row_writer,
    classify_envelopes,
)
from millrace.tables.change_log import ChangeLog
from millrace.tables.compaction import find_partitions_to_compact
from millrace.tables.foreign import Sink
from millrace.tables.layout import DAY_COLUMN, INGESTION_TIME, ByDay
from millrace.tables.table import LOAD_COLUMN, Load, Partition, Table
from millrace.tables.warehouse import Warehouse

SEEN = "seen"

# Version metadata stored with each record in a current-state table, used to order updates.
VERSION_FIELDS = (Field("event_time", "TIMESTAMP"), Field("topic"), MESSAGE_ID)

_MESSAGE_KEY = ["topic", "message_id"]
# Size of a key as a Spark row: a header and two fields of eight bytes each, plus the topic name.
_KEY_BYTES = "24 + coalesce(octet_length(topic), 0)"


def open_seen_messages(warehouse: Warehouse, address: str) -> Table:
    """Open or create the state table of message keys used for deduplication."""
    return warehouse.create(address, Schema.of(Field("topic"), MESSAGE_ID), ByDay())


def start_deduplicating_ingest(
    messages: DataFrame,
    consumer: Consumer,
    target: Sink,
    dead_letters: Sink,
    seen: Table,
) -> StreamJob:
    """Load or dead-letter each message once, no matter how often or how late it is redelivered.

    The target has ``MESSAGE_ID`` in addition to the record's columns. Duplicates are dropped before parsing.
    """
    schema = target.schema.without(MESSAGE_ID.name)

    def deduplicate_and_classify(batch: DataFrame, load: Load) -> DataFrame:
        seen_ids_df = read_seen_ids(
            seen, batch, load, broadcast_limit(batch.sparkSession)
        )
        unseen_df = batch.dropDuplicates(_MESSAGE_KEY).join(
            seen_ids_df, _MESSAGE_KEY, "left_anti"
        )
        return classify_envelopes(
            wrap_messages(unseen_df), schema, *_MESSAGE_KEY, "event_time", "letter"
        )

    def write_seen_ids(batch: DataFrame, load: Load) -> int:
        return seen.append(
            batch.selectExpr(*_MESSAGE_KEY, f"event_time AS {INGESTION_TIME}"), load
        )

    outputs = {
        TARGET: make_row_writer(target, MESSAGE_ID.name),
        DEAD_LETTERS: make_dead_letter_writer(dead_letters),
        SEEN: write_seen_ids,
    }
    return StreamJob(messages, consumer, outputs, deduplicate_and_classify)


def read_seen_ids(
    seen: Table, batch: DataFrame, load: Load, broadcast_bytes: int = 0
) -> DataFrame:
    """Return the ids from earlier loads that the batch may duplicate.

    A redelivery keeps its original publish time, so the scan is pruned to the batch's dates and to
    its id range on each date. Once a date has many loads, they are compacted and sorted by id,
    which lets Parquet statistics skip the other ranges.

    If the batch's keys fit in ``broadcast_bytes``, a broadcast semi join filters the stored ids so that only
    duplicates are shuffled downstream. For a larger batch, that filter would itself require a shuffle.
    """
    event_date = expr(times.to_utc_date("event_time"))
    daily_stats = (
        batch.groupBy(event_date)
        .agg(F.min("message_id"), F.max("message_id"), F.sum(expr(_KEY_BYTES)))
        .collect()
    )
    id_ranges = [id_range for *id_range, _ in daily_stats]
    can_broadcast = sum(key_bytes for *_, key_bytes in daily_stats) <= broadcast_bytes

    def list_prior_partitions() -> list[Partition]:
        """Exclude the current load so that a batch replayed after a restart is not deduplicated against itself."""
        return [
            partition
            for partition in seen.partitions([id_range[0] for id_range in id_ranges])
            if partition.load != str(load)
        ]

    partitions = list_prior_partitions()
    if to_compact := find_partitions_to_compact(seen, partitions):
        compacted_df = (
            seen.scan(to_compact)
            .drop(LOAD_COLUMN)
            .repartitionByRange(DAY_COLUMN, "message_id")
        )
        seen.replace(
            to_compact, compacted_df.sortWithinPartitions(DAY_COLUMN, "message_id")
        )
        partitions = list_prior_partitions()
    predicates = [
        col(DAY_COLUMN).eqNullSafe(day) & col("message_id").between(min_id, max_id)
        for day, min_id, max_id in id_ranges
    ]
    while len(predicates) > 1:
        # Combine predicates pairwise to keep the expression tree shallow when a backlog spans many days.
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    candidates_df = (
        seen.scan(partitions)
        .filter(predicates[0] if predicates else "false")
        .select(*_MESSAGE_KEY)
    )
    return (
        candidates_df.join(
            broadcast(batch.select(*_MESSAGE_KEY)), _MESSAGE_KEY, "left_semi"
        )
        if can_broadcast
        else candidates_df
    )


def start_upserting_ingest(
    messages: DataFrame, consumer: Consumer, target: ChangeLog, dead_letters: Sink
) -> StreamJob:
    """Upsert each batch into a table from ``open_latest_versions`` whose schema ends with ``VERSION_FIELDS``."""
    version_columns = [field.name for field in VERSION_FIELDS]
    classified_df = classify_envelopes(
        wrap_messages(messages),
        target.changes.schema.without(*version_columns),
        *version_columns,
        "letter",
    )
    outputs = {
        TARGET: lambda batch, load: target.add(accepted(batch, *version_columns), load),
        DEAD_LETTERS: make_dead_letter_writer(dead_letters),
    }
    return StreamJob(classified_df, consumer, outputs)
