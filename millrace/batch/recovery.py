"""Dead-letter recovery: replay, repair and archive failed records.

``replay_dead_letters`` operates on an ingest job's own dead-letter table. The other jobs take a *backlog*: a
``BACKLOG_SCHEMA`` table, populated by ``move_to_backlog``, in which every dead letter has an id. Recovered rows
are stored with that id, so the jobs are idempotent, even after a partial run.
"""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, to_json, xxhash64

from millrace.errors import IdConflictError
from millrace.functions import sql, times
from millrace.operators.conform import OK, accepted, conform, validate_by_topic, refused
from millrace.operators.dead_letters import DEAD_LETTER_SCHEMA, add_failure_details
from millrace.operators.envelopes import wrap_in_envelopes
from millrace.operators.error_log import decode_entries
from millrace.operators.salvage import repair_payloads
from millrace.schema import REQUIRED, Field, Schema
from millrace.session import cached, run_concurrently, materialize
from millrace.sources.text_files import write_lines
from millrace.tables.layout import INGESTION_TIME
from millrace.tables.table import Table

ERROR_ID = Field("error_id", "INTEGER", REQUIRED)
COPIES = Field("copies", "INTEGER")
BACKLOG_SCHEMA = Schema.of(
    ERROR_ID,
    Field("topic", "STRING", REQUIRED),
    Field("error_time", "TIMESTAMP", REQUIRED),
    Field("payload_string"),
    Field("payload_bytes", "BYTES"),
    DEAD_LETTER_SCHEMA.get("attributes"),
    Field("error_message"),
    Field("stacktrace"),
)
# A dead letter's payload as text. Prefer the raw bytes when present, as they preserve the original more accurately.
STORED_TEXT = f"coalesce({sql.decode_utf8('payload_bytes')}, payload_string)"
MALFORMED_ENTRY = "bad_entry"


class RetentionCounts(NamedTuple):
    """The number of rows a job moved out of the backlog, and the number it retained."""

    moved: int
    kept: int


def move_to_backlog(dead_letters: Table, topic: str, backlog: Table) -> int:
    """Move all rows from a dead-letter table to a backlog and return the row count.

    Each id is a hash of the row's file path and row index, so later dead letters do not reuse it.
    """
    partitions = dead_letters.partitions()
    source_df = dead_letters.scan(partitions)
    error_id = "xxhash64(_metadata.file_path, _metadata.row_index)"
    backlog_df = source_df.selectExpr(
        error_id, sql.text(topic), *DEAD_LETTER_SCHEMA.quoted_names
    ).toDF(*BACKLOG_SCHEMA.names)
    return dead_letters.move(
        partitions, dead_letters.read_partitions([]), backlog, backlog_df, "backlog"
    )


def replay_dead_letters(
    dead_letters: Table, target: Table, load_prefix: str = "replay"
) -> int:
    """Move dead letters that now match the target schema into the target and return their count.

    Other dead letters are unchanged. The target's load name starts with ``load_prefix``. Retried or
    interrupted runs neither lose nor duplicate rows, and the ingest job may run concurrently.
    """
    partitions = dead_letters.partitions()
    payload_expr = (
        f"coalesce({sql.decode_utf8('payloadBytes')}, payloadString) AS payload"
    )
    validated_df = conform(
        dead_letters.read_partitions(partitions).selectExpr("*", payload_expr),
        target.schema,
    )
    with cached(
        validated_df.select(*dead_letters.schema.names, "outcome", "record")
    ) as df:
        invalid_df = refused(df).drop("outcome")
        return dead_letters.move(
            partitions,
            invalid_df,
            target,
            accepted(df, f"timestamp AS {INGESTION_TIME}"),
            load_prefix,
        )


def replay(backlog: Table, topic: str, target: Table) -> RetentionCounts:
    """Load a topic's dead letters that now match the target schema, and retain the rest with updated errors.

    The target must have an ``ERROR_ID`` column in addition to the record columns.
    """
    schema = target.schema.without(ERROR_ID.name)
    partitions = backlog.partitions()
    backlog_df = backlog.read_partitions(partitions)
    topic_filter = f"topic = {sql.text(topic)}"
    envelopes = wrap_in_envelopes(backlog_df.filter(topic_filter), "NULL", STORED_TEXT)
    validated_df = add_failure_details(conform(envelopes, schema), schema).select(
        *backlog.schema.names, "outcome", "record"
    )
    with cached(validated_df):
        moved_count = _append_new_rows(target, accepted(validated_df, ERROR_ID.name))
        remaining_df = (
            refused(validated_df)
            .select(*backlog.schema.names)
            .unionByName(backlog_df.filter(f"NOT {topic_filter}"))
        )
        return RetentionCounts(moved_count, backlog.replace(partitions, remaining_df))


def repair(backlog: Table, targets: Mapping[str, Table]) -> DataFrame:
    """Fix common producer errors in unparseable dead letters and load those that then pass validation.

    ``targets`` maps each topic to a table with ``ERROR_ID`` in addition to the record columns. All other
    dead letters are unchanged. Returns ``repair``, ``repaired_text`` and ``outcome`` per attempt.
    """
    schemas = {
        topic: table.schema.without(ERROR_ID.name) for topic, table in targets.items()
    }
    partitions = backlog.partitions()
    payloads_df = backlog.read_partitions(partitions).selectExpr(
        ERROR_ID.name, "topic", "payload_string AS payload"
    )
    validated_df = validate_by_topic(
        repair_payloads(payloads_df).filter("unparseable"), schemas, "repaired_text"
    )
    attempts_df = materialize(
        validated_df.select(
            ERROR_ID.name, "topic", "repair", "repaired_text", "outcome"
        )
    )
    repaired_df = attempts_df.filter(f"outcome = '{OK}'").drop("outcome")

    def load_topic(topic: str) -> int:
        topic_df = conform(
            repaired_df.filter(f"topic = {sql.text(topic)}"),
            schemas[topic],
            "repaired_text",
        )
        return _append_new_rows(targets[topic], accepted(topic_df, ERROR_ID.name))

    run_concurrently(backlog.spark, load_topic, targets)
    backlog.rewrite(
        partitions, lambda df: df.join(repaired_df, ERROR_ID.name, "left_anti")
    )
    return attempts_df.drop("topic")


def replay_log(lines: DataFrame, target: Table, remaining_log_path: str) -> DataFrame:
    """Load error-log records that now match the target schema, and copy all other lines to a new log.

    Returns each line's ``outcome`` (``MALFORMED_ENTRY`` if it is not a valid log entry) and its loaded ``record``.
    """
    entries_df = decode_entries(lines).selectExpr(
        "line_id", "line_text", "valid", "coalesce(data_text, data_json) AS payload"
    )
    validated_df = materialize(
        conform(entries_df, target.schema).selectExpr(
            "line_id",
            f"if(valid, outcome, '{MALFORMED_ENTRY}') AS outcome",
            f"if(outcome = '{OK}', record, NULL) AS record",
            f"if(outcome = '{OK}', NULL, line_text) AS line_text",
        )
    )
    write_lines(refused(validated_df).select("line_text"), remaining_log_path)
    target.append(accepted(validated_df))
    return validated_df.drop("line_text")


def apply_retention(
    backlog: Table, archive: Table, cutoff: datetime
) -> RetentionCounts:
    """Deduplicate rows that differ only by id, and archive those older than ``cutoff``.

    Each group keeps its smallest id and records its size in the ``COPIES`` column, which is added
    to both tables if missing. Rows are archived before they are deleted from the backlog.
    """
    for table in (backlog, archive):
        if table.schema.get(COPIES.name) is None:
            table.widen(Schema.of(*table.schema, COPIES))
    partitions = backlog.partitions()
    dedup_columns = backlog.schema.without(ERROR_ID.name, COPIES.name).names
    deduped_df = (
        backlog.read_partitions(partitions)
        .groupBy(*dedup_columns)
        .agg(
            expr("min(error_id) AS error_id"),
            expr("sum(coalesce(copies, 1)) AS copies"),
        )
    )
    is_expired = f"error_time < {times.timestamp_literal(cutoff)}"
    with cached(deduped_df):
        archived_count = _append_new_rows(archive, deduped_df.filter(is_expired))
        return RetentionCounts(
            archived_count,
            backlog.replace(partitions, deduped_df.filter(f"NOT {is_expired}")),
        )


def _append_new_rows(table: Table, df: DataFrame) -> int:
    """Append rows whose id is not already in the table. Ids are unique, so the join cannot be skewed.

    Raises ``IdConflictError`` if an id already exists with different content, as skipping that row would lose data.
    """
    content_hash = xxhash64(
        to_json(struct(*table.schema.without(COPIES.name).quoted_names))
    )
    existing_df = table.read_partitions(table.partitions()).select(
        ERROR_ID.name, content_hash.alias("_stored")
    )
    matched_df = df.select(ERROR_ID.name, content_hash.alias("_new")).join(
        existing_df, ERROR_ID.name
    )
    if conflict := matched_df.filter("_new != _stored").first():
        raise IdConflictError(
            f"{table.name} already holds another row with the id {conflict[0]}"
        )
    return table.append(df.join(existing_df, ERROR_ID.name, "left_anti"))
