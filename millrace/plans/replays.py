"""Plans that reprocess failed records and clean up the dead-letter backlog."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.batch.erasure import erase_mentions, erase_rows
from millrace.batch.recovery import (
    BACKLOG_SCHEMA,
    ERROR_ID,
    apply_retention,
    repair,
    replay,
    replay_log,
)
from millrace.functions import times
from millrace.operators.conform import OK
from millrace.operators.dead_letters import extract_outcome
from millrace.operators.envelopes import wrap_messages
from millrace.operators.parsing import parse_texts
from millrace.operators.salvage import unwrap_payloads
from millrace.plans.workspace import USAGE_TABLE, Dataset, Workspace
from millrace.schema import Schema
from millrace.session import materialize
from millrace.streaming.failures import (
    FAILED_AT,
    start_ingest_with_error_topic,
    start_redrive,
)
from millrace.tables.table import Table

BACKLOG_TABLE = "demo-co:ops.backlog"
ARCHIVE_BEFORE = datetime(2025, 2, 1, tzinfo=timezone.utc)
DORMANT_SINCE = datetime(2025, 2, 15, tzinfo=timezone.utc)


def _create_backlog_table(workspace: Workspace) -> Table:
    backlog = workspace.warehouse.create(BACKLOG_TABLE, BACKLOG_SCHEMA)
    backlog.append(workspace.spread("error_records"))
    return backlog


def replay_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ``usage`` dead letters against the wider ``usage_v2`` schema and return each new outcome and row."""
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse.create(
        USAGE_TABLE, Schema.of(ERROR_ID, *workspace.schema("usage_v2"))
    )
    backlog = _create_backlog_table(workspace)
    replay(backlog, "usage", target)
    recovered_df = target.read().selectExpr(
        "error_id", f"'{OK}' AS outcome", "* EXCEPT (error_id)"
    )
    remaining_df = backlog.read().filter("topic = 'usage'")
    failures_df = remaining_df.selectExpr(
        "error_id", f"{extract_outcome('error_message')} AS outcome"
    )
    return recovered_df.unionByName(failures_df, allowMissingColumns=True)


def repair_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unparseable dead letters, load those that become valid and return each attempt's repair and outcome."""
    workspace = Workspace(spark, data_dir)
    targets = {
        topic: workspace.warehouse.create(
            f"demo-co:recovered.{topic}", Schema.of(ERROR_ID, *schema)
        )
        for topic, schema in workspace.topic_schemas().items()
    }
    return repair(_create_backlog_table(workspace), targets)


def replay_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the error log records that conform to ``usage_v2`` and return each line's outcome and selected fields."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(USAGE_TABLE, "usage_v2")
    replayed_df = replay_log(
        workspace.spread("error_log_lines"), target, workspace.folder("error_log")
    )
    fields = (
        f"record.{name}"
        for name in ("record_id", "usage_type", "amount", "seen_at", "coupon")
    )
    return replayed_df.select("line_id", "outcome", *fields)


def redrive_error_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish messages that fail ``usage_v1`` to an error topic, then redrive them against ``usage_v2``.

    Returns the outcome of each message on the error topic.
    """
    workspace = Workspace(spark, data_dir)
    redrive_target = workspace.warehouse.create(
        f"{USAGE_TABLE}_wide", Schema.of(FAILED_AT, *workspace.schema("usage_v2"))
    )
    target = workspace.create(USAGE_TABLE, "usage_v1")
    dead_letters = workspace.dead_letters(USAGE_TABLE, FAILED_AT)
    error_topic = workspace.new_topic("usage_errors")
    start_ingest_with_error_topic(
        workspace.topic("usage").stream(spark),
        workspace.consumer("first"),
        target,
        error_topic,
    ).wait()
    start_redrive(
        error_topic.stream(spark),
        workspace.consumer("second"),
        redrive_target,
        dead_letters,
    ).wait()
    loaded_df = redrive_target.read().selectExpr(
        FAILED_AT.name,
        f"'{OK}' AS outcome",
        "record_id",
        "usage_type",
        "coupon",
        "props.unit",
    )
    failures_df = dead_letters.read().selectExpr(
        FAILED_AT.name, f"{extract_outcome('errorMessage')} AS outcome"
    )
    return loaded_df.unionByName(failures_df, allowMissingColumns=True)


def unwrap_encoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode payloads that relays encoded as JSON strings and return the layer count, inner text and parse status."""
    payloads_df = wrap_messages(Dataset(spark, data_dir).recorded()).select(
        "topic", "message_id", "payload"
    )
    unwrapped_df = (
        unwrap_payloads(payloads_df).filter("layers > 0").drop("payload").distinct()
    )
    return parse_texts(unwrapped_df, "inner_text").selectExpr(
        "* EXCEPT (row)", "row IS NOT NULL AS parsed"
    )


SURVIVING_DEAD_LETTERS_SQL = """
SELECT min(error_id) AS error_id,
       CASE WHEN make_timestamp(epoch_us(error_time)) < '2025-02-01' THEN 'archive' ELSE 'table' END AS place,
       topic, make_timestamp(epoch_us(error_time)) AS error_time, payload_bytes, count(*) AS copies
FROM error_records
GROUP BY topic, error_records.error_time, payload_string, payload_bytes, attributes, error_message, stacktrace
"""


def dead_letter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dead letters, archive the old ones and return each retained record with its location."""
    workspace = Workspace(spark, data_dir)
    backlog = _create_backlog_table(workspace)
    archive = workspace.warehouse.create(f"{BACKLOG_TABLE}_archive", BACKLOG_SCHEMA)
    apply_retention(backlog, archive, ARCHIVE_BEFORE)

    def read_retained(table: Table, location: str) -> DataFrame:
        return table.read().selectExpr(
            "error_id",
            f"'{location}' AS place",
            "topic",
            "error_time",
            "payload_bytes",
            "copies",
        )

    return read_retained(backlog, "table").union(read_retained(archive, "archive"))


def erase_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase dormant accounts from the usage table and all dead letters, and return the remaining rows of both."""
    workspace = Workspace(spark, data_dir)
    usage_table = workspace.create(USAGE_TABLE, "usage_v1", copy_of="usage_records")
    backlog = _create_backlog_table(workspace)
    last_seen_df = (
        usage_table.read()
        .groupBy("account_id")
        .agg(F.max("seen_at").alias("last_seen"))
    )
    dormant_df = last_seen_df.filter(
        f"account_id IS NOT NULL AND (last_seen >= {times.timestamp_literal(DORMANT_SINCE)}) IS NOT TRUE"
    )
    account_ids_df = materialize(dormant_df.select("account_id"))
    erase_mentions(
        backlog,
        "account_id",
        ["payload_string", "payload_bytes", "error_message"],
        account_ids_df,
    )
    erase_rows(usage_table, "account_id", account_ids_df)
    usage_df = usage_table.read().selectExpr(
        "'usage' AS source", "record_id AS row_id", "account_id", "amount"
    )
    dead_letters_df = backlog.read().selectExpr(
        "'dead_letter' AS source", "error_id AS row_id", "payload_bytes"
    )
    return usage_df.unionByName(dead_letters_df, allowMissingColumns=True)
