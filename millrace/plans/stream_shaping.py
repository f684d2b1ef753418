"""Streaming ingestion plans that deduplicate, upsert, explode, split and route records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.functions import sql
from millrace.operators.conform import OK, accepted, conform
from millrace.operators.dead_letters import extract_outcome
from millrace.operators.routing import Route
from millrace.plans.workspace import (
    CATALOG_TABLE,
    PARCELS_TABLE,
    USAGE_TABLE,
    Workspace,
)
from millrace.schema import Schema
from millrace.streaming.consumer import Consumer, StreamJob
from millrace.streaming.fan_out import (
    CHILDREN,
    UNROUTABLE_ERROR,
    RoutedTables,
    start_parent_child_ingest,
    start_routing_ingest,
)
from millrace.streaming.ingest import (
    DEAD_LETTERS,
    MESSAGE_ID,
    POSITION,
    start_unbatching_ingest,
)
from millrace.streaming.keyed import (
    VERSION_FIELDS,
    open_seen_messages,
    start_deduplicating_ingest,
    start_upserting_ingest,
)
from millrace.tables.change_log import open_latest_versions
from millrace.tables.layout import DESTINATION

PIECES_TABLE = "demo-co:shipping.pieces"


def stream_dedup_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``usage``, deduplicating redelivered messages even across a restart, and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse.create(
        USAGE_TABLE, Schema.of(MESSAGE_ID, *workspace.schema("usage_v1"))
    )
    dead_letters = workspace.dead_letters(USAGE_TABLE)
    dedup_state = open_seen_messages(workspace.warehouse, f"{USAGE_TABLE}_seen")
    messages_df = workspace.replay("usage").stream(spark)
    workspace.run_with_restart(
        lambda consumer: start_deduplicating_ingest(
            messages_df, consumer, target, dead_letters, dedup_state
        )
    )
    return target.read()


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``catalog`` and ``reseller``, keeping the latest row per ID and preferring ``catalog`` on ties."""
    workspace = Workspace(spark, data_dir)
    order_by = ("event_time", "topic = 'catalog'", "message_id")
    schema = Schema.of(*workspace.schema("catalog_v1"), *VERSION_FIELDS)
    target = open_latest_versions(
        workspace.warehouse, CATALOG_TABLE, schema, ["id"], order_by
    )
    messages_df = workspace.replay("catalog", "reseller").stream(spark)
    dead_letters = workspace.dead_letters(CATALOG_TABLE)
    workspace.run_with_restart(
        lambda consumer: start_upserting_ingest(
            messages_df, consumer, target, dead_letters
        ),
        DEAD_LETTERS,
    )
    return target.read()


def stream_unbatch_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``usage``, exploding arrays, and return each loaded or dead-lettered record's position and outcome."""
    workspace = Workspace(spark, data_dir)
    target = workspace.warehouse.create(
        USAGE_TABLE, Schema.of(MESSAGE_ID, POSITION, *workspace.schema("usage_v1"))
    )
    dead_letters = workspace.dead_letters(USAGE_TABLE, MESSAGE_ID, POSITION)
    start_unbatching_ingest(
        workspace.topic("usage").stream(spark),
        workspace.consumer(),
        target,
        dead_letters,
    ).wait()
    lineage_cols = ("message_id", "int(position) AS position")
    loaded_df = target.read().selectExpr(
        *lineage_cols, f"'{OK}' AS outcome", "record_id", "amount", "seen_at"
    )
    failures_df = dead_letters.read().selectExpr(
        *lineage_cols, f"{extract_outcome('errorMessage')} AS outcome"
    )
    return loaded_df.unionByName(failures_df, allowMissingColumns=True)


def stream_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``parcels`` into parent and child tables, restarting between the writes, and return the child table."""
    workspace = Workspace(spark, data_dir)
    schema = workspace.schema("parcels_v1")
    dead_letters = workspace.dead_letters(PARCELS_TABLE)
    messages_df = workspace.replay("parcels", batches=2).stream(spark)

    def start_job(consumer: Consumer) -> StreamJob:
        return start_parent_child_ingest(
            messages_df,
            consumer,
            workspace.warehouse,
            schema,
            dead_letters,
            parent_table=PARCELS_TABLE,
            child_table=PIECES_TABLE,
            list_field="pieces",
            parent_key="parcel_id",
        )

    workspace.run_with_restart(start_job, CHILDREN)
    return workspace.warehouse.read(PIECES_TABLE).withColumn(
        "position", expr("int(position)")
    )


def route_by_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route ``usage`` to one table per site and usage type, and return each valid row with its destination."""
    workspace = Workspace(spark, data_dir)
    schema = workspace.schema("usage_v1")
    dead_letters = workspace.dead_letters(USAGE_TABLE)
    destinations = RoutedTables(
        workspace.warehouse,
        Route(USAGE_TABLE, "site_{site}", "usage_{usage_type}"),
        schema,
    )
    start_routing_ingest(
        workspace.topic("usage").stream(spark),
        workspace.consumer(),
        destinations,
        dead_letters,
    ).wait()
    output_cols = ("record_id", "site", "usage_type", "amount")
    routing_failures_df = dead_letters.read().filter(
        f"errorMessage = {sql.text(UNROUTABLE_ERROR)}"
    )
    unroutable_df = accepted(
        conform(routing_failures_df, schema, "payloadString")
    ).selectExpr("string(NULL) AS destination", *output_cols)
    return unroutable_df.union(destinations.read().select(DESTINATION, *output_cols))
