"""Plans for streaming ingestion from topics into tables."""

import logging
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from millrace.batch.recovery import replay_dead_letters
from millrace.errors import MillraceError
from millrace.functions import times
from millrace.operators.dead_letters import (
    DEAD_LETTER_SCHEMA,
    attribute_records,
    extract_violations,
)
from millrace.operators.parsing import PARSE_ERROR_PREFIX
from millrace.plans.user_functions import pipes_to_json
from millrace.plans.workspace import (
    CATALOG_TABLE,
    PARCELS_TABLE,
    TOPIC_SCHEMAS,
    USAGE_TABLE,
    Dataset,
    Workspace,
    make_halt_predicate,
)
from millrace.reports.reconciliation import audit_ingest
from millrace.session import run_concurrently, create_literal_df
from millrace.streaming.consumer import StreamJob
from millrace.streaming.ingest import DEAD_LETTERS, TARGET, start_typed_ingest
from millrace.streaming.launch import IngestOptions, launch_ingest
from millrace.tables.address import dead_letter_address
from millrace.tables.compaction import compact
from millrace.tables.dispositions import BY_TIME, WriteOptions
from millrace.tables.table import LOAD_COLUMN
from millrace.tables.warehouse import Warehouse

ATTACHED_AT = datetime(2025, 3, 8, tzinfo=timezone.utc)
UPGRADED_AT = datetime(2025, 3, 9, tzinfo=timezone.utc)
PARCEL_ERRORS = "projects/demo-co/topics/parcel-errors"

_log = logging.getLogger(__name__)


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a ``usage`` subscription into the existing table, dropping invalid messages, and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(USAGE_TABLE, "usage_v1", copy_of="usage_records")
    options = IngestOptions(
        workspace.topic("usage"), USAGE_TABLE, use_subscription=True, drop_failures=True
    )
    launch_ingest(workspace.warehouse, options).wait()
    return target.read()


def ingest_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``catalog`` as a new consumer, skipping messages before its start time, and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(CATALOG_TABLE, "catalog_v1", copy_of="catalog_entries")
    options = IngestOptions(
        workspace.topic("catalog"),
        CATALOG_TABLE,
        start_time=ATTACHED_AT,
        drop_failures=True,
    )
    launch_ingest(workspace.warehouse, options).wait()
    return target.read()


def ingest_with_dead_letter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``usage`` into a target table and its dead-letter table, and return the dead letters.

    Parse failures include the raw bytes, attributes and error message. Rejected rows include their JSON
    and schema violations, and are identified by a null stack trace.
    """
    workspace = Workspace(spark, data_dir)
    workspace.create(USAGE_TABLE, "usage_v1")
    options = IngestOptions(
        workspace.topic("usage"), USAGE_TABLE, use_subscription=True
    )
    launch_ingest(workspace.warehouse, options).wait()
    return workspace.warehouse.read(options.dead_letters).selectExpr(
        "timestamp",
        "if(stacktrace IS NULL, NULL, payloadBytes) AS raw_bytes",
        "attributes",
        "if(stacktrace IS NULL, NULL, errorMessage) AS parse_message",
        f"if(stacktrace IS NULL, {extract_violations('errorMessage')}, NULL) AS violations",
        "if(stacktrace IS NULL, payloadString, NULL) AS row_json",
        "stacktrace",
    )


def ingest_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a ``catalog`` ingest between a batch's target and dead-letter writes, then restart it twice.

    Returns the rows of both tables, which match those of an uninterrupted run.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.create(CATALOG_TABLE, "catalog_v1")
    options = IngestOptions(
        workspace.replay("catalog"), CATALOG_TABLE, use_subscription=True
    )
    for run_options in (
        replace(options, halt_before=make_halt_predicate(1, DEAD_LETTERS)),
        options,
        options,
    ):
        launch_ingest(workspace.warehouse, run_options).wait()
    failures_df = workspace.warehouse.read(options.dead_letters).selectExpr(
        "timestamp AS failed_at"
    )
    return _union_by_destination(target.read(), failures_df)


def ingest_with_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the pipe-delimited ``legacy`` topic with a user function and return each delivery's final stage."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(CATALOG_TABLE, "catalog_v1")
    options = IngestOptions(
        workspace.topic("legacy"),
        CATALOG_TABLE,
        use_subscription=True,
        function=pipes_to_json,
    )
    launch_ingest(workspace.warehouse, options).wait()
    failures_df = workspace.warehouse.read(options.dead_letters).selectExpr(
        "if(stacktrace IS NULL, 'rejected', 'function') AS stage",
        "timestamp AS failed_at",
        "if(stacktrace IS NULL, NULL, payloadBytes) AS original",
    )
    return (
        target.read()
        .selectExpr("'loaded' AS stage", "*")
        .unionByName(failures_df, allowMissingColumns=True)
    )


def ingest_nested_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``parcels``, validating nested and repeated fields at every level, and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(PARCELS_TABLE, "parcels_v1")
    launch_ingest(
        workspace.warehouse,
        IngestOptions(workspace.topic("parcels"), PARCELS_TABLE, use_subscription=True),
    ).wait()
    return target.read()


def ingest_shared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``catalog`` (with a restart) and ``reseller`` concurrently into shared target and dead-letter tables."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(CATALOG_TABLE, "catalog_v1", copy_of="catalog_entries")

    def ingest_topic(topic: str) -> None:
        options = IngestOptions(
            workspace.replay(topic, batches=2),
            CATALOG_TABLE,
            use_subscription=True,
            subscription=topic,
        )
        if topic == "catalog":
            launch_ingest(
                workspace.warehouse,
                replace(options, halt_before=make_halt_predicate(1)),
            ).wait()
        launch_ingest(workspace.warehouse, options).wait()

    run_concurrently(spark, ingest_topic, ("catalog", "reseller"))
    return target.read()


def ingest_into_user_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``usage`` into a table with narrow numeric types and a dead-letter table, both created by plain Spark."""
    workspace = Workspace(spark, data_dir)
    narrow_types = {
        "score": "float",
        "amount": "decimal(18, 2)",
        "props": "struct<k: int, ratio: double>",
    }
    cast_columns = {
        name: col(name).cast(data_type) for name, data_type in narrow_types.items()
    }
    workspace.store_plainly(
        USAGE_TABLE, workspace.read("usage_records").limit(0).withColumns(cast_columns)
    )
    options = IngestOptions(
        workspace.topic("usage"), USAGE_TABLE, use_subscription=True
    )
    existing_dead_letters_df = (
        workspace.read("error_records")
        .drop("error_id", "topic")
        .toDF(*DEAD_LETTER_SCHEMA.names)
    )
    workspace.store_plainly(options.dead_letters, existing_dead_letters_df)
    launch_ingest(workspace.warehouse, options).wait()
    loaded_df = workspace.warehouse.read(USAGE_TABLE).select(
        "record_id", "score", "amount", "clock", "props.k"
    )
    return _union_by_destination(
        loaded_df,
        workspace.warehouse.read(options.dead_letters).selectExpr(
            "timestamp AS failed_at"
        ),
    )


def launch_with_error_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``parcels``, publishing failures to an error topic, and return the loaded rows and failed messages."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(PARCELS_TABLE, "parcels_v1")
    error_topic = workspace.new_topic(PARCEL_ERRORS)
    options = IngestOptions(
        workspace.topic("parcels"),
        PARCELS_TABLE,
        use_subscription=True,
        error_topic=error_topic,
    )
    _log.info(
        "ingested: %s", launch_ingest(workspace.warehouse, options).wait().counters
    )
    error_expr = "attributes['errorMessage']"
    published_df = error_topic.read(spark).selectExpr(
        "payload",
        "sort_array(map_keys(attributes)) AS attribute_keys",
        "attributes['timestamp'] AS failed_at_text",
        f"if(startswith({error_expr}, '{PARSE_ERROR_PREFIX}'), {error_expr}, NULL) AS parse_message",
        f"{extract_violations(error_expr)} AS violations",
    )
    return _union_by_destination(
        target.read().select("parcel_id"), published_df, "error_topic"
    )


def _union_by_destination(
    loaded_df: DataFrame,
    failures_df: DataFrame,
    failure_destination: str = "dead_letter",
) -> DataFrame:
    failures_df = failures_df.selectExpr(f"'{failure_destination}' AS destination", "*")
    return loaded_df.selectExpr("'target' AS destination", "*").unionByName(
        failures_df, allowMissingColumns=True
    )


def launch_configured_ingests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured ingest jobs concurrently and report the row counts each one wrote.

    A job with an invalid config or a missing target table is skipped without affecting the others.
    """
    dataset = Dataset(spark, data_dir)

    def run_job(config: Row) -> tuple:
        source = "subscription" if config.use_subscription else "topic"
        job_info = (
            config.job_name,
            source,
            dead_letter_address(config.table_spec, config.deadletter_spec),
        )
        try:
            job = _launch(dataset, config)
        except MillraceError as exc:
            _log.warning("%s was not started: %s", config.job_name, exc)
            return (*job_info, False, None, None)
        counters = job.wait().counters
        return (*job_info, True, counters[TARGET], counters[DEAD_LETTERS])

    configs_df = dataset.read("launch_options").selectExpr(
        "*", f"{times.to_utc_wall_clock('start_time')} AS start_in_utc"
    )
    schema = "job_name string, source string, deadletter_table string, started boolean, loaded_rows bigint, dead_rows bigint"
    return create_literal_df(
        spark, run_concurrently(spark, run_job, configs_df.collect()), schema
    )


def _launch(dataset: Dataset, config: Row) -> StreamJob:
    options = IngestOptions(
        dataset.topic(config.topic),
        config.table_spec,
        use_subscription=bool(config.use_subscription),
        start_time=config.start_in_utc,
        dead_letter_table=config.deadletter_spec,
    )
    warehouse = Warehouse.scratch(dataset.spark)
    warehouse.create(options.table, dataset.schema(config.schema_id))
    return launch_ingest(warehouse, options)


def write_time_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``catalog`` into a new table partitioned by publish date and return each row with its partition."""
    return _ingest_by_day(Workspace(spark, data_dir), "catalog", CATALOG_TABLE)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``parcels``, then reconcile each day's deliveries against the target and dead-letter tables."""
    workspace = Workspace(spark, data_dir)
    loaded_df = _ingest_by_day(workspace, "parcels", PARCELS_TABLE)
    return audit_ingest(
        workspace.recorded("parcels"),
        loaded_df,
        workspace.dead_letters(PARCELS_TABLE).read(),
    )


def _ingest_by_day(workspace: Workspace, topic: str, address: str) -> DataFrame:
    options = IngestOptions(
        workspace.topic(topic),
        address,
        use_subscription=True,
        write=WriteOptions(partition_type=BY_TIME),
        schema=workspace.schema(TOPIC_SCHEMAS[topic]),
    )
    launch_ingest(workspace.warehouse, options).wait()
    return workspace.warehouse.table(address).read_with_slot()


def compact_ingested_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a ``catalog`` ingest after four batches, compact the table, resume the ingest and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(CATALOG_TABLE, "catalog_v1")
    options = IngestOptions(
        workspace.replay("catalog", batches=6),
        CATALOG_TABLE,
        use_subscription=True,
        drop_failures=True,
    )
    launch_ingest(
        workspace.warehouse, replace(options, halt_before=make_halt_predicate(4))
    ).wait()
    _log.info("compacted: %s", compact(target, target_file_bytes=256 * 1024 * 1024))
    launch_ingest(workspace.warehouse, options).wait()
    return target.read()


def stream_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``usage`` up to a cutoff, widen the schema to ``usage_v2``, resume the ingest and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(USAGE_TABLE, "usage_v1")
    new_schema = workspace.schema("usage_v2")
    topic = replace(workspace.new_topic("usage"), tasks=workspace.topic().tasks)
    options = IngestOptions(topic, USAGE_TABLE, use_subscription=True)
    topic.publish(
        workspace.recorded("usage").filter(
            f"event_time < {times.timestamp_literal(UPGRADED_AT)}"
        )
    )
    launch_ingest(workspace.warehouse, options).wait()
    target.widen(new_schema)
    topic.publish(
        workspace.recorded("usage").filter(
            f"event_time >= {times.timestamp_literal(UPGRADED_AT)}"
        )
    )
    launch_ingest(workspace.warehouse, options).wait()
    return target.read()


def ingest_and_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``usage`` in two phases, widening the schema and replaying the dead letters after each.

    Returns every delivery with the stage that loaded it, derived from the load name.
    """
    workspace = Workspace(spark, data_dir)
    target = workspace.create(USAGE_TABLE, "usage_strict")
    dead_letters = workspace.dead_letters(USAGE_TABLE)
    topic = replace(workspace.new_topic("usage"), tasks=workspace.topic().tasks)
    before_upgrade = f"event_time < {times.timestamp_literal(UPGRADED_AT)}"
    for stage, predicate, schema_id in (
        ("replay_1", before_upgrade, "usage_v1"),
        ("replay_2", f"NOT {before_upgrade}", "usage_v2"),
    ):
        topic.publish(workspace.recorded("usage").filter(predicate))
        launch_ingest(
            workspace.warehouse,
            IngestOptions(topic, USAGE_TABLE, use_subscription=True),
        ).wait()
        target.widen(workspace.schema(schema_id))
        replay_dead_letters(dead_letters, target, stage)
    stage = f"if(startswith({LOAD_COLUMN}, 'replay'), substring_index({LOAD_COLUMN}, '-', 1), 'ingest') AS stage"
    loaded_df = target.scan().selectExpr(
        stage, "record_id", "usage_type", "amount", "seen_at", "coupon"
    )
    failures_df = dead_letters.read().selectExpr(
        "'dead_letter' AS stage", "timestamp AS failed_at"
    )
    return loaded_df.unionByName(failures_df, allowMissingColumns=True)


def read_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a ``catalog`` subscription across a restart and return the received messages."""
    workspace = Workspace(spark, data_dir)
    messages_df = workspace.replay("catalog", batches=2).stream(spark)
    output_topic = workspace.new_topic("catalog")
    workspace.run_with_restart(
        lambda consumer: StreamJob(
            messages_df, consumer, {"received": output_topic.publish}
        )
    )
    return _format_messages(output_topic.read(spark))


def read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``catalog`` as a new consumer and return the messages published since its start time."""
    workspace = Workspace(spark, data_dir)
    messages_df = replace(workspace.topic("catalog"), tasks=None).stream(
        spark, ATTACHED_AT
    )
    output_topic = workspace.new_topic("catalog")
    StreamJob(
        messages_df, workspace.consumer(), {"received": output_topic.publish}
    ).wait()
    return _format_messages(output_topic.read(spark))


def _format_messages(messages_df: DataFrame) -> DataFrame:
    return messages_df.selectExpr(
        "* EXCEPT (attributes)", f"{attribute_records('attributes')} AS attributes"
    )


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream of typed rows to an existing table, dead-lettering rejected rows, and return the table."""
    return _stream_usage_records(Workspace(spark, data_dir), "usage_v1", strict=False)[
        0
    ]


def stream_typed_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed rows into a ``usage_strict`` table and return loaded rows and the violations of rejected rows."""
    loaded_df, dead_letters_df = _stream_usage_records(
        Workspace(spark, data_dir), "usage_strict", strict=True
    )
    rejected_df = dead_letters_df.selectExpr(
        f"{extract_violations('errorMessage')} AS violations",
        "from_json(payloadString, 'record_id bigint').record_id AS record_id",
    )
    return _union_by_destination(
        loaded_df.selectExpr("cast(array() AS array<string>) AS violations", "*"),
        rejected_df,
    )


def _stream_usage_records(
    workspace: Workspace, schema_id: str, strict: bool
) -> tuple[DataFrame, DataFrame]:
    target = workspace.create(USAGE_TABLE, schema_id)
    dead_letters = workspace.dead_letters(USAGE_TABLE)
    start_typed_ingest(
        workspace.stream("usage_records"),
        workspace.consumer(),
        target,
        dead_letters,
        strict,
    ).wait()
    return target.read(), dead_letters.read()
