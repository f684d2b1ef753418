"""Input tables and scratch storage for the plans."""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from millrace import files
from millrace.errors import SchemaError
from millrace.operators.conform import accepted, conform
from millrace.operators.dead_letters import ERRORS_TYPE
from millrace.operators.envelopes import wrap_messages
from millrace.schema import Field, Schema
from millrace.sources.topics import (
    MESSAGE_COLUMNS,
    FolderTopic,
    max_batch_bytes,
    create_folder_topic,
)
from millrace.streaming.consumer import Consumer, StreamJob
from millrace.tables.address import dead_letter_address
from millrace.tables.dispositions import open_dead_letters
from millrace.tables.layout import Layout
from millrace.tables.table import Table
from millrace.tables.warehouse import Warehouse

USAGE_TABLE = "demo-co:metering.usage"
CATALOG_TABLE = "demo-co:shop.entries"
PARCELS_TABLE = "demo-co:shipping.parcels"

TOPIC_SCHEMAS = {
    "usage": "usage_v1",
    "catalog": "catalog_v1",
    "reseller": "catalog_v1",
    "parcels": "parcels_v1",
}

_ENVELOPE = "failure_id bigint, event_time timestamp, original {}, payload string, error_message string, stacktrace string"
_LINES = "line_id bigint, file_name string, line_text string"
INPUT_COLUMNS = {
    "catalog_entries": "id string, name string, description string",
    "error_log_lines": _LINES,
    "error_records": (
        "error_id bigint, topic string, error_time timestamp, payload_string string, payload_bytes binary, "
        "attributes array<struct<key: string, value: string>>, error_message string, stacktrace string"
    ),
    "insert_errors": (
        f"insert_id bigint, table_spec string, row_json string, event_time timestamp, errors {ERRORS_TYPE}"
    ),
    "json_file_lines": _LINES,
    "launch_options": (
        "job_name string, topic string, use_subscription boolean, start_time timestamp, "
        "table_spec string, deadletter_spec string, schema_id string"
    ),
    "message_failures": _ENVELOPE.format(
        "struct<payload: binary, attributes: map<string, string>>"
    ),
    "string_failures": _ENVELOPE.format("string"),
    "table_schemas": "schema_id string, schema_json string",
    "topic_messages": MESSAGE_COLUMNS,
    "triage_labels": "error_id bigint, cause string",
    "usage_records": (
        "record_id bigint, account_id bigint, entry_id string, usage_type string, site string, billable boolean, "
        "digest binary, billing_day date, local_at timestamp_ntz, score double, amount decimal(38, 9), "
        "tags array<string>, clock string, seen_at timestamp, props struct<k: bigint, ratio: double>, build string"
    ),
}

# Target task size for small inputs. Parsing costs far more than scanning, so they are worth repartitioning.
_SPREAD_BYTES_PER_TASK = 128 * 1024
# At this many bytes per core the scan already uses every core, so the input is not repartitioned.
_LARGE_BYTES_PER_CORE = 16 * 1024 * 1024
_REPLAY_BYTES_PER_FILE = 512 * 1024


class Dataset:
    """A directory with one ``<name>.parquet`` file or subdirectory for each table in ``INPUT_COLUMNS``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.cores = spark.sparkContext.defaultParallelism

    def path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_COLUMNS[table_name]).parquet(
            self.path(table_name)
        )

    def spread(self, table_name: str) -> DataFrame:
        """Read an input table, repartitioning it if needed to parallelize expensive per-row work."""
        num_partitions = self._tasks(self.path(table_name))
        return (
            self.read(table_name).repartition(num_partitions)
            if num_partitions
            else self.read(table_name)
        )

    def stream(self, table_name: str) -> DataFrame:
        reader = self.spark.readStream.schema(INPUT_COLUMNS[table_name]).option(
            "maxBytesPerTrigger", max_batch_bytes(self.spark)
        )
        return reader.parquet(self.path(table_name), recursiveFileLookup=True)

    def topic(self, *topic_names: str) -> FolderTopic:
        """Return a source of recorded deliveries for the given topics, or for all topics if none are given."""
        return FolderTopic(
            self.path("topic_messages"),
            topic_names,
            tasks=self._tasks(self.path("topic_messages")),
        )

    def messages(self, *topic_names: str) -> DataFrame:
        """Read the topics' deliveries as a batch, repartitioned as needed for parsing."""
        return self.topic(*topic_names).read(self.spark)

    def recorded(self, *topic_names: str) -> DataFrame:
        """Read the topics' deliveries as a batch, in storage order."""
        return FolderTopic(self.path("topic_messages"), topic_names).read(self.spark)

    def schema(self, schema_id: str | None) -> Schema:
        if schema_id not in self._declarations:
            raise SchemaError(f"no schema is declared as {schema_id!r}")
        return Schema.from_json(self._declarations[schema_id])

    def topic_schemas(self) -> dict[str, Schema]:
        return {
            topic: self.schema(schema_id) for topic, schema_id in TOPIC_SCHEMAS.items()
        }

    def sound_messages(self, topic: str, *extra_columns: str) -> DataFrame:
        """Return typed rows for the deliveries that are valid against the topic's schema."""
        return accepted(
            conform(
                wrap_messages(self.messages(topic)), self.schema(TOPIC_SCHEMAS[topic])
            ),
            *extra_columns,
        )

    def sound_lines(self, *extra_columns: str) -> DataFrame:
        """Return typed rows for the file lines that are valid against ``usage_v1``."""
        return accepted(
            conform(
                self.spread("json_file_lines"), self.schema("usage_v1"), "line_text"
            ),
            *extra_columns,
        )

    @cached_property
    def _declarations(self) -> dict[str, str]:
        return dict(self.read("table_schemas").collect())

    def _tasks(self, path: str) -> int | None:
        size_bytes = files.size(self.spark, path)
        num_tasks = min(self.cores, size_bytes // _SPREAD_BYTES_PER_TASK)
        return (
            num_tasks
            if num_tasks > 1 and size_bytes < self.cores * _LARGE_BYTES_PER_CORE
            else None
        )


class Workspace(Dataset):
    """A dataset with a scratch warehouse for a single plan run."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.warehouse = Warehouse.scratch(spark)

    def folder(self, name: str) -> str:
        return f"{self.warehouse.root}/{name}"

    def create(
        self,
        address: str,
        schema_id: str,
        copy_of: str | None = None,
        layout: Layout | None = None,
    ) -> Table:
        """Create a table with a declared schema, optionally populated from the input table ``copy_of``."""
        table = self.warehouse.create(address, self.schema(schema_id), layout)
        if copy_of:
            table.append(self.read(copy_of))
        return table

    def register(self, address: str, table_name: str) -> str:
        """Register an input table in the warehouse at ``address`` and return the address."""
        self.warehouse.register(
            address, self.path(table_name), INPUT_COLUMNS[table_name]
        )
        return address

    def store_plainly(self, address: str, df: DataFrame) -> None:
        """Write ``df`` as a plain Parquet table, as an external tool would, and register it."""
        df.write.parquet(self.warehouse.folder(address))
        self.warehouse.register(address, self.warehouse.folder(address))

    def dead_letters(self, target: str, *extra_fields: Field) -> Table:
        """Open the default dead-letter table for a target table."""
        return open_dead_letters(
            self.warehouse, dead_letter_address(target), *extra_fields
        )

    def consumer(self, name: str = "main") -> Consumer:
        return Consumer(self.warehouse.position_folder(name))

    def new_topic(self, *topic_names: str) -> FolderTopic:
        """Create an empty message directory for one or more topics."""
        return create_folder_topic(
            self.spark, self.folder(f"topics/{'-'.join(topic_names)}"), *topic_names
        )

    def replay(self, *topic_names: str, batches: int = 3) -> FolderTopic:
        """Return a source that replays the topics' deliveries in at least ``batches`` size-limited micro-batches.

        Deliveries are read in place unless there are too few files for that many batches, in which
        case they are republished into more files, preserving arrival order.
        """
        topic = self.topic(*topic_names)
        bytes_per_batch = files.size(self.spark, topic.path) // batches
        if bytes_per_batch >= max_batch_bytes(self.spark):
            return topic
        recorded_df = self.recorded(*topic_names)
        if len(recorded_df.inputFiles()) < batches:
            num_partitions = batches * min(
                self.cores, math.ceil(bytes_per_batch / _REPLAY_BYTES_PER_FILE)
            )
            indexed_df = recorded_df.selectExpr(
                "*", "monotonically_increasing_id() AS arrival"
            )
            topic = FolderTopic(
                self.folder(f"replays/{'-'.join(topic_names) or 'all'}")
            )
            topic.publish(indexed_df.repartitionByRange(num_partitions, "arrival"))
            recorded_df = topic.read(self.spark)
        return replace(
            topic, files_per_batch=max(1, len(recorded_df.inputFiles()) // batches)
        )

    def run_with_restart(
        self, start_job: Callable[[Consumer], StreamJob], halt_before: str | None = None
    ) -> StreamJob:
        """Run a stream, stop it before its second micro-batch (or that batch's named output), then restart it."""
        start_job(
            replace(self.consumer(), halt_before=make_halt_predicate(1, halt_before))
        ).wait()
        return start_job(self.consumer()).wait()


def make_halt_predicate(
    batch_id: int, output: str | None = None
) -> Callable[[int, str], bool]:
    """Build a ``Consumer.halt_before`` predicate that stops the job before a batch (0-based) or one of its outputs."""
    return lambda next_batch_id, next_output: next_batch_id == batch_id and output in (
        None,
        next_output,
    )
