"""Message topics backed by a Parquet directory or Kafka. Both use the ``MESSAGE_COLUMNS`` schema."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import files
from millrace.functions import sql, times
from millrace.session import write_and_count
from millrace.tables.table import Load

MESSAGE_COLUMNS = (
    "message_id bigint, topic string, ordering_key string, event_time timestamp, "
    "payload binary, attributes map<string, string>"
)

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_KAFKA_BATCH_RECORDS = 10_000_000

# A Kafka message ID packs the partition into the high bits and the offset into this many low bits.
_OFFSET_BITS = 44


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files under ``path``, optionally filtered to the topics in ``names``.

    A backlog is read in batches small enough for the cluster to cache, or of ``files_per_batch`` files.
    ``tasks`` repartitions input that has too few files to use the whole cluster; leave it unset for
    large input to avoid a shuffle.
    """

    path: str
    names: tuple[str, ...] = ()
    files_per_batch: int | None = None
    tasks: int | None = None

    def __str__(self) -> str:
        return ",".join((self.path, *self.names))

    def receives_from(self, other: Topic) -> bool:
        """Return whether messages published to ``other`` would be read from this topic."""
        if not isinstance(other, FolderTopic):
            return False
        url = urlsplit(self.path)
        other_url = urlsplit(other.path)
        is_subpath = f"{posixpath.abspath(other_url.path)}/".startswith(
            f"{posixpath.abspath(url.path)}/"
        )
        return (
            url.netloc == other_url.netloc
            and is_subpath
            and (not self.names or (*other.names, "")[0] in self.names)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        reader = spark.read.schema(MESSAGE_COLUMNS).option("recursiveFileLookup", True)
        return self._chosen(reader.parquet(self.path), None)

    def stream(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Stream messages, optionally only those published at or after ``since``."""
        reader = spark.readStream.schema(MESSAGE_COLUMNS).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes(spark))
        return self._chosen(reader.parquet(self.path), since)

    def publish(self, messages: DataFrame, load: Load | None = None) -> int:
        """Publish messages atomically and return the number written. Replaying a load is a no-op."""
        load = load or Load.one_off()
        defaults = {
            "message_id": f"xxhash64({sql.text(str(load))}, monotonically_increasing_id())",
            "topic": sql.text(self.names[0] if self.names else ""),
            "event_time": "current_timestamp()",
        }
        missing_column_exprs = (
            f"{value} AS {name}"
            for name, value in defaults.items()
            if name not in messages.columns
        )
        conformed_df = messages.selectExpr("*", *missing_column_exprs).to(
            StructType.fromDDL(MESSAGE_COLUMNS)
        )

        def write_messages(path: str) -> int:
            return write_and_count(conformed_df, lambda df: df.write.parquet(path))

        return (
            files.write_once(
                messages.sparkSession, f"{self.path}/{load}", write_messages
            )
            or 0
        )

    def _chosen(self, messages: DataFrame, since: datetime | None) -> DataFrame:
        if self.names:
            messages = messages.filter(f"topic IN ({sql.string_literals(self.names)})")
        messages = _filter_published_since(messages, since)
        return messages.repartition(self.tasks) if self.tasks else messages


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"kafka:{self.name}"

    def receives_from(self, other: Topic) -> bool:
        """Return whether messages published to ``other`` would be read from this topic."""
        return isinstance(other, KafkaTopic) and (self.servers, self.name) == (
            other.servers,
            other.name,
        )

    def stream(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Stream messages, optionally only those published at or after ``since``."""
        records = (
            spark.readStream.format("kafka").options(**self.read_options(since)).load()
        )
        return _filter_published_since(messages_from_kafka(records), since)

    def publish(self, messages: DataFrame, load: Load | None = None) -> int:
        """Publish messages and return the number sent. Replaying a load may produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        return write_and_count(
            messages_to_kafka(messages),
            lambda df: df.write.save(format="kafka", **options),
        )

    def read_options(self, since: datetime | None) -> dict[str, str]:
        start_options = {"startingOffsets": "earliest"}
        if since:
            since_ms = times.epoch_micros(since) // 1000
            start_options = {
                "startingTimestamp": str(since_ms),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
        }
        return {
            **connection_options,
            **start_options,
            "maxOffsetsPerTrigger": str(_KAFKA_BATCH_RECORDS),
            **self.options,
        }


Topic = FolderTopic | KafkaTopic


def max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, sized so that the cluster can cache the batch."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE


def create_folder_topic(spark: SparkSession, path: str, *names: str) -> FolderTopic:
    """Create a folder topic and its directory, so consumers can subscribe before anything is published."""
    files.make_folder(spark, path)
    return FolderTopic(path, names)


def messages_from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, keeping the last value for duplicate header keys."""
    is_last_occurrence = (
        "NOT array_contains(slice(headers.key, _place + 2, size(headers)), _header.key)"
    )
    headers_expr = (
        f"map_from_entries(filter(headers, (_header, _place) -> {is_last_occurrence}))"
    )
    return records.selectExpr(
        f"shiftleft(bigint(partition), {_OFFSET_BITS}) + offset AS message_id",
        "topic",
        f"{sql.decode_utf8('key')} AS ordering_key",
        "timestamp AS event_time",
        "value AS payload",
        f"transform_values({headers_expr}, (_key, _value) -> {sql.decode_utf8('_value')}) AS attributes",
    )


def messages_to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    key_expr = "ordering_key" if "ordering_key" in messages.columns else "NULL"
    return messages.selectExpr(
        f"cast({key_expr} AS binary) AS key",
        "payload AS value",
        "cast(map_entries(attributes) AS array<struct<key: string, value: binary>>) AS headers",
    )


def _filter_published_since(messages: DataFrame, since: datetime | None) -> DataFrame:
    return (
        messages.filter(f"event_time >= {times.timestamp_literal(since)}")
        if since
        else messages
    )
