"""Partitioning schemes that split a table into independently readable and replaceable partitions."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql.types import StructField

from millrace.errors import OptionError
from millrace.functions import sql, times
from millrace.schema import Schema

INGESTION_TIME = "_PARTITIONTIME"
DAY_COLUMN = "partition_day"
BUCKET_COLUMN = "key_bucket"
DESTINATION = "routed_to"


@dataclass(frozen=True)
class ByDay:
    """Partitions by a column's UTC date, with a separate partition for nulls.

    The default column is the ingestion time, of which only the date is stored. Writers may supply it
    as an extra column; otherwise it defaults to the write time.
    """

    source: str = INGESTION_TIME
    column = DAY_COLUMN

    @property
    def sources(self) -> tuple[str, ...]:
        return (self.source,)

    def check(self, schema: Schema) -> None:
        if self.source == INGESTION_TIME:
            return
        field = schema.get(self.source)
        if (
            field is None
            or field.repeated
            or field.type not in ("DATE", "DATETIME", "TIMESTAMP")
        ):
            raise OptionError(
                f"the partition column {self.source!r} is missing or holds no date or time"
            )

    def value(self, schema: Schema) -> str:
        is_timezone_aware = (
            self.source == INGESTION_TIME or schema.get(self.source).type == "TIMESTAMP"
        )
        source_column = sql.name(self.source)
        return (
            times.to_utc_date(source_column)
            if is_timezone_aware
            else f"cast({source_column} AS date)"
        )

    @property
    def ddl(self) -> str:
        return f"{self.column} date COMMENT {sql.text(self.source)}"


@dataclass(frozen=True)
class ByKey:
    """Partitions by hash bucket of a key, so that a merge can skip unchanged buckets."""

    sources: tuple[str, ...]
    buckets: int
    column = BUCKET_COLUMN

    def check(self, schema: Schema) -> None:
        if (
            self.buckets < 1
            or not self.sources
            or not set(self.sources) <= set(schema.names)
        ):
            raise OptionError(
                f"cannot split {schema.names} into {self.buckets} buckets of {self.sources}"
            )

    def value(self, schema: Schema) -> str:
        key_exprs = (
            f"cast({sql.name(key)} AS {schema.get(key).spark_type.simpleString()})"
            for key in self.sources
        )
        return f"int(pmod(xxhash64({', '.join(key_exprs)}), {self.buckets}))"

    @property
    def ddl(self) -> str:
        return f"{self.column} int COMMENT {sql.text(json.dumps({'keys': self.sources, 'buckets': self.buckets}))}"


@dataclass(frozen=True)
class ByDestination:
    """Partitions by destination table address, which writers supply in the ``DESTINATION`` column."""

    column = DESTINATION
    sources = (DESTINATION,)
    ddl = f"{DESTINATION} string COMMENT 'address'"

    def check(self, schema: Schema) -> None:
        """No validation is needed: rows of any schema can be routed."""

    def value(self, schema: Schema) -> str:
        return self.column


Layout = ByDay | ByKey | ByDestination


def layout_from_column(column: StructField) -> Layout | None:
    """Return the layout encoded in a catalog column's name and comment, if any."""
    comment = column.metadata.get("comment")
    if comment and column.name == DAY_COLUMN:
        return ByDay(comment)
    if comment and column.name == BUCKET_COLUMN:
        bucket_spec = json.loads(comment)
        return ByKey(tuple(bucket_spec["keys"]), bucket_spec["buckets"])
    return ByDestination() if column.name == DESTINATION else None
