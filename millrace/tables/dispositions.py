"""Batch writes controlled by write and create dispositions."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.errors import OptionError, SchemaError, TableNotEmptyError
from millrace.operators.conform import accepted, conform, refused
from millrace.operators.dead_letters import DEAD_LETTER_SCHEMA
from millrace.operators.typed_rows import split_typed_rows
from millrace.schema import Field, Schema
from millrace.session import materialize
from millrace.tables.foreign import Sink
from millrace.tables.layout import INGESTION_TIME, ByDay
from millrace.tables.warehouse import Warehouse

WRITE_APPEND, WRITE_TRUNCATE, WRITE_EMPTY = WRITE_DISPOSITIONS = (
    "WRITE_APPEND",
    "WRITE_TRUNCATE",
    "WRITE_EMPTY",
)
CREATE_IF_NEEDED, CREATE_NEVER = CREATE_DISPOSITIONS = (
    "CREATE_IF_NEEDED",
    "CREATE_NEVER",
)
UNPARTITIONED, BY_TIME = PARTITION_TYPES = ("None", "Time")


@dataclass(frozen=True)
class WriteOptions:
    """Options for writing to the target table. Partitioning applies only when the write creates the table."""

    write_disposition: str = WRITE_APPEND
    create_disposition: str = CREATE_IF_NEEDED
    partition_type: str = UNPARTITIONED
    partition_column: str = INGESTION_TIME

    def __post_init__(self) -> None:
        for value, allowed in (
            (self.write_disposition, WRITE_DISPOSITIONS),
            (self.create_disposition, CREATE_DISPOSITIONS),
            (self.partition_type, PARTITION_TYPES),
        ):
            if value not in allowed:
                raise OptionError(f"{value!r} is not one of {', '.join(allowed)}")


class WriteResult(NamedTuple):
    """The target table, the number of rows written, and the rejected rows with their ``violations``."""

    table: Sink
    written: int
    refused: DataFrame


def write_rows(
    warehouse: Warehouse,
    address: str,
    df: DataFrame,
    options: WriteOptions = WriteOptions(),
    schema: Schema | None = None,
) -> WriteResult:
    """Write typed rows, matching columns by name. Rows that lack a REQUIRED value or overflow are rejected.

    A missing table is created with ``schema``, which defaults to the DataFrame's schema.
    """
    table = open_target(
        warehouse,
        address,
        options,
        schema or Schema.from_spark(df.drop(INGESTION_TIME).schema),
    )
    return _write(table, *split_typed_rows(df, table.schema, strict=False), options)


def write_json(
    warehouse: Warehouse,
    address: str,
    json_df: DataFrame,
    options: WriteOptions = WriteOptions(),
    schema: Schema | None = None,
) -> WriteResult:
    """Write the JSON records in the ``payload`` column that match the table schema, and reject the rest."""
    table = open_target(warehouse, address, options, schema)
    validated_df = conform(json_df, table.schema)
    extra_columns = [INGESTION_TIME] if INGESTION_TIME in json_df.columns else []
    return _write(
        table, accepted(validated_df, *extra_columns), refused(validated_df), options
    )


def open_target(
    warehouse: Warehouse, address: str, options: WriteOptions, schema: Schema | None
) -> Sink:
    """Open or create the target table, enforcing the dispositions before any row is written.

    Without a schema, a missing table cannot be created and raises an error.
    """
    if (
        schema
        and options.create_disposition == CREATE_IF_NEEDED
        and not warehouse.exists(address)
    ):
        layout = (
            ByDay(options.partition_column)
            if options.partition_type == BY_TIME
            else None
        )
        return warehouse.create(address, schema, layout)
    table = warehouse.sink(address)
    if options.write_disposition == WRITE_EMPTY and not table.read().isEmpty():
        raise TableNotEmptyError(f"the table {address} already holds rows")
    return table


def open_dead_letters(warehouse: Warehouse, address: str, *extra_fields: Field) -> Sink:
    """Open a dead-letter table created by any tool. If missing, create it with ``extra_fields`` as leading columns."""
    table = open_target(
        warehouse,
        address,
        WriteOptions(),
        Schema.of(*extra_fields, *DEAD_LETTER_SCHEMA),
    )
    if not set(DEAD_LETTER_SCHEMA.names) <= set(table.schema.names):
        raise SchemaError(f"{address} exists and is not a dead-letter table")
    return table


def store(table: Sink, df: DataFrame, options: WriteOptions) -> int:
    """Append the rows, or overwrite the table if the disposition is WRITE_TRUNCATE."""
    return (
        table.overwrite(df)
        if options.write_disposition == WRITE_TRUNCATE
        else table.append(df)
    )


def _write(
    table: Sink, valid_df: DataFrame, rejected_df: DataFrame, options: WriteOptions
) -> WriteResult:
    """Write the valid rows. Rejected rows may be read from the target, so materialize them before truncating it."""
    if options.write_disposition == WRITE_TRUNCATE:
        rejected_df = materialize(rejected_df)
    return WriteResult(table, store(table, valid_df, options), rejected_df)
