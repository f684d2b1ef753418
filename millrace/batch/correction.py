"""Correct a table by overwriting it with the result of a query over its own rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, struct, xxhash64

from millrace.operators.typed_rows import split_typed_rows
from millrace.schema import REPEATED, Field, Schema
from millrace.session import materialize
from millrace.sources.queries import ReadOptions, read_rows
from millrace.tables.table import Load, align_columns
from millrace.tables.warehouse import Warehouse

VIOLATIONS = Field("violations", "STRING", REPEATED)


class CorrectionResult(NamedTuple):
    """The table's row count after correction, and the number of rows quarantined by this run."""

    kept: int
    quarantined: int


def correct_table(
    warehouse: Warehouse, address: str, query: str, schema: Schema, quarantine: str
) -> CorrectionResult:
    """Overwrite an existing table, however it was created, with the result of a query that may read it.

    Rows that violate ``schema`` are written with their ``VIOLATIONS`` to the ``quarantine`` table, which is
    created if needed. The query is fully materialized once before any changes, and invalid rows are
    quarantined before the overwrite. A run interrupted between the two writes is safe to retry.
    """
    table = warehouse.sink(address)
    corrected_df = materialize(
        align_columns(
            read_rows(warehouse, ReadOptions(query=query)), table.schema.spark_type
        )
    )
    valid_df, invalid_df = split_typed_rows(corrected_df, schema)
    quarantine_table = warehouse.create(
        quarantine, Schema.of(VIOLATIONS, *Schema.from_spark(table.schema.spark_type))
    )
    quarantined_count = quarantine_table.append(
        invalid_df, _build_idempotent_load(table.read(), corrected_df, schema)
    )
    return CorrectionResult(table.overwrite(valid_df), quarantined_count)


def _build_idempotent_load(
    existing_df: DataFrame, corrected_df: DataFrame, schema: Schema
) -> Load:
    """Derive a load id from the table's files, the corrected rows and the schema, so that retries are detected."""
    (last_file,) = (
        existing_df.select(input_file_name().alias("file")).agg(F.max("file")).first()
    )
    row_hash = xxhash64(lit(f"{last_file} {schema.to_json()}"), struct("*")).cast(
        "decimal(20, 0)"
    )
    count, checksum = corrected_df.agg(F.count("*"), F.sum(row_hash)).first()
    return Load(f"correction-{count}-{abs(checksum or 0)}", 0)
