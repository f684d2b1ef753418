"""Plans for batch loads and updates to stored tables."""

import logging
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.batch.correction import correct_table
from millrace.batch.loading import SCHEMALESS_SCHEMA, load_files_strictly, load_lines
from millrace.errors import MissingTableError, TableNotEmptyError
from millrace.plans.workspace import CATALOG_TABLE, USAGE_TABLE, Workspace
from millrace.session import create_literal_df
from millrace.sources.text_files import read_lines, write_error_log, write_lines
from millrace.tables.dispositions import (
    BY_TIME,
    CREATE_IF_NEEDED,
    CREATE_NEVER,
    WRITE_EMPTY,
    WRITE_TRUNCATE,
    WriteOptions,
    write_json,
    write_rows,
)
from millrace.tables.layout import ByDay, ByKey
from millrace.tables.merging import insert_missing, overwrite_day_partitions, upsert

BACKFILL_DAYS = (date(2025, 2, 22), date(2025, 3, 3))
QUARANTINE_TABLE = f"{USAGE_TABLE}_quarantine"
FILL_SEEN_AT_QUERY = f"""
SELECT * EXCEPT (seen_at), coalesce(seen_at, timestamp_seconds(86400L * unix_date(billing_day))) AS seen_at
FROM `{USAGE_TABLE}`
"""

_log = logging.getLogger(__name__)


def load_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usage records from text files into a new table, log invalid lines, and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(USAGE_TABLE, "usage_v1")
    lines_df = workspace.spread("json_file_lines").select("line_text")
    # Each row must remain a single record on disk, even if it contains a newline.
    separator = (
        "\n"
        if workspace.read("json_file_lines")
        .filter(r"contains(line_text, '\n')")
        .isEmpty()
        else f"<{uuid4()}>"
    )
    write_lines(lines_df, workspace.folder("incoming"), separator=separator)
    counts = load_lines(
        read_lines(spark, workspace.folder("incoming"), separator),
        target,
        lambda failures_df: write_error_log(
            failures_df, workspace.folder("error_log"), shards=None
        ).entries,
    )
    _log.info("loaded the files: %s", counts)
    return target.read()


def json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each file on an all-or-nothing basis and return its load result or first invalid line."""
    workspace = Workspace(spark, data_dir)
    return load_files_strictly(
        workspace.spread("json_file_lines"),
        workspace.warehouse.create(USAGE_TABLE, SCHEMALESS_SCHEMA),
    )


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the catalog table on first write, then append ``reseller`` rows with a different column order."""
    workspace = Workspace(spark, data_dir)
    write_rows(
        workspace.warehouse,
        CATALOG_TABLE,
        workspace.read("catalog_entries"),
        schema=workspace.schema("catalog_v1"),
    )
    reordered_df = workspace.sound_messages("reseller").select(
        "description", "name", "id"
    )
    return write_rows(workspace.warehouse, CATALOG_TABLE, reordered_df).table.read()


def write_table_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the usage table with the file lines that match its schema and return the table."""
    workspace = Workspace(spark, data_dir)
    workspace.create(USAGE_TABLE, "usage_v1", copy_of="usage_records")
    payloads_df = workspace.spread("json_file_lines").withColumnRenamed(
        "line_text", "payload"
    )
    return write_json(
        workspace.warehouse,
        USAGE_TABLE,
        payloads_df,
        WriteOptions(WRITE_TRUNCATE, CREATE_NEVER),
    ).table.read()


def write_table_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt a ``WRITE_EMPTY`` load into a missing, a new, a populated and an empty table and return each result."""
    workspace = Workspace(spark, data_dir)
    warehouse = workspace.warehouse
    entries_df = workspace.read("catalog_entries")
    empty_table = f"{CATALOG_TABLE}_next"
    schema = workspace.create(empty_table, "catalog_v1").schema

    def try_write(address: str, create_disposition: str) -> tuple[str, int | None]:
        try:
            write_rows(
                warehouse,
                address,
                entries_df,
                WriteOptions(WRITE_EMPTY, create_disposition),
                schema,
            )
            status = "written"
        except MissingTableError:
            status = "missing_table"
        except TableNotEmptyError:
            status = "not_empty"
        return status, (
            warehouse.read(address).count() if warehouse.exists(address) else None
        )

    attempts = [
        (1, *try_write(CATALOG_TABLE, CREATE_NEVER)),
        (2, *try_write(CATALOG_TABLE, CREATE_IF_NEEDED)),
        (3, *try_write(CATALOG_TABLE, CREATE_IF_NEEDED)),
        (4, *try_write(empty_table, CREATE_NEVER)),
    ]
    return create_literal_df(
        spark, attempts, "attempt int, status string, rows_after bigint"
    )


USAGE_BY_DAY_SQL = """
SELECT CAST(make_timestamp(epoch_us(seen_at)) AS DATE) AS partition_day,
       * REPLACE (make_timestamp(epoch_us(seen_at)) AS seen_at)
FROM usage_records
"""


def write_column_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy usage records into a table partitioned by ``seen_at`` date and return its rows with their partition day."""
    workspace = Workspace(spark, data_dir)
    options = WriteOptions(partition_type=BY_TIME, partition_column="seen_at")
    return write_rows(
        workspace.warehouse, USAGE_TABLE, workspace.read("usage_records"), options
    ).table.read_with_slot()


def upsert_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest ``catalog`` update for each id into the catalog table and return the table."""
    workspace = Workspace(spark, data_dir)
    layout = ByKey(("id",), workspace.cores)
    target = workspace.create(CATALOG_TABLE, "catalog_v1", "catalog_entries", layout)
    order_columns = ("event_time", "message_id")
    upsert(
        target,
        workspace.sound_messages("catalog", *order_columns),
        ["id"],
        order_columns,
    )
    return target.read()


def merge_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first valid file line for each ``record_id`` missing from the usage table and return the table."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(USAGE_TABLE, "usage_v1", copy_of="usage_records")
    insert_missing(target, workspace.sound_lines("line_id"), ["record_id"], ["line_id"])
    return target.read()


def backfill_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the usage table's ``BACKFILL_DAYS`` range from files and return its rows with their partition day."""
    workspace = Workspace(spark, data_dir)
    target = workspace.create(
        USAGE_TABLE, "usage_v1", "usage_records", ByDay("seen_at")
    )
    overwrite_day_partitions(target, workspace.sound_lines(), *BACKFILL_DAYS)
    return target.read_with_slot()


def repair_table_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ``seen_at`` in a plain Parquet table, quarantine ``usage_strict`` violations, and return both tables."""
    workspace = Workspace(spark, data_dir)
    workspace.store_plainly(USAGE_TABLE, workspace.read("usage_records"))
    correct_table(
        workspace.warehouse,
        USAGE_TABLE,
        FILL_SEEN_AT_QUERY,
        workspace.schema("usage_strict"),
        QUARANTINE_TABLE,
    )
    empty_violations_expr = "cast(array() AS array<string>) AS violations"
    valid_df = workspace.warehouse.read(USAGE_TABLE).selectExpr(
        "'table' AS place", empty_violations_expr, "*"
    )
    return valid_df.unionByName(
        workspace.warehouse.read(QUARANTINE_TABLE).selectExpr(
            "'quarantine' AS place", "*"
        )
    )
