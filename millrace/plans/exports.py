"""Plans that read tables and queries and export them as JSON documents."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millrace.batch.exporting import (
    FAILURE_COUNTER,
    SUCCESS_COUNTER,
    IncrementalExport,
    export_documents,
    write_documents,
)
from millrace.batch.loading import load_lines
from millrace.operators.dead_letters import errors_to_messages, text_error_rows
from millrace.operators.documents import serialize_to_envelopes, to_text_envelopes
from millrace.operators.envelopes import failed
from millrace.operators.user_function import UserFunction
from millrace.plans.user_functions import to_search_document
from millrace.plans.workspace import CATALOG_TABLE, USAGE_TABLE, Workspace
from millrace.session import create_literal_df
from millrace.sources.queries import ReadOptions, read_rows
from millrace.sources.text_files import read_lines
from millrace.streaming.failures import FAILED_MESSAGES

EXPORT_FAILURES_TABLE = "demo-co:ops.export_failures"
EXPORT_CUTOFFS = (
    datetime(2025, 1, 21, tzinfo=timezone.utc),
    datetime(2025, 2, 10, tzinfo=timezone.utc),
    None,
)

# Aggregate both sides before the join, so a hot or duplicate key is joined only once per month.
MONTHLY_USAGE_QUERY = f"""
SELECT entry_id, month, entry_name, row_count, accounts, total_amount
FROM (
  SELECT entry_id, date_format(billing_day, 'yyyy-MM') AS month,
         count(*) AS row_count, count(DISTINCT account_id) AS accounts, sum(amount) AS total_amount
  FROM `{USAGE_TABLE}`
  GROUP BY entry_id, month
) LEFT JOIN (
  SELECT id, min(name) AS entry_name FROM `{CATALOG_TABLE}` GROUP BY id
) ON entry_id = id
"""

_log = logging.getLogger(__name__)


def _run_export(
    workspace: Workspace, source: ReadOptions, function: UserFunction | None = None
) -> DataFrame:
    """Run an export and return the written lines."""
    counters = export_documents(
        workspace.warehouse,
        source,
        workspace.folder("documents"),
        EXPORT_FAILURES_TABLE,
        function,
    )
    _log.info("exported: %s", counters)
    return read_lines(workspace.spark, workspace.folder("documents")).select(
        "line_text"
    )


def _parse_json_column(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    return df.selectExpr("*", f"from_json({json_col}, '{schema}') AS decoded").select(
        *df.columns, "decoded.*"
    )


def _read_export_failures(workspace: Workspace, schema: str) -> DataFrame:
    return _parse_json_column(
        workspace.warehouse.read(EXPORT_FAILURES_TABLE).select("payloadString"),
        "payloadString",
        schema,
    )


CATALOG_ENTRIES_SQL = "SELECT id, name, description FROM catalog_entries"


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog entries by table address."""
    workspace = Workspace(spark, data_dir)
    return read_rows(
        workspace.warehouse,
        ReadOptions(table=workspace.register(CATALOG_TABLE, "catalog_entries")),
    )


MONTHLY_USAGE_SQL = """
SELECT entry_id, strftime(billing_day, '%Y-%m') AS month,
       (SELECT min(name) FROM catalog_entries WHERE id = entry_id) AS entry_name,
       count(*) AS row_count, count(DISTINCT account_id) AS accounts, sum(amount) AS total_amount
FROM usage_records
GROUP BY entry_id, month
"""


def _monthly_usage_options(workspace: Workspace) -> ReadOptions:
    workspace.register(CATALOG_TABLE, "catalog_entries")
    return ReadOptions(
        table=workspace.register(USAGE_TABLE, "usage_records"),
        query=MONTHLY_USAGE_QUERY,
    )


def read_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read monthly usage per catalog entry with a query, which takes precedence over the table option."""
    workspace = Workspace(spark, data_dir)
    return read_rows(workspace.warehouse, _monthly_usage_options(workspace))


def export_query_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly usage query results as JSON and return the parsed documents."""
    workspace = Workspace(spark, data_dir)
    schema = (
        "entry_id string, month string, entry_name string, "
        "row_count bigint, accounts bigint, total_amount decimal(38, 9)"
    )
    return _parse_json_column(
        _run_export(workspace, _monthly_usage_options(workspace)), "line_text", schema
    ).drop("line_text")


def export_table_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the usage table and return each record's document, or only its ID if it was dead-lettered."""
    workspace = Workspace(spark, data_dir)
    documents_df = _run_export(
        workspace, ReadOptions(table=workspace.register(USAGE_TABLE, "usage_records"))
    )
    schema = "record_id bigint, amount decimal(38, 9), seen_at string, digest string"
    exported_df = _parse_json_column(documents_df, "line_text", schema).selectExpr(
        "record_id",
        "true AS exported",
        "line_text AS document",
        "sort_array(json_object_keys(line_text)) AS field_names",
        "amount",
        "seen_at AS seen_at_text",
        "digest AS digest_text",
    )
    failures_df = _read_export_failures(workspace, "record_id bigint").selectExpr(
        "record_id", "false AS exported"
    )
    return exported_df.unionByName(failures_df, allowMissingColumns=True)


SEARCH_DOCUMENTS_SQL = """
SELECT id AS doc_id, title IS NOT NULL AS exported, title,
       CASE WHEN title IS NOT NULL THEN coalesce(description, '') END AS body
FROM (SELECT *, nullif(trim(name, ' '), '') AS title FROM catalog_entries)
"""


def export_with_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as search documents and return each document, or only the ID if the entry has no name."""
    workspace = Workspace(spark, data_dir)
    documents_df = _run_export(
        workspace,
        ReadOptions(table=workspace.register(CATALOG_TABLE, "catalog_entries")),
        to_search_document,
    )
    parsed_df = _parse_json_column(
        documents_df, "line_text", "doc_id string, title string, body string"
    )
    exported_df = parsed_df.selectExpr("doc_id", "true AS exported", "title", "body")
    failures_df = _read_export_failures(workspace, "id string").selectExpr(
        "id AS doc_id", "false AS exported"
    )
    return exported_df.unionByName(failures_df, allowMissingColumns=True)


USAGE_BY_EXPORT_RUN_SQL = """
SELECT CASE WHEN seen >= '2025-02-10' THEN 3 WHEN seen >= '2025-01-21' THEN 2 ELSE 1 END AS run_number,
       record_id, seen AS seen_at, amount
FROM (SELECT *, make_timestamp(epoch_us(seen_at)) AS seen FROM usage_records)
WHERE isfinite(coalesce(score, 0)) AND isfinite(coalesce(props.ratio, 0))
"""


def export_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export usage records in three runs, retrying the second after it ends without committing its cutoff.

    Returns the exported documents with their run number.
    """
    workspace = Workspace(spark, data_dir)
    usage_df, (first_cutoff, second_cutoff, third_cutoff) = (
        workspace.read("usage_records"),
        EXPORT_CUTOFFS,
    )
    export = IncrementalExport(
        spark,
        workspace.folder("export"),
        "seen_at",
        workspace.dead_letters(USAGE_TABLE),
    )
    export.run(usage_df, first_cutoff)
    export.write(usage_df, second_cutoff)
    export.run(usage_df, second_cutoff)
    export.run(usage_df, third_cutoff)
    schema = (
        "record_id bigint, seen_at timestamp, amount decimal(38, 9), run_number int"
    )
    documents_df = spark.read.json(export.documents_folder, schema)
    return documents_df.select("run_number", "record_id", "seen_at", "amount")


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the usage table as JSON files, restore it with the same schema and return the restored table."""
    workspace = Workspace(spark, data_dir)
    restored_table = workspace.create(f"{USAGE_TABLE}_restored", "usage_v1")
    documents_df = _run_export(
        workspace, ReadOptions(table=workspace.register(USAGE_TABLE, "usage_records"))
    )
    dead_letters = workspace.warehouse.table(EXPORT_FAILURES_TABLE)
    load_lines(
        documents_df,
        restored_table,
        lambda failures_df: dead_letters.append(text_error_rows(failures_df)),
    )
    return restored_table.read()


JOB_COUNTERS_SQL = """
WITH rendered AS (SELECT isfinite(coalesce(score, 0)) AND isfinite(coalesce(props.ratio, 0)) AS ok FROM usage_records)
SELECT 'SuccessProcessCounter' AS counter_name, count(*) AS total FROM rendered WHERE ok
UNION ALL
SELECT 'FailedProcessCounter', count(*) FROM rendered WHERE NOT ok
UNION ALL
SELECT 'total-failed-messages', count(*) + (SELECT count(*) FROM string_failures) FROM rendered WHERE NOT ok
"""


def conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the usage records, publish serialization and upstream failures, and return the job counters."""
    workspace = Workspace(spark, data_dir)
    serialized_df = serialize_to_envelopes(workspace.read("usage_records"))
    error_topic = workspace.new_topic("errors")
    success_count = write_documents(serialized_df, workspace.folder("documents"))
    failure_count = error_topic.publish(
        errors_to_messages(to_text_envelopes(failed(serialized_df), keep_errors=True))
    )
    upstream_failure_count = error_topic.publish(
        errors_to_messages(workspace.read("string_failures"))
    )
    counters = {
        SUCCESS_COUNTER: success_count,
        FAILURE_COUNTER: failure_count,
        FAILED_MESSAGES: failure_count + upstream_failure_count,
    }
    return create_literal_df(
        spark, list(counters.items()), "counter_name string, total bigint"
    )
