"""Write failed records to dead-letter tables, error topics and error logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace.batch.refusals import route_failed_inserts
from millrace.functions import times
from millrace.operators import dead_letters
from millrace.operators.error_log import decode_entries, encode_entries
from millrace.plans.workspace import USAGE_TABLE, Dataset, Workspace
from millrace.session import create_literal_df
from millrace.sources import text_files
from millrace.sources.topics import FolderTopic
from millrace.streaming.failures import start_dead_letter_sink, start_error_publisher

_log = logging.getLogger(__name__)


def message_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert failed messages to dead-letter rows with formatted timestamps."""
    return _format_timestamp(
        dead_letters.message_error_rows(
            Dataset(spark, data_dir).read("message_failures")
        )
    )


def string_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert failed text records to dead-letter rows with formatted timestamps."""
    return _format_timestamp(
        dead_letters.text_error_rows(Dataset(spark, data_dir).read("string_failures"))
    )


def _format_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("timestamp", expr(times.format_failure_timestamp("timestamp")))


def write_message_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append failed messages to a new dead-letter table; return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.dead_letters(USAGE_TABLE)
    table.append(dead_letters.message_error_rows(workspace.read("message_failures")))
    return table.read()


OLD_AND_NEW_DEAD_LETTERS_SQL = """
SELECT make_timestamp(epoch_us(error_time)) AS "timestamp", payload_string AS payloadString,
       payload_bytes AS payloadBytes, attributes, error_message AS errorMessage, stacktrace
FROM error_records
UNION ALL
SELECT date_trunc('millisecond', make_timestamp(epoch_us(event_time))), original,
       encode(original), [], error_message, stacktrace
FROM string_failures
"""


def write_string_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append failed text records to a dead-letter table containing rows from earlier runs; return the table."""
    workspace = Workspace(spark, data_dir)
    existing_df = (
        workspace.read("error_records")
        .drop("error_id", "topic")
        .toDF(*dead_letters.DEAD_LETTER_SCHEMA.names)
    )
    workspace.dead_letters(USAGE_TABLE).append(existing_df)
    table = workspace.dead_letters(USAGE_TABLE)
    table.append(dead_letters.text_error_rows(workspace.read("string_failures")))
    return table.read()


def union_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream failed messages and failed text records into one dead-letter table; return the table."""
    workspace = Workspace(spark, data_dir)
    table = workspace.dead_letters(USAGE_TABLE)
    failure_streams = [
        workspace.stream("message_failures"),
        workspace.stream("string_failures"),
    ]
    start_dead_letter_sink(failure_streams, workspace.consumer(), table).wait()
    return table.read()


ERROR_MESSAGES_SQL = """
SELECT encode(original) AS payload,
       strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d %H:%M:%S.%g000') AS timestamp_attribute,
       error_message AS error_attribute,
       CASE WHEN error_message IS NULL THEN ['timestamp'] ELSE ['errorMessage', 'timestamp'] END AS attribute_keys
FROM string_failures
"""


def errors_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert failed text records to error-topic messages."""
    return _format_messages(
        dead_letters.errors_to_messages(
            Dataset(spark, data_dir).read("string_failures")
        )
    )


def publish_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream failed text records to an error topic; return the published messages."""
    topic, _ = _publish_failures(Workspace(spark, data_dir))
    return _format_messages(topic.read(spark))


PUBLISHED_COUNT_SQL = "SELECT 'total-failed-messages' AS counter_name, count(*) AS total FROM string_failures"


def failed_message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream failed text records to an error topic; return the job's counter."""
    _, counters = _publish_failures(Workspace(spark, data_dir))
    return create_literal_df(
        spark, list(counters.items()), "counter_name string, total bigint"
    )


def _publish_failures(workspace: Workspace) -> tuple[FolderTopic, dict[str, int]]:
    topic = workspace.new_topic("errors")
    failures = workspace.stream("string_failures").withColumnRenamed(
        "failure_id", "message_id"
    )
    counters = (
        start_error_publisher(failures, workspace.consumer(), topic).wait().counters
    )
    _log.info("published: %s", counters)
    return topic, counters


def _format_messages(messages: DataFrame) -> DataFrame:
    return messages.selectExpr(
        "payload",
        "attributes['timestamp'] AS timestamp_attribute",
        "attributes['errorMessage'] AS error_attribute",
        "sort_array(map_keys(attributes)) AS attribute_keys",
    )


def error_log_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode failed text records as log lines, skipping those with a null error message or original."""
    return encode_entries(Dataset(spark, data_dir).read("string_failures"))


def write_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failed text records to a single log file; return each line and its decoded fields."""
    workspace = Workspace(spark, data_dir)
    counts = text_files.write_error_log(
        workspace.read("string_failures"), workspace.folder("error_log")
    )
    _log.info("logged %s failures; %s could not form an entry", *counts)
    entries = decode_entries(
        text_files.read_lines(spark, workspace.folder("error_log"))
    )
    return entries.selectExpr(
        "line_text", "key_count", "message", "stacktrace", "data_text AS data"
    )


def error_log_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode error log lines from other jobs, flagging invalid entries."""
    entries = decode_entries(Dataset(spark, data_dir).spread("error_log_lines"))
    return entries.select(
        "line_id",
        "valid",
        "message",
        "stacktrace",
        "data_kind",
        "data_text",
        "data_json",
    )


def wrap_insert_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each failed insert in a text envelope and parse the errors back from its JSON error message."""
    return dead_letters.wrap_insert_errors(
        Dataset(spark, data_dir).read("insert_errors")
    ).selectExpr(
        "insert_id",
        "event_time",
        "original",
        "payload",
        "error_message",
        "stacktrace",
        f"{dead_letters.parse_errors('error_message')} AS decoded_errors",
    )


INSERT_VERDICTS_SQL = """
SELECT table_spec, insert_id, attempts, last_attempt, reasons,
       CASE WHEN list_has_any(reasons, ['invalid', 'invalidQuery', 'notImplemented'])
            THEN 'dead_letter' ELSE 'retry' END AS route,
       row_json
FROM (
  SELECT table_spec, insert_id, count(DISTINCT event_time) AS attempts,
         make_timestamp(epoch_us(max(event_time))) AS last_attempt,
         list_sort(list_distinct(flatten(list([error.reason FOR error IN errors])))) AS reasons,
         first(row_json ORDER BY event_time DESC, row_json DESC) AS row_json
  FROM insert_errors
  GROUP BY table_spec, insert_id
)
"""


def route_insert_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue inserts with transient errors for retry, dead-letter the rest, and return the routing decisions."""
    workspace = Workspace(spark, data_dir)
    return route_failed_inserts(
        workspace.read("insert_errors"),
        workspace.folder("retries"),
        workspace.dead_letters(USAGE_TABLE),
    )
