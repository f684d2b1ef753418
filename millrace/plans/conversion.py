"""Convert between messages, JSON strings, schemaless rows and typed rows."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions import json_text
from millrace.operators import envelopes
from millrace.operators.conform import PARSE_ERROR, accepted, conform
from millrace.operators.dead_letters import (
    ERRORS_TYPE,
    attribute_records,
    violations_to_errors,
)
from millrace.operators.documents import (
    serialize_to_envelopes,
    to_text_envelopes,
    with_json_documents,
)
from millrace.operators.parsing import parse_envelopes, parse_messages
from millrace.operators.typed_rows import (
    convert_typed_envelopes,
    flatten_to_leaves,
    wrap_rows,
)
from millrace.operators.user_function import apply_user_function
from millrace.plans.user_functions import pipes_to_json
from millrace.plans.workspace import Dataset, Workspace
from millrace.schema import Schema
from millrace.session import cached, run_concurrently, materialize

_FIELD_NAMES = f"sort_array({json_text.keys('row')}) AS field_names"
_PARSED_ROW = (
    "row IS NOT NULL AS parsed",
    f"{json_text.render('row')} AS row_json",
    _FIELD_NAMES,
)


def wrap_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each delivered message in an envelope with its original bytes, attributes and decoded text."""
    return envelopes.wrap_messages(Dataset(spark, data_dir).recorded()).selectExpr(
        "message_id",
        "topic",
        "original.payload AS original_bytes",
        f"{attribute_records('original.attributes')} AS original_attributes",
        "payload",
    )


def messages_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered message into a schemaless row, returning its text and error on failure."""
    return parse_messages(Dataset(spark, data_dir).messages()).selectExpr(
        "message_id",
        "topic",
        *_PARSED_ROW,
        "if(row IS NULL, payload, NULL) AS failed_text",
        "error_message",
    )


def split_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the file lines once, split them into successes and failures, and return each line's outcome."""
    lines = envelopes.wrap_texts(
        Dataset(spark, data_dir).spread("json_file_lines"), "line_text"
    )
    parsed_df = materialize(parse_envelopes(lines).select("line_id", "error_message"))
    successes = envelopes.filter_successful(parsed_df).selectExpr(
        "line_id", "'success' AS side"
    )
    return successes.union(
        envelopes.failed(parsed_df).selectExpr("line_id", "'failure' AS side")
    )


def failsafe_json_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the current payload of earlier failures, returning the row on success and the envelope on failure."""
    return parse_envelopes(Dataset(spark, data_dir).read("string_failures")).selectExpr(
        "failure_id",
        *_PARSED_ROW,
        "if(row IS NULL, original, NULL) AS original",
        "if(row IS NULL, payload, NULL) AS payload",
        "error_message",
        "stacktrace",
    )


def failsafe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the ``legacy`` payloads with a user function, returning the error for each failed call."""
    transformed_df = apply_user_function(
        envelopes.wrap_messages(Dataset(spark, data_dir).recorded("legacy")),
        pipes_to_json,
    )
    return transformed_df.selectExpr(
        "message_id", "original.payload AS original", "payload", "error_message"
    )


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each parseable file line to ``usage_v1``; return its outcome, violations and converted fields."""
    dataset = Dataset(spark, data_dir)
    validated_df = conform(
        dataset.spread("json_file_lines"), dataset.schema("usage_v1"), "line_text"
    )
    return validated_df.filter(f"outcome != '{PARSE_ERROR}'").select(
        "line_id", "outcome", "violations", "record.*"
    )


def capture_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each declared topic into its own table, capturing rejected rows; return one row per violation."""
    workspace = Workspace(spark, data_dir)
    schemas = workspace.topic_schemas()
    rejected_ddl = f"message_id bigint, topic string, outcome string, payload string, errors {ERRORS_TYPE}"
    rejected_table = workspace.warehouse.create(
        "demo-co:ops.rejected_rows", Schema.from_ddl(rejected_ddl)
    )

    def load_topic(topic: str) -> None:
        schema = schemas[topic]
        validated_df = conform(
            envelopes.wrap_messages(workspace.messages(topic)), schema
        ).selectExpr(
            "message_id",
            "topic",
            "outcome",
            "if(size(violations) > 0, payload, NULL) AS payload",
            f"{violations_to_errors('violations', schema)} AS errors",
            "record",
        )
        with cached(validated_df):
            workspace.warehouse.create(f"demo-co:raw.{topic}", schema).append(
                accepted(validated_df)
            )
            rejected_table.append(
                validated_df.filter("size(errors) > 0").drop("record")
            )

    run_concurrently(spark, load_topic, schemas)
    return rejected_table.read().selectExpr(
        "message_id", "topic", "outcome", "inline(errors)"
    )


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each catalog entry as a compact JSON document that is safe to embed in markup."""
    return with_json_documents(Dataset(spark, data_dir).read("catalog_entries")).select(
        "id", "document"
    )


def failsafe_rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize usage records to JSON, adding an error and stack trace to those containing NaN or infinity."""
    serialized_df = serialize_to_envelopes(
        Dataset(spark, data_dir).read("usage_records")
    )
    return serialized_df.select(
        "original.record_id", "payload", "error_message", "stacktrace"
    )


def envelopes_to_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert usage records that fail serialization to text envelopes for the error sinks."""
    failures = envelopes.failed(
        serialize_to_envelopes(Dataset(spark, data_dir).read("usage_records"))
    )
    return to_text_envelopes(failures).drop("event_time")


def typed_to_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert usage records to schemaless rows and flatten them to one row per leaf value."""
    return flatten_to_leaves(
        Dataset(spark, data_dir).spread("usage_records"), "record_id"
    )


def failsafe_typed_to_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert usage records for a ``usage_strict`` sink, marking those with missing required values as failed."""
    dataset = Dataset(spark, data_dir)
    return convert_typed_envelopes(
        wrap_rows(dataset.spread("usage_records")), dataset.schema("usage_strict")
    ).selectExpr(
        "original.record_id",
        "error_message IS NULL AS converted",
        "missing_fields",
        _FIELD_NAMES,
        "error_message",
    )


ATTRIBUTE_RECORDS_SQL = """
SELECT message_id, topic, coalesce(list_sort(map_entries(attributes)), []) AS attributes
FROM topic_messages
"""


def attributes_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivered message's attributes to key-value records, sorted by key."""
    messages = Dataset(spark, data_dir).recorded()
    return messages.selectExpr(
        "message_id", "topic", f"{attribute_records('attributes')} AS attributes"
    )
