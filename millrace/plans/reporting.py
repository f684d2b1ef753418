"""Plans that report on messages, loaded tables and dead letters."""

import json
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from millrace import files
from millrace.functions import times
from millrace.plans.workspace import TOPIC_SCHEMAS, Dataset, Workspace
from millrace.reports import causes, inference, outcomes, profiling, traffic
from millrace.reports.reconciliation import reconcile
from millrace.reports.retries import find_chain_roots
from millrace.reports.triage import TriageModel, accuracy
from millrace.session import materialize
from millrace.sources.text_files import write_lines

TRAINED_BEFORE = datetime(2025, 2, 15, tzinfo=timezone.utc)

_log = logging.getLogger(__name__)


def ingest_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded and failed delivery counts, failure reasons and the loaded usage amount per topic and day."""
    dataset = Dataset(spark, data_dir)
    return outcomes.summarize_outcomes(
        dataset.messages(*TOPIC_SCHEMAS), dataset.topic_schemas(), "usage", "amount"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields violate each topic's schema, since when, and how many messages each fix would recover."""
    dataset = Dataset(spark, data_dir)
    return outcomes.summarize_schema_drift(
        dataset.messages(*TOPIC_SCHEMAS), dataset.topic_schemas()
    )


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ``usage`` deliveries would start or stop loading under a wider and a stricter schema."""
    dataset = Dataset(spark, data_dir)
    proposed_schemas = {
        schema_id: dataset.schema(schema_id)
        for schema_id in ("usage_v2", "usage_strict")
    }
    return outcomes.assess_schema_changes(
        dataset.messages("usage"), dataset.schema("usage_v1"), proposed_schemas
    )


def top_failing_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 senders by failed message count for each topic."""
    dataset = Dataset(spark, data_dir)
    return outcomes.rank_failing_senders(
        dataset.messages(*TOPIC_SCHEMAS), dataset.topic_schemas(), top=20
    )


def approx_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag between a ``usage`` record's ``seen_at`` and its publish time."""
    dataset = Dataset(spark, data_dir)
    return outcomes.estimate_publish_lag(
        dataset.messages("usage"), "usage", dataset.schema("usage_v1"), "seen_at"
    )


def reconcile_files_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the usage table with source files, marking records missing, extra, duplicated, changed or matching."""
    dataset = Dataset(spark, data_dir)
    return reconcile(dataset.sound_lines(), dataset.read("usage_records"), "record_id")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types and their frequencies for each topic and field path."""
    return profiling.profile_fields(Dataset(spark, data_dir).messages())


def approx_field_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each attribute and string field, to help choose routing keys."""
    return profiling.estimate_field_cardinality(Dataset(spark, data_dir).messages())


def infer_payload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and mode of each ``sandbox`` field and save those without conflicts as a schema definition."""
    workspace = Workspace(spark, data_dir)
    fields_df = materialize(inference.infer_fields(workspace.messages("sandbox")))
    write_lines(
        inference.render_schema_lines(fields_df), workspace.folder("sandbox_schema")
    )
    return fields_df.drop("trails")


DUPLICATE_DELIVERIES_SQL = """
WITH messages AS (
  SELECT topic, message_id, event_time, count(*) AS deliveries,
         row_number() OVER (PARTITION BY topic, ordering_key, payload ORDER BY event_time, message_id) > 1
           AND octet_length(payload) > 0 AS again
  FROM topic_messages
  GROUP BY topic, message_id, ordering_key, event_time, payload
)
SELECT topic, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS publish_day,
       CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS messages,
       max(deliveries) AS most_deliveries, count(*) FILTER (again) AS republished
FROM messages
GROUP BY topic, publish_day
"""


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broker redeliveries and messages republished by senders, per topic and day."""
    return traffic.count_duplicate_deliveries(Dataset(spark, data_dir).recorded())


HOURLY_ANOMALIES_SQL = """
WITH stamped AS (
  SELECT topic, message_id, date_trunc('hour', make_timestamp(epoch_us(event_time))) AS hour_start FROM topic_messages
), hours AS (
  SELECT topic,
         unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR) FROM stamped)) AS hour_start
  FROM (SELECT DISTINCT topic FROM stamped)
), counted AS (
  SELECT topic, hour_start, count(DISTINCT message_id) AS messages
  FROM hours LEFT JOIN stamped USING (topic, hour_start)
  GROUP BY topic, hour_start
), centred AS (
  SELECT *, median(messages) OVER (PARTITION BY topic, hour(hour_start)) AS expected FROM counted
), fitted AS (
  SELECT *, median(abs(messages - expected)) OVER (PARTITION BY topic, hour(hour_start)) AS spread FROM centred
)
SELECT *, (messages - expected) / greatest(1, 1.5 * spread, sqrt(expected)) AS score,
       CASE WHEN score > 4 THEN 'flood' WHEN score < -4 THEN 'silence' ELSE 'normal' END AS verdict
FROM fitted
"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each topic's hourly volume against its baseline and label it ``flood``, ``silence`` or ``normal``."""
    return traffic.detect_hourly_anomalies(Dataset(spark, data_dir).recorded())


CHAIN_ROOTS_SQL = """
WITH RECURSIVE messages AS (
  SELECT DISTINCT topic, message_id, attributes['retry_of'] AS retry_of FROM topic_messages
), linked AS (
  SELECT child.topic, child.message_id, parent.message_id AS parent_id
  FROM messages AS child
  LEFT JOIN messages AS parent ON parent.topic = child.topic AND CAST(parent.message_id AS VARCHAR) = child.retry_of
), families AS (
  SELECT topic, message_id, message_id AS root_id, CAST(0 AS BIGINT) AS depth FROM linked WHERE parent_id IS NULL
  UNION ALL
  SELECT linked.topic, linked.message_id, root_id, depth + 1
  FROM families JOIN linked ON linked.topic = families.topic AND linked.parent_id = families.message_id
)
SELECT topic, message_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY topic, root_id), 0) AS family_size
FROM messages LEFT JOIN families USING (topic, message_id)
"""


def retry_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of each message's retry chain and the number of messages that share that root."""
    return find_chain_roots(Dataset(spark, data_dir).recorded())


ROOT_CAUSES_SQL = r"""
WITH traces AS (
  SELECT *, [regexp_replace(line, '\r$', '') FOR line IN string_split(stacktrace, chr(10))] AS lines FROM error_records
)
SELECT topic,
       string_split(coalesce([line[12:] FOR line IN lines IF starts_with(line, 'Caused by: ')][-1], lines[1]), ':')[1]
         AS root_cause,
       count(*) AS failures, count(DISTINCT payload_bytes) AS distinct_payloads,
       make_timestamp(epoch_us(min(error_time))) AS first_seen, make_timestamp(epoch_us(max(error_time))) AS last_seen,
       first(error_id ORDER BY error_time DESC, error_id) AS example_id
FROM traces
GROUP BY topic, root_cause
"""


def error_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters by topic and the root cause in their stack trace."""
    return causes.summarize_root_causes(Dataset(spark, data_dir).read("error_records"))


def dead_letter_remedies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's dead letters that are recoverable by replay, repair, unwrapping or schema widening."""
    dataset = Dataset(spark, data_dir)
    return causes.summarize_remedies(
        dataset.spread("error_records"), dataset.topic_schemas()
    )


def error_template_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dead letters by inferred error message template, flagging templates from the last week as new."""
    return causes.cluster_by_template(Dataset(spark, data_dir).read("error_records"))


def sample_dead_letters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample ten dead letters per topic and week for manual review."""
    return causes.sample_by_week(
        Dataset(spark, data_dir).read("error_records"), size=10, seed=seed
    )


def triage_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on labelled records before the cutoff, save it and predict the cause of every dead letter.

    Accuracy on the later, held-out records is logged and saved alongside the model.
    """
    workspace = Workspace(spark, data_dir)
    before_cutoff = f"error_time < {times.timestamp_literal(TRAINED_BEFORE)}"
    split_expr = f"CASE WHEN cause IS NULL THEN 'unlabelled' WHEN {before_cutoff} THEN 'train' ELSE 'test' END AS split"
    records_df = (
        workspace.spread("error_records")
        .join(workspace.read("triage_labels"), "error_id", "left")
        .selectExpr("*", split_expr)
    )
    model = TriageModel.train(records_df.filter("split = 'train'"))
    if model is None:
        return records_df.selectExpr(
            "error_id",
            "split",
            "string(NULL) AS predicted_cause",
            "double(NULL) AS confidence",
        )
    model.save(spark, workspace.folder("model"))
    scored_df = TriageModel.load(spark, workspace.folder("model")).predict(records_df)
    predictions_df = materialize(
        scored_df.select("error_id", "split", "predicted_cause", "confidence", "cause")
    )
    test_accuracy = accuracy(predictions_df.filter("split = 'test'"))
    _log.info("accuracy on the test rows: %s", test_accuracy)
    files.write_text(
        spark,
        workspace.folder("model/accuracy.json"),
        json.dumps({"test_accuracy": test_accuracy}),
    )
    return predictions_df.drop("cause")
