"""Plans for streaming topic monitoring. Each plan is restarted midway and returns its final table."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.workspace import TOPIC_SCHEMAS, Workspace
from millrace.streaming.consumer import StreamJob
from millrace.streaming.counters import (
    find_hot_senders,
    start_error_rate_alerts,
    start_hourly_counters,
    start_sender_summary,
)
from millrace.streaming.incidents import RecoveryTracker, start_failure_bursts

MONITOR_TABLE = "demo-co:ops.monitor"


def stream_hourly_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded, unparsed and rejected delivery counts and the maximum payload size per topic and hour."""
    return _run_monitor(Workspace(spark, data_dir), start_hourly_counters)


def stream_error_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-hour windows in which a topic has five or more deliveries and an error rate of at least 50%."""
    return (
        _run_monitor(Workspace(spark, data_dir), start_error_rate_alerts)
        .filter("raised")
        .drop("raised")
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's failures into incidents, with a maximum gap of 30 minutes between failures."""
    return _run_monitor(Workspace(spark, data_dir), start_failure_bursts)


def _run_monitor(
    workspace: Workspace, start_job: Callable[..., StreamJob]
) -> DataFrame:
    schemas = workspace.topic_schemas()
    messages_df = workspace.replay(*TOPIC_SCHEMAS, batches=2).stream(workspace.spark)
    workspace.run_with_restart(
        lambda consumer: start_job(
            messages_df, consumer, schemas, workspace.warehouse, MONITOR_TABLE
        )
    )
    return workspace.warehouse.read(MONITOR_TABLE)


def stream_unrecovered_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed message with its first successful retry within six hours, if any."""
    workspace = Workspace(spark, data_dir)
    schemas = workspace.topic_schemas()
    tracker = RecoveryTracker(workspace.warehouse, MONITOR_TABLE)
    messages_df = workspace.replay(*TOPIC_SCHEMAS, batches=2).stream(spark)
    workspace.run_with_restart(
        lambda consumer: tracker.start(messages_df, consumer, schemas)
    )
    return tracker.failures.read()


def approx_hot_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: all senders above 2% of a topic's deliveries and none below 1%, with error within 0.1%."""
    workspace = Workspace(spark, data_dir)
    messages_df = replace(workspace.replay(batches=2), tasks=None).stream(spark)
    workspace.run_with_restart(
        lambda consumer: start_sender_summary(
            messages_df, consumer, workspace.warehouse, MONITOR_TABLE
        )
    )
    return find_hot_senders(workspace.warehouse.read(MONITOR_TABLE), min_share=0.015)
