"""Streaming aggregations: hourly outcome counts, error-rate alerts and hot senders (heavy hitters)."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import OptionError
from millrace.functions import times
from millrace.operators.conform import OK, PARSE_ERROR, validate_by_topic
from millrace.operators.envelopes import wrap_messages
from millrace.schema import Schema
from millrace.streaming.consumer import Consumer, StreamJob
from millrace.tables.layout import ByDay
from millrace.tables.merging import merge
from millrace.tables.table import Load
from millrace.tables.warehouse import Warehouse

_COUNTER_COLUMNS = "topic string, hour_start timestamp, loaded bigint, unparsed bigint, rejected bigint, largest_payload bigint"
_ALERT_COLUMNS = "topic string, window_start timestamp, deliveries bigint, failures bigint, failure_share double, raised boolean"
_SUMMARY_COLUMNS = "topic string, ordering_key string, estimated_deliveries bigint, topic_deliveries bigint"

# Up to this rank, Spark applies a per-partition top-k before the shuffle, so no task gets all senders of a topic.
MAX_CAPACITY = 1000


@dataclass(frozen=True)
class AlertRule:
    """A window raises an alert when both its delivery count and failure rate reach these thresholds."""

    window: str = "3 hours"
    slide: str = "1 hour"
    min_deliveries: int = 5
    min_failure_share: float = 0.5


def start_hourly_counters(
    messages: DataFrame,
    consumer: Consumer,
    schemas: Mapping[str, Schema],
    warehouse: Warehouse,
    address: str,
) -> StreamJob:
    """Maintain a table of loaded, unparsed and rejected delivery counts per topic and publish hour."""
    table = warehouse.create(
        address, Schema.from_ddl(_COUNTER_COLUMNS), ByDay("hour_start")
    )
    increments_df = validate_by_topic(wrap_messages(messages), schemas).selectExpr(
        "topic",
        f"{times.floor_to('event_time', times.HOUR)} AS hour_start",
        f"int(outcome = '{OK}') AS loaded",
        f"int(outcome = '{PARSE_ERROR}') AS unparsed",
        f"int(outcome NOT IN ('{OK}', '{PARSE_ERROR}')) AS rejected",
        "bigint(coalesce(length(original.payload), 0)) AS largest_payload",
    )

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("loaded", "unparsed", "rejected"))
        return counts_df.groupBy("topic", "hour_start").agg(
            *sums, F.max("largest_payload").alias("largest_payload")
        )

    def merge_batch(batch_df: DataFrame, load: Load) -> int:
        return merge(
            table,
            aggregate_counts(batch_df),
            lambda existing_df, new_df: aggregate_counts(
                new_df.unionByName(existing_df)
            ),
            load,
        )

    return StreamJob(increments_df, consumer, {"counters": merge_batch})


def start_error_rate_alerts(
    messages: DataFrame,
    consumer: Consumer,
    schemas: Mapping[str, Schema],
    warehouse: Warehouse,
    address: str,
    rule: AlertRule = AlertRule(),
) -> StreamJob:
    """Maintain a table of sliding-window error rates per topic, where ``raised`` marks active alerts.

    Windows below the thresholds are stored too, because a late message can raise or clear an alert.
    """
    table = warehouse.create(
        address, Schema.from_ddl(_ALERT_COLUMNS), ByDay("window_start")
    )
    increments_df = validate_by_topic(wrap_messages(messages), schemas).selectExpr(
        "topic", "event_time", "1 AS deliveries", f"int(outcome != '{OK}') AS failures"
    )

    def aggregate_counts(windowed_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("deliveries", "failures"))
        return windowed_df.groupBy("topic", "window_start").agg(*sums)

    def evaluate_alerts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return aggregate_counts(
            new_df.unionByName(existing_df.select(*new_df.columns))
        ).selectExpr(
            "*",
            "failures / deliveries AS failure_share",
            f"deliveries >= {rule.min_deliveries} AND failures >= {rule.min_failure_share} * deliveries AS raised",
        )

    def merge_batch(batch_df: DataFrame, load: Load) -> int:
        windowed_df = batch_df.withColumn(
            "window_start", F.window("event_time", rule.window, rule.slide).start
        )
        return merge(table, aggregate_counts(windowed_df), evaluate_alerts, load)

    return StreamJob(increments_df, consumer, {"alerts": merge_batch})


def start_sender_summary(
    messages: DataFrame,
    consumer: Consumer,
    warehouse: Warehouse,
    address: str,
    capacity: int = MAX_CAPACITY,
) -> StreamJob:
    """Maintain a Misra-Gries summary of fewer than ``capacity`` senders per topic, regardless of cardinality.

    A sender's estimate never overcounts, and undercounts by at most its topic's deliveries divided by
    ``capacity``, for any order and batching (Agarwal et al., "Mergeable Summaries", 2012). The row
    with a null ``ordering_key`` holds the topic's exact total.
    """
    if not 1 < capacity <= MAX_CAPACITY:
        raise OptionError(f"the capacity must be from 2 to {MAX_CAPACITY}")
    table = warehouse.create(address, Schema.from_ddl(_SUMMARY_COLUMNS))

    def prune_summary(counts_df: DataFrame) -> DataFrame:
        merged_df = counts_df.groupBy("topic", "ordering_key").agg(
            F.sum("estimated_deliveries").alias("weight")
        )
        rank_expr = "row_number() OVER (PARTITION BY topic, isnull(ordering_key) ORDER BY weight DESC) AS rank"
        top_senders_df = merged_df.selectExpr("*", rank_expr).filter(
            f"rank <= {capacity}"
        )
        decrement_expr = (
            f"max(if(rank = {capacity}, weight, 0)) OVER (PARTITION BY topic)"
        )
        return top_senders_df.selectExpr(
            "topic",
            "ordering_key",
            f"weight - if(ordering_key IS NULL, 0, {decrement_expr}) AS estimated_deliveries",
            "max(weight) OVER (PARTITION BY topic) AS topic_deliveries",
        ).filter("estimated_deliveries > 0")

    def merge_batch(batch_df: DataFrame, load: Load) -> int:
        increments_df = batch_df.selectExpr(
            "topic", "explode(array(ordering_key, NULL))", "1L"
        )
        return table.rewrite(
            table.partitions(),
            lambda existing_df: prune_summary(
                existing_df.drop("topic_deliveries").union(increments_df)
            ),
            load,
        )

    senders_df = messages.filter("ordering_key IS NOT NULL").select(
        "topic", "ordering_key"
    )
    return StreamJob(senders_df, consumer, {"summary": merge_batch})


def find_hot_senders(summary_df: DataFrame, min_share: float) -> DataFrame:
    """Return the senders guaranteed to account for at least ``min_share`` of their topic's deliveries."""
    return summary_df.filter(
        f"ordering_key IS NOT NULL AND estimated_deliveries >= {min_share} * topic_deliveries"
    )
