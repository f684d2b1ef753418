"""Schema-agnostic topic traffic reports: duplicate deliveries and volume anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.functions import times
from millrace.session import materialize


def count_duplicate_deliveries(messages_df: DataFrame) -> DataFrame:
    """Count deliveries, distinct messages, maximum deliveries per message and republished messages by topic and day.

    A message is republished if its sender has already sent the same payload. That is every message but
    the first in a group of identical payloads, so only each group's first day is needed and no sort is required.
    Payloads are compared by SHA-256 digest to keep them out of the shuffle.
    """
    delivery_counts_df = messages_df.groupBy(
        "topic",
        "message_id",
        "ordering_key",
        expr(f"{times.to_utc_date('event_time')} AS publish_day"),
        expr("if(length(payload) > 0, unhex(sha2(payload, 256)), NULL) AS digest"),
    ).count()
    day_keys = ["topic", "publish_day"]
    payload_keys = ["topic", "ordering_key", "digest"]
    group_stats_df = delivery_counts_df.groupingSets(
        [day_keys, payload_keys], *day_keys, "ordering_key", "digest"
    ).agg(
        expr("grouping(publish_day) = 0 AS is_day"),
        expr("min(publish_day) AS day"),
        expr("sum(count) AS deliveries"),
        expr("count(1) AS messages"),
        expr("max(count) AS most_deliveries"),
        expr("count(digest) AS with_payload"),
    )
    return group_stats_df.groupBy("topic", expr("day AS publish_day")).agg(
        expr("max(deliveries) FILTER (WHERE is_day) AS deliveries"),
        expr("max(messages) FILTER (WHERE is_day) AS messages"),
        expr("max(most_deliveries) FILTER (WHERE is_day) AS most_deliveries"),
        # Count the day's messages with a payload, minus one for each payload group first seen that day.
        expr("sum(if(is_day, with_payload, -least(with_payload, 1))) AS republished"),
    )


def detect_hourly_anomalies(
    messages_df: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score each topic's hourly message count against the median for that topic and hour of day.

    The deviation is divided by the largest of 1, 1.5 times the median absolute deviation (MAD), and
    the Poisson standard deviation. Medians are exact and computed over one value per day.
    """
    hour_expr = (
        f"unix_seconds({times.floor_to('event_time', times.HOUR)}) div 3600 AS hour"
    )
    counts_df = materialize(
        messages_df.groupBy("topic", expr(hour_expr)).agg(
            expr("count(DISTINCT message_id) AS messages")
        )
    )
    min_hour, max_hour = counts_df.selectExpr(
        "coalesce(min(hour), 0)", "coalesce(max(hour), 0)"
    ).first()
    zero_counts_df = (
        counts_df.select("topic")
        .distinct()
        .selectExpr("topic", f"explode(sequence({min_hour}L, {max_hour}L))", "0L")
    )
    hourly_df = (
        counts_df.union(zero_counts_df)
        .groupBy("topic", "hour")
        .agg(F.sum("messages").alias("messages"))
    )
    baseline_window = "OVER (PARTITION BY topic, hour_of_day)"
    return (
        hourly_df.selectExpr("*", "pmod(hour, 24) AS hour_of_day")
        .selectExpr("*", f"percentile(messages, 0.5) {baseline_window} AS expected")
        .selectExpr(
            "*",
            f"percentile(abs(messages - expected), 0.5) {baseline_window} AS spread",
        )
        .selectExpr(
            "*",
            "(messages - expected) / greatest(1D, 1.5D * spread, sqrt(expected)) AS score",
        )
        .selectExpr(
            "topic",
            "timestamp_seconds(hour * 3600) AS hour_start",
            "messages",
            "expected",
            "spread",
            "score",
            f"if(abs(score) <= {threshold}, 'normal', if(score > 0, 'flood', 'silence')) AS verdict",
        )
    )
