"""Message validation reports: outcomes, schema drift, failing senders and publish lag."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions import sql, times
from millrace.operators.conform import OK, PARSE_ERROR, validate, validate_by_topic
from millrace.operators.envelopes import wrap_messages
from millrace.operators.skew import aggregate_sketches
from millrace.schema import Schema

# A KLL sketch of this size has a rank error of about 0.02%, and is exact for fewer values than its size.
_QUANTILE_SKETCH_SIZE = 16384


def summarize_outcomes(
    messages_df: DataFrame,
    schemas: Mapping[str, Schema],
    amount_topic: str,
    amount_field: str,
) -> DataFrame:
    """Aggregate deliveries, payload bytes and the loaded amounts of ``amount_topic`` by topic, day and outcome."""
    validated_df = validate_by_topic(
        wrap_messages(messages_df), schemas, values={amount_topic: amount_field}
    )
    return validated_df.groupBy(
        "topic", expr(f"{times.to_utc_date('event_time')} AS publish_day"), "outcome"
    ).agg(
        expr("count(1) AS deliveries"),
        expr("sum(coalesce(length(original.payload), 0)) AS payload_size"),
        expr(f"sum(value) FILTER (WHERE outcome = '{OK}') AS loaded_amount"),
    )


def summarize_schema_drift(
    messages_df: DataFrame, schemas: Mapping[str, Schema]
) -> DataFrame:
    """Report affected messages, senders and first and last occurrence per topic and schema violation.

    ``sole_cause`` counts the messages that have no other violation.
    """
    rejected_df = validate_by_topic(wrap_messages(messages_df), schemas).filter(
        "size(violations) > 0"
    )
    violations_df = rejected_df.selectExpr(
        "topic",
        "message_id",
        "ordering_key",
        "event_time",
        "size(violations) = 1 AS alone",
        "explode(violations) AS violation",
    ).distinct()
    parts_expr = "split(violation, ':', 2)"
    return violations_df.groupBy(
        "topic",
        expr(f"{parts_expr}[0] AS reason"),
        expr(f"{parts_expr}[1] AS location"),
    ).agg(
        expr("count(1) AS messages"),
        expr("count_if(alone) AS sole_cause"),
        expr("count(DISTINCT ordering_key) AS senders"),
        expr("min(event_time) AS first_seen"),
        expr("max(event_time) AS last_seen"),
    )


def assess_schema_changes(
    messages_df: DataFrame, current_schema: Schema, proposals: Mapping[str, Schema]
) -> DataFrame:
    """Compare validation outcomes under the current schema and each proposed schema in a single scan."""
    validated_df = validate(
        wrap_messages(messages_df), current_schema
    ).withColumnRenamed("outcome", "current_outcome")
    map_entries = []
    for index, (name, schema) in enumerate(proposals.items()):
        # Parse errors fail under any schema, and valid messages stay valid unless there are breaking changes.
        unaffected_outcomes = (
            [PARSE_ERROR]
            if any(current_schema.breaking_changes(schema))
            else [PARSE_ERROR, OK]
        )
        needs_revalidation = (
            f"current_outcome NOT IN ({sql.string_literals(unaffected_outcomes)})"
        )
        validated_df = validate(
            validated_df.drop("violations"), schema, only_where=needs_revalidation
        ).selectExpr(
            "* EXCEPT (outcome)",
            f"if({needs_revalidation}, outcome, current_outcome) AS outcome_{index}",
        )
        map_entries.append(f"{sql.text(name)}, outcome_{index}")
    comparison_df = validated_df.selectExpr(
        "*", f"explode(map({', '.join(map_entries)})) AS (proposal, proposed_outcome)"
    )
    return comparison_df.groupBy("proposal", "current_outcome", "proposed_outcome").agg(
        expr("count(1) AS deliveries"),
        expr("count(DISTINCT ordering_key) AS senders"),
        expr("min(message_id) AS example_id"),
    )


def rank_failing_senders(
    messages_df: DataFrame, schemas: Mapping[str, Schema], top: int
) -> DataFrame:
    """Return the ``top`` senders per topic by failed message count. Redeliveries are deduplicated."""
    validated_df = validate_by_topic(
        wrap_messages(messages_df.filter("ordering_key IS NOT NULL")), schemas
    )
    outcome_counts_df = validated_df.groupBy("topic", "ordering_key", "outcome").agg(
        expr("count(DISTINCT message_id) AS total")
    )
    failure_filter = f"FILTER (WHERE outcome != '{OK}')"
    sender_stats_df = outcome_counts_df.groupBy("topic", "ordering_key").agg(
        expr("sum(total) AS messages"),
        expr(f"sum(total) {failure_filter} AS failures"),
        expr(
            f"min_by(outcome, struct(-total, outcome)) {failure_filter} AS main_outcome"
        ),
    )
    # Spark applies the rank limit within each task first, so no single task receives all of a topic's senders.
    ranked_df = sender_stats_df.filter("failures > 0").selectExpr(
        "topic",
        "row_number() OVER (PARTITION BY topic ORDER BY failures DESC, ordering_key) AS place",
        "ordering_key",
        "messages",
        "failures",
        "failures / messages AS failure_share",
        "main_outcome",
    )
    return ranked_df.filter(f"place <= {top}")


def estimate_publish_lag(
    messages_df: DataFrame,
    topic: str,
    schema: Schema,
    time_field: str,
    percentiles: tuple[int, ...] = (50, 90, 99),
) -> DataFrame:
    """Estimate daily percentiles of the lag, in microseconds, from a valid record's ``time_field`` to its publish time.

    The sketch stores 64-bit values exactly, so every estimate is an observed lag.
    """
    validated_df = validate_by_topic(
        wrap_messages(messages_df), {topic: schema}, values={topic: time_field}
    )
    lags_df = validated_df.filter(f"outcome = '{OK}'").selectExpr(
        f"{times.to_utc_date('event_time')} AS publish_day",
        f"{sql.evaluate_once('unix_micros(event_time) - unix_micros(value)')} AS lag",
    )
    sketches_df = aggregate_sketches(
        lags_df.filter("lag IS NOT NULL"),
        ["publish_day"],
        build=f"kll_sketch_agg_bigint(lag, {_QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_bigint(sketch, {_QUANTILE_SKETCH_SIZE})",
    )
    percentile_exprs = (
        f"kll_sketch_get_quantile_bigint(sketch, {rank / 100}D) AS p{rank}"
        for rank in percentiles
    )
    return sketches_df.selectExpr(
        "publish_day", "row_count AS deliveries", *percentile_exprs
    )
