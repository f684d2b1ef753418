"""Failure tracking over time: bursts per ordering key, and failures with no successful retry."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from millrace.functions import times
from millrace.operators.conform import OK, PARSE_ERROR, validate_by_topic, refused
from millrace.operators.envelopes import wrap_messages
from millrace.operators.skew import join_lookup
from millrace.reports.retries import extract_retry_parent_id
from millrace.schema import Schema
from millrace.session import cached
from millrace.streaming.consumer import Consumer, StreamJob
from millrace.tables.change_log import ChangeLog
from millrace.tables.layout import DAY_COLUMN, ByDay
from millrace.tables.table import LOAD_COLUMN, Load, Partition, Table
from millrace.tables.warehouse import Warehouse

_BURST_COLUMNS = "ordering_key string, burst_start timestamp, burst_end timestamp, failures bigint, unparsed bigint"
_FAILURE_COLUMNS = "topic string, message_id bigint, failed_at timestamp"
_RECOVERY_COLUMNS = "healed_by bigint, healed_at timestamp"
_MESSAGE_KEY = ["topic", "message_id"]
_FIRST_RECOVERY_SQL = """
SELECT topic, message_id, failed_at,
       min_by(healed_by, struct(healed_at, healed_by)) FILTER (WHERE healed_at IS NOT NULL) AS healed_by,
       min(healed_at) AS healed_at
FROM {changes}
GROUP BY topic, message_id, failed_at
"""


def start_failure_bursts(
    messages: DataFrame,
    consumer: Consumer,
    schemas: Mapping[str, Schema],
    warehouse: Warehouse,
    address: str,
    gap: timedelta = timedelta(minutes=30),
) -> StreamJob:
    """Maintain a table of bursts per ordering key: sessions of failures at most ``gap`` apart.

    Failures in the same ``gap``-wide time bucket always share a burst, so they are pre-aggregated.
    The sort for each key then scales with the time range rather than the message count.
    """
    table = warehouse.create(
        address, Schema.from_ddl(_BURST_COLUMNS), ByDay("burst_end")
    )
    failures_df = refused(
        validate_by_topic(wrap_messages(messages), schemas)
    ).selectExpr(
        "ordering_key",
        "event_time AS burst_start",
        "event_time AS burst_end",
        "1 AS failures",
        f"int(outcome = '{PARSE_ERROR}') AS unparsed",
    )

    def update_bursts(batch: DataFrame, load: Load) -> int:
        with cached(
            _combined(
                batch.withColumn("burst", expr(times.floor_to("burst_start", gap)))
            )
        ) as new_bursts:
            affected_partitions = _find_partitions_within_gap(table, new_bursts, gap)
            return table.rewrite(
                affected_partitions,
                lambda stored_df: merge_bursts(new_bursts.unionByName(stored_df), gap),
                load,
            )

    return StreamJob(failures_df, consumer, {"bursts": update_bursts})


def _find_partitions_within_gap(
    table: Table, new_bursts: DataFrame, gap: timedelta
) -> list[Partition]:
    """Return the partitions containing a burst within ``gap`` of a new burst with the same ordering key.

    Bursts are partitioned by end date. A new failure can only affect a stored burst that overlaps
    its own time bucket or an adjacent one, so the bucket is part of the join key.
    """
    gap_micros = times.to_micros(gap)
    search_ranges_df = new_bursts.selectExpr(
        "struct(ordering_key) AS sender",
        f"unix_micros(burst_start) - {gap_micros} AS since",
        f"unix_micros(burst_end) + {gap_micros} AS until",
    )
    min_micros, max_micros = search_ranges_df.agg(
        F.min("since"), F.max("until")
    ).first()
    if min_micros is None:
        return []
    table.finish_swap()
    recent_df = table.scan().filter(
        f"{DAY_COLUMN} >= {times.to_utc_date(f'timestamp_micros({min_micros})')}"
    )
    stored_df = recent_df.selectExpr(
        "struct(ordering_key) AS sender",
        f"greatest(unix_micros(burst_start), {min_micros}) AS first",
        f"least(unix_micros(burst_end), {max_micros}) AS last",
        LOAD_COLUMN,
        f"string({DAY_COLUMN}) AS day",
    )

    def explode_time_buckets(
        df: DataFrame, start_column: str, end_column: str
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"explode(sequence({start_column} div {gap_micros}, {end_column} div {gap_micros})) AS slot",
        )

    candidates_df = explode_time_buckets(
        stored_df.filter("first <= last"), "first", "last"
    ).join(explode_time_buckets(search_ranges_df, "since", "until"), ["sender", "slot"])
    partitions_df = (
        candidates_df.filter("first <= until AND last >= since")
        .select(LOAD_COLUMN, "day")
        .distinct()
    )
    return [Partition(*row) for row in partitions_df.collect()]


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge bursts with the same ordering key that overlap or are at most ``gap`` apart."""
    window_spec = "PARTITION BY ordering_key ORDER BY burst_start, burst_end"
    previous_max_end = f"max(unix_micros(burst_end)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = bursts.selectExpr(
        "*",
        f"unix_micros(burst_start) - {previous_max_end} > {times.to_micros(gap)} AS after_gap",
    )
    return _combined(
        flagged_df.selectExpr("*", f"count_if(after_gap) OVER ({window_spec}) AS burst")
    )


def _combined(bursts: DataFrame) -> DataFrame:
    aggregated_df = bursts.groupBy("ordering_key", "burst").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("failures").alias("failures"),
        F.sum("unparsed").alias("unparsed"),
    )
    return aggregated_df.drop("burst")


class RecoveryTracker:
    """Matches each failed message to its first successful retry within ``recovery_window``.

    ``address`` lists every failed message with its retry, if any, and ``<address>_unhealed`` lists those that
    still need a replay. ``<address>_retries`` stores successful retries, which may arrive before their
    failure. Each batch looks up its keys in the relevant date partitions only and appends the results.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        address: str,
        recovery_window: timedelta = timedelta(hours=6),
    ):
        failure_schema = Schema.from_ddl(f"{_FAILURE_COLUMNS}, {_RECOVERY_COLUMNS}")
        self.patience = recovery_window
        self.failures = ChangeLog(
            warehouse, address, failure_schema, _FIRST_RECOVERY_SQL, ByDay("failed_at")
        )
        self.retries = warehouse.create(
            f"{address}_retries",
            failure_schema.without("failed_at"),
            ByDay("healed_at"),
        )
        unrecovered_query = f"SELECT topic, message_id, failed_at FROM {self.failures.name} WHERE healed_by IS NULL"
        warehouse.define_view(f"{address}_unhealed", unrecovered_query)

    def start(
        self, messages: DataFrame, consumer: Consumer, schemas: Mapping[str, Schema]
    ) -> StreamJob:
        validated_df = validate_by_topic(wrap_messages(messages), schemas).selectExpr(
            *_MESSAGE_KEY,
            "event_time",
            f"outcome != '{OK}' AS failed",
            f"{extract_retry_parent_id('original.attributes')} AS retry_of",
        )
        outputs = {"retries": self._note_retries, "failures": self._match}
        return StreamJob(
            validated_df.filter("failed OR retry_of IS NOT NULL"), consumer, outputs
        )

    def _note_retries(self, batch: DataFrame, load: Load) -> int:
        successful_df = batch.filter("NOT failed")
        retries_df = successful_df.selectExpr(
            "topic",
            "retry_of AS message_id",
            "message_id AS healed_by",
            "event_time AS healed_at",
        )
        return self.retries.append(retries_df, load)

    def _match(self, batch: DataFrame, load: Load) -> int:
        window_start = f"if(failed, event_time, {times.shift_timestamp('event_time', -self.patience)})"
        window_end = f"if(failed, {times.shift_timestamp('event_time', self.patience)}, event_time)"
        lookup_days_df = batch.selectExpr(
            "failed",
            f"explode(sequence({times.to_utc_date(window_start)}, {times.to_utc_date(window_end)}))",
        )
        lookup_days = lookup_days_df.distinct().collect()
        all_retries_df = self.retries.read(
            [day for failed, day in lookup_days if failed]
        )
        new_retries_df = self.retries.read_partitions(self.retries.partitions_of(load))
        new_failures_df = (
            batch.filter("failed")
            .selectExpr(*_MESSAGE_KEY, "event_time AS failed_at")
            .distinct()
        )
        stored_failures_df = self.failures.changes.read(
            [day for failed, day in lookup_days if not failed]
        )
        retried_df = stored_failures_df.join(
            new_retries_df.select(*_MESSAGE_KEY).distinct(), _MESSAGE_KEY, "left_semi"
        )
        matched_df = join_lookup(
            all_retries_df, new_failures_df, _MESSAGE_KEY
        ).unionByName(
            join_lookup(
                new_retries_df,
                retried_df.select(*new_failures_df.columns).distinct(),
                _MESSAGE_KEY,
            )
        )
        recoveries_df = matched_df.filter(
            f"healed_at BETWEEN failed_at AND {times.shift_timestamp('failed_at', self.patience)}"
        )
        return self.failures.add(
            new_failures_df.unionByName(recoveries_df, allowMissingColumns=True), load
        )
