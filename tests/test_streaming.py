"""Tests for streaming jobs, including stops, restarts and late data. All messages are synthetic."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from millrace.errors import MissingTableError, OptionError
from millrace.operators.envelopes import wrap_messages
from millrace.operators.routing import Route
from millrace.plans.workspace import Workspace, make_halt_predicate
from millrace.schema import Field, Schema
from millrace.session import temporary_conf
from millrace.sources.topics import FolderTopic, KafkaTopic
from millrace.streaming import keyed
from millrace.streaming.consumer import StreamJob
from millrace.streaming.counters import (
    start_error_rate_alerts,
    start_hourly_counters,
    start_sender_summary,
)
from millrace.streaming.fan_out import (
    RoutedTables,
    start_parent_child_ingest,
    start_routing_ingest,
)
from millrace.streaming.incidents import RecoveryTracker, start_failure_bursts
from millrace.streaming.ingest import MESSAGE_ID
from millrace.streaming.keyed import (
    VERSION_FIELDS,
    open_seen_messages,
    read_seen_ids,
    start_deduplicating_ingest,
    start_upserting_ingest,
)
from millrace.streaming.launch import IngestOptions, launch_ingest
from millrace.tables.change_log import open_latest_versions
from millrace.tables.compaction import LOADS_BEFORE_COMPACTION
from millrace.tables.dispositions import WriteOptions, open_dead_letters
from millrace.tables.table import Load
from millrace.tables.warehouse import Warehouse
from tests.support.frames import (
    assert_same_rows,
    at,
    message,
    messages,
    get_physical_plan,
)

ADDRESS, DEAD = "p:d.t", "p:d.t_error_records"
SCHEMA = Schema.of(Field("id", "STRING", "REQUIRED"), Field("site"))
SCHEMAS = {"t": SCHEMA}
GOOD, BAD = '{"id":"a"}', "{"


@pytest.fixture
def publish(spark, topic):
    return lambda *rows: topic.publish(messages(spark, rows).coalesce(1))


@pytest.fixture
def deduplicate(spark, warehouse, consumer):
    """Return a function that runs a deduplicating ingest, writing to the same tables on every call."""
    target = warehouse.create(ADDRESS, Schema.of(MESSAGE_ID, *SCHEMA))
    tables = (
        target,
        open_dead_letters(warehouse, DEAD),
        open_seen_messages(warehouse, "p:d.seen"),
    )

    def run_ingest(stream_df, broadcast_limit="10m", **consumer_options):
        with temporary_conf(
            spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit
        ):
            job = start_deduplicating_ingest(
                stream_df, replace(consumer, **consumer_options), *tables
            )
        return job.wait()

    return run_ingest


@pytest.fixture
def run_twice(monkeypatch):
    """Return a function that crashes a job after a batch is fully written but before it commits, then restarts it."""
    original_write_batch = StreamJob._write_batch

    def write_and_crash(job, batch_df, batch_id):
        original_write_batch(job, batch_df, batch_id)
        raise RuntimeError("crashed")

    def crash_and_restart(start_job):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patch.setattr(StreamJob, "_write_batch", write_and_crash)
            start_job().wait()
        start_job().wait()

    return crash_and_restart


def test_missing_target_fails_launch_without_creating_tables(warehouse, topic):
    with pytest.raises(MissingTableError):
        launch_ingest(warehouse, IngestOptions(topic, ADDRESS, schema=SCHEMA))
    assert not warehouse.exists(ADDRESS) and not warehouse.exists(DEAD)


@pytest.mark.parametrize(
    "options",
    [
        {"dead_letter_table": ""},
        {"dead_letter_table": ADDRESS},
        {"subscription": "named"},
        {"write": WriteOptions("WRITE_TRUNCATE")},
    ],
)
def test_rejects_conflicting_ingest_options(topic, options):
    with pytest.raises(OptionError):
        IngestOptions(topic, ADDRESS, **options)


def test_subscription_resumes_between_target_and_dead_letter_writes(
    warehouse, topic, publish
):
    table = warehouse.create(ADDRESS, SCHEMA)
    options = IngestOptions(topic, ADDRESS, use_subscription=True)
    publish(message(1, GOOD), message(1, GOOD), message(2, BAD))
    assert (
        launch_ingest(
            warehouse,
            replace(options, halt_before=make_halt_predicate(0, "dead_letters")),
        )
        .wait()
        .halted
    )
    assert (table.read().count(), warehouse.read(DEAD).count()) == (2, 0)
    publish(message(3, GOOD))
    launch_ingest(warehouse, options).wait()
    assert launch_ingest(warehouse, options).wait().counters == {
        "target": 0,
        "dead_letters": 0,
    }
    assert (table.read().count(), warehouse.read(DEAD).count()) == (3, 1)


def test_batch_is_recomputed_after_cache_eviction(spark, warehouse, topic, publish):
    def evict_cache(batch_id, output_name):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            evicted_rdds.append(rdd.unpersist(True))
        return False

    evicted_rdds = []
    table = warehouse.create(ADDRESS, SCHEMA)
    publish(message(1, GOOD), message(2, BAD))
    launch_ingest(
        warehouse,
        IngestOptions(topic, ADDRESS, use_subscription=True, halt_before=evict_cache),
    ).wait()
    assert evicted_rdds
    assert (table.read().count(), warehouse.read(DEAD).count()) == (1, 1)


def test_pathological_payloads_do_not_crash_ingest(warehouse, topic, publish):
    table = warehouse.create(
        ADDRESS,
        Schema.from_ddl("amount decimal(38, 9), at timestamp, tags array<string>"),
    )
    valid_payloads = [
        '{"amount":0.%s}' % ("3" * 5000),
        '{"amount":1e-99999999999}',
        '{"tags":["\\ud800"]}',
        "{}" + " " * 10**6,
    ]
    invalid_payloads = [
        '{"tags":%s}' % ("[" * 998 + "]" * 998),
        '{"tags":' * 100_000 + "}",
        '{"tags":' * 100_000 + "1" + "}" * 100_000,
        "{%s}" % ",".join(f'"{key}":1e9999999' for key in range(20_000)),
        '{"amount":%s}' % ("9" * 100_000),
        '{"amount":"1e99999999999"}',
        '{"at":"9999-99-99T00:00:00+23:59"}',
        '{"\\ud800":1,"\\ud801":2,"?":3}',
        "{%s}" % ",".join(f'"{key}":1e400' for key in range(20_000)),
        '{"a":1e1,"b":"' + '\\"' * 200_000 + "}",
    ]
    publish(*(message(1, payload) for payload in valid_payloads + invalid_payloads))
    job = launch_ingest(
        warehouse, IngestOptions(topic, ADDRESS, use_subscription=True)
    ).wait()
    assert job.counters == {
        "target": len(valid_payloads),
        "dead_letters": len(invalid_payloads),
    }
    assert table.read().count() == len(valid_payloads)


def test_topic_consumer_reads_from_start_time_without_persisting_offsets(
    warehouse, topic, publish
):
    table = warehouse.create(ADDRESS, SCHEMA)
    publish(message(1, GOOD, at(days=1)), message(2, GOOD, at(days=1, microseconds=-1)))
    for start_time in (None, at(days=1), at(days=1)):
        launch_ingest(
            warehouse,
            IngestOptions(topic, ADDRESS, start_time=start_time, drop_failures=True),
        ).wait()
    assert table.read().count() == 2
    assert not warehouse.exists(DEAD)


def test_ingest_writes_to_linked_orc_table(spark, topic, publish, tmp_path):
    spark.sql(
        f"CREATE TABLE remote_items ({SCHEMA.ddl}) USING orc LOCATION '{tmp_path}/remote'"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/a 100% odd folder", "linked")
    warehouse.link(ADDRESS, "default.remote_items")
    publish(message(1, GOOD), message(2, "{}"))
    launch_ingest(
        warehouse, IngestOptions(topic, ADDRESS, use_subscription=True)
    ).wait()
    assert_same_rows(spark.table("remote_items"), [("a", None)])
    assert warehouse.read(DEAD).count() == 1
    spark.sql("DROP TABLE remote_items")


def test_udf_failure_dead_letters_original_message(warehouse, topic, publish):
    warehouse.create(ADDRESS, SCHEMA)
    publish(
        *(
            message(1, payload, zone="z")
            for payload in ("sound", "raises", "number", "surrogate")
        )
    )
    udf_results = {"sound": GOOD, "number": 7, "surrogate": chr(0xD800)}
    launch_ingest(
        warehouse,
        IngestOptions(
            topic, ADDRESS, use_subscription=True, function=udf_results.__getitem__
        ),
    ).wait()
    dead_letters_df = warehouse.read(DEAD).selectExpr(
        "payloadString",
        "attributes.key",
        "substring_index(errorMessage, ':', 1)",
        "startswith(stacktrace, 'Traceback')",
    )
    expected_errors = {
        "raises": "KeyError",
        "number": "TypeError",
        "surrogate": "UnicodeEncodeError",
    }
    assert_same_rows(
        dead_letters_df,
        [
            (payload, ["zone"], error, True)
            for payload, error in expected_errors.items()
        ],
    )
    assert_same_rows(warehouse.read(ADDRESS), [("a", None)])


def test_ingest_accepts_sql_expression_in_place_of_udf(warehouse, topic, publish):
    warehouse.create(ADDRESS, SCHEMA)
    publish(message(1, '{"body":' + GOOD + "}"), message(2, GOOD))
    options = IngestOptions(
        topic,
        ADDRESS,
        use_subscription=True,
        function="get_json_object(payload, '$.body')",
    )
    launch_ingest(warehouse, options).wait()
    assert_same_rows(warehouse.read(ADDRESS), [("a", None)])
    assert_same_rows(
        warehouse.read(DEAD).select("payloadString", "errorMessage"),
        [(GOOD, "the expression gave null")],
    )


def test_replay_delivers_all_messages_in_requested_number_of_batches(spark, samples):
    workspace = Workspace(spark, samples / "sf0.001")
    batch_sizes = []

    def record_batch_size(batch_df, load):
        batch_sizes.append(batch_df.count())
        return batch_sizes[-1]

    stream_df = workspace.replay("catalog", batches=6).stream(spark)
    resumed_job = workspace.run_with_restart(
        lambda consumer: StreamJob(stream_df, consumer, {"sizes": record_batch_size})
    )
    assert len(batch_sizes) == 6 and all(batch_sizes)
    assert (
        sum(batch_sizes)
        == workspace.recorded("catalog").count()
        == batch_sizes[0] + resumed_job.counters["sizes"]
    )


def test_only_transient_errors_are_retried(spark, topic, publish, consumer):
    errors = [
        ConnectionError(),
        RuntimeError("java.net.SocketTimeoutException: Read timed out"),
    ]

    def flaky_write(batch_df, load):
        if errors:
            raise errors.pop()
        return batch_df.count()

    def run_job():
        publish(message(1, GOOD))
        return StreamJob(
            topic.stream(spark),
            replace(consumer, first_pause_seconds=0),
            {"out": flaky_write},
        ).wait()

    assert run_job().counters == {"out": 1}
    errors.append(ValueError("permanent"))
    with pytest.raises(StreamingQueryException, match="permanent"):
        run_job()


def test_deduplicates_target_and_dead_letters_across_restarts(
    spark, warehouse, topic, publish, consumer, run_twice
):
    target = warehouse.create(ADDRESS, Schema.of(MESSAGE_ID, *SCHEMA))
    tables = (
        target,
        open_dead_letters(warehouse, DEAD),
        open_seen_messages(warehouse, "p:d.seen"),
    )
    publish(
        message(1, GOOD),
        message(1, GOOD),
        message(2, BAD),
        message(3, GOOD, at(days=900)),
    )
    run_twice(
        lambda: start_deduplicating_ingest(topic.stream(spark), consumer, *tables)
    )
    publish(
        message(1, GOOD),
        message(2, BAD),
        message(4, GOOD, at(days=-900)),
        message(1, GOOD, topic="other"),
    )
    start_deduplicating_ingest(topic.stream(spark), consumer, *tables).wait()
    assert_same_rows(target.read().select("message_id"), [(1,), (1,), (3,), (4,)])
    assert warehouse.read(DEAD).count() == 1


@pytest.mark.parametrize(
    ("broadcast_limit", "semi_joins"), [("10m", ["BroadcastHashJoin"]), ("100b", [])]
)
def test_deduplication_rescans_batch_for_ids_only_within_broadcast_threshold(
    spark, topic, publish, deduplicate, monkeypatch, broadcast_limit, semi_joins
):
    plans = []
    monkeypatch.setattr(
        keyed,
        "wrap_messages",
        lambda df: plans.append(get_physical_plan(df)) or wrap_messages(df),
    )
    for first_id, expected_count in ((0, 20), (5, 5)):
        publish(*(message(first_id + i, GOOD) for i in range(20)))
        assert (
            deduplicate(topic.stream(spark), broadcast_limit).counters["target"]
            == expected_count
        )
    assert re.findall(r"(\w+Join) .*LeftSemi", plans[-1]) == semi_joins
    assert plans[-1].count("InMemoryTableScan") == 1 + len(semi_joins)
    assert "HashAggregate" not in plans[-1]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_messages_with_null_id_or_topic_are_deduplicated_only_within_batch(
    spark, warehouse, topic, publish, deduplicate, broadcast_limit
):
    edge_cases = [
        message(None, GOOD),
        message(1, GOOD, topic=None),
        message(2, None),
        message(3, ""),
        message(4, GOOD),
    ]
    for batch in (edge_cases * 2, [], edge_cases):
        publish(*batch)
        deduplicate(topic.stream(spark), broadcast_limit)
    assert_same_rows(
        warehouse.read(ADDRESS).select("message_id"),
        [(None,), (None,), (1,), (1,), (4,)],
    )
    assert_same_rows(warehouse.read(DEAD).select("payloadString"), [(None,), ("",)])


def test_keeps_childless_parent_and_rejects_message_with_invalid_child(
    spark, warehouse, topic, publish, consumer
):
    schema = Schema.from_ddl("id string, parts array<struct<n: bigint>>")
    publish(
        message(1, GOOD),
        message(2, '{"id":"b","parts":[{"n":5}]}'),
        message(3, '{"parts":[{"n":1},{"n":"x"}]}'),
    )
    options = {
        "parent_table": ADDRESS,
        "child_table": "p:d.parts",
        "list_field": "parts",
        "parent_key": "id",
    }
    dead_letters = open_dead_letters(warehouse, DEAD)
    start_parent_child_ingest(
        topic.stream(spark), consumer, warehouse, schema, dead_letters, **options
    ).wait()
    assert_same_rows(warehouse.read(ADDRESS), [(1, "a"), (2, "b")])
    assert_same_rows(warehouse.read("p:d.parts"), [(2, "b", 0, 5)])
    assert dead_letters.read().count() == 1


def test_routing_writes_each_destination_to_separate_table(
    spark, warehouse, topic, publish, consumer, run_twice
):
    def start_job():
        destinations = RoutedTables(
            warehouse, Route(ADDRESS, "at_{site}", "{id}"), SCHEMA
        )
        return start_routing_ingest(
            topic.stream(spark),
            consumer,
            destinations,
            open_dead_letters(warehouse, DEAD),
        )

    publish(
        message(1, '{"id":"a","site":"x"}'),
        message(2, '{"id":"a","site":"../y"}'),
        message(3, BAD),
    )
    run_twice(start_job)
    publish(message(4, '{"id":"a","site":"x"}'), message(5, '{"id":"007","site":"y"}'))
    start_job().wait()
    assert_same_rows(warehouse.read("p:at_x.a"), [("a", "x")] * 2)
    assert_same_rows(warehouse.read("p:at_y.007"), [("007", "y")])
    assert warehouse.read(DEAD).count() == 2


def test_route_uses_default_table_unless_both_templates_are_set(spark):
    assert (
        spark.sql(
            f"SELECT {Route(ADDRESS, 'at_{site}').destination('record', SCHEMA)}"
        ).first()[0]
        == ADDRESS
    )
    for template in ("{absent}", "a/b", "{site"):
        with pytest.raises(OptionError):
            Route(ADDRESS, template, "t").destination("record", SCHEMA)


def test_replayed_batch_is_counted_once(
    spark, warehouse, topic, publish, consumer, run_twice
):
    for payload in (GOOD, BAD):
        publish(message(1, payload), message(2, payload, at(minutes=59)))
        run_twice(
            lambda: start_hourly_counters(
                topic.stream(spark), consumer, SCHEMAS, warehouse, ADDRESS
            )
        )
    assert_same_rows(warehouse.read(ADDRESS), [("t", at(), 2, 2, 0, len(GOOD))])


def test_late_message_clears_error_rate_alert(
    spark, warehouse, topic, publish, consumer
):
    for payloads, expected_alerts in (([BAD, GOOD] * 3, 3), ([GOOD], 0)):
        publish(
            *(message(1, payload) for payload in payloads),
            message(2, GOOD, at(days=30)),
        )
        start_error_rate_alerts(
            topic.stream(spark), consumer, SCHEMAS, warehouse, ADDRESS
        ).wait()
        assert warehouse.read(ADDRESS).filter("raised").count() == expected_alerts


def test_late_failure_merges_bursts_across_midnight(
    spark, warehouse, topic, publish, consumer, run_twice
):
    for minute_offsets in ((-20, 40, -5000), (10,)):
        publish(
            *(message(1, BAD, at(minutes=offset), None) for offset in minute_offsets)
        )
        run_twice(
            lambda: start_failure_bursts(
                topic.stream(spark), consumer, SCHEMAS, warehouse, ADDRESS
            )
        )
    old_failure_time = at(minutes=-5000)
    assert_same_rows(
        warehouse.read(ADDRESS),
        [
            (None, at(minutes=-20), at(minutes=40), 3, 3),
            (None, old_failure_time, old_failure_time, 1, 1),
        ],
    )
    assert (
        len({partition.load for partition in warehouse.table(ADDRESS).partitions()})
        == 2
    )


def test_retry_resolves_failure_regardless_of_arrival_order(
    spark, warehouse, topic, publish, consumer, run_twice
):
    failed_at, retried_at = at(hours=-1), at(hours=1)
    publish(
        message(1, BAD, failed_at),
        message(3, BAD, failed_at),
        message(12, GOOD, retried_at, retry_of="2"),
    )
    RecoveryTracker(warehouse, ADDRESS).start(
        topic.stream(spark), consumer, SCHEMAS
    ).wait()
    publish(
        message(2, BAD, failed_at),
        message(11, GOOD, retried_at, retry_of="1"),
        message(13, BAD, retried_at, retry_of="3"),
    )
    run_twice(
        lambda: RecoveryTracker(warehouse, ADDRESS).start(
            topic.stream(spark), consumer, SCHEMAS
        )
    )
    assert_same_rows(
        warehouse.read(ADDRESS).select("message_id", "healed_by"),
        [(1, 11), (2, 12), (3, None), (13, None)],
    )
    assert_same_rows(
        warehouse.read(f"{ADDRESS}_unhealed").select("message_id"), [(3,), (13,)]
    )


def test_sender_summary_stays_within_capacity_and_error_bound(
    spark, warehouse, topic, publish, consumer
):
    batches = [
        [f"once-{n}" for n in range(300)],
        ["hot"] * 200 + [f"few-{n % 70}" for n in range(300)],
        ["hot"] * 3,
    ]
    for senders in batches:
        publish(*(message(1, GOOD, sender=sender) for sender in senders))
    stream_df = replace(topic, files_per_batch=1).stream(spark)
    start_sender_summary(stream_df, consumer, warehouse, ADDRESS, capacity=20).wait()
    exact_counts = Counter(sender for senders in batches for sender in senders)
    estimates = {
        row.ordering_key: row.estimated_deliveries
        for row in warehouse.read(ADDRESS).collect()
    }
    assert estimates.pop(None) == exact_counts.total()
    assert len(estimates) < 20
    assert all(
        0 <= count - estimates.get(sender, 0) <= exact_counts.total() / 20
        for sender, count in exact_counts.items()
    )


def test_running_ingest_processes_newly_published_messages(
    spark, warehouse, topic, publish
):
    table = warehouse.create(ADDRESS, SCHEMA)
    job = launch_ingest(
        warehouse,
        IngestOptions(
            topic, ADDRESS, use_subscription=True, interval="100 milliseconds"
        ),
    )
    publish(message(1, GOOD))
    publish(message(2, GOOD), message(3, BAD))
    assert job.drain().counters == {"target": 2, "dead_letters": 1}
    assert table.read().count() == 2
    assert not spark.streams.active


def test_rejects_error_topic_that_overlaps_source(topic):
    kafka = KafkaTopic("broker.invalid:9092", "t")
    for source, error_topic in (
        (topic, topic),
        (topic, FolderTopic(f"file:{topic.path}/errors/", ("e",))),
        (kafka, kafka),
    ):
        with pytest.raises(OptionError):
            IngestOptions(source, ADDRESS, error_topic=error_topic)
    assert IngestOptions(
        replace(topic, names=("t",)), ADDRESS, error_topic=replace(topic, names=("e",))
    )


def test_ingest_with_error_topic_resumes_without_creating_dead_letter_table(
    spark, warehouse, topic, publish
):
    table = warehouse.create(ADDRESS, SCHEMA)
    error_topic = FolderTopic(f"{topic.path}-errors")
    options = IngestOptions(
        topic, ADDRESS, use_subscription=True, error_topic=error_topic
    )
    publish(message(1, GOOD), message(2, BAD))
    launch_ingest(
        warehouse,
        replace(options, halt_before=make_halt_predicate(0, "total-failed-messages")),
    ).wait()
    assert launch_ingest(warehouse, options).wait().counters == {
        "target": 0,
        "total-failed-messages": 1,
    }
    assert (
        table.read().count(),
        error_topic.read(spark).count(),
        warehouse.exists(DEAD),
    ) == (1, 1, False)


def test_small_upserts_are_compacted_without_rewriting_large_table(
    spark, warehouse, topic, publish, consumer
):
    target = open_latest_versions(
        warehouse, ADDRESS, Schema.of(*SCHEMA, *VERSION_FIELDS), ["id"], ["event_time"]
    )
    columns = (
        "string(id) AS id",
        "md5(string(id)) AS site",
        "timestamp_seconds(0) AS event_time",
        "'t' AS topic",
    )
    target.add(
        spark.range(20_000).selectExpr(*columns, "id AS message_id"), Load("first", 0)
    )
    for i in range(LOADS_BEFORE_COMPACTION):
        publish(message(i, f'{{"id":"7","site":"{i}"}}', at(days=-abs(i - 2))))
    stream_df = replace(topic, files_per_batch=1).stream(spark)
    job = start_upserting_ingest(
        stream_df, consumer, target, open_dead_letters(warehouse, DEAD)
    ).wait()
    assert job.counters["target"] == LOADS_BEFORE_COMPACTION
    assert (
        target.changes.partitions_of(Load("first", 0))
        and len(target.changes.partitions()) == 3
    )
    assert warehouse.read(ADDRESS).count() == 20_000
    assert_same_rows(
        warehouse.read(ADDRESS).filter("id = '7'").select("site"), [("2",)]
    )


def test_seen_ids_are_pruned_to_batch_date_and_id_range(spark, warehouse):
    seen_table = open_seen_messages(warehouse, "p:d.seen")
    partition_time_expr = (
        f"timestamp_seconds({int(at().timestamp())} + id % 2 * 86400) AS _PARTITIONTIME"
    )
    for batch_id in range(LOADS_BEFORE_COMPACTION):
        ids_df = spark.range(1000 * batch_id, 1000 * batch_id + 1000)
        seen_table.append(
            ids_df.selectExpr("'t' AS topic", "id AS message_id", partition_time_expr),
            Load("a", batch_id),
        )
    seen_ids_df = read_seen_ids(
        seen_table,
        messages(spark, [message(4000, GOOD), message(4003, GOOD)]),
        Load("a", 99),
    )
    assert_same_rows(seen_ids_df, [("t", 4000), ("t", 4002)])
    assert Counter(part.slot for part in seen_table.partitions()) == {
        "2025-03-01": 1,
        "2025-03-02": LOADS_BEFORE_COMPACTION,
    }
    assert seen_table.read().count() == 1000 * LOADS_BEFORE_COMPACTION


def test_late_failure_does_not_rewrite_unaffected_date_partitions(
    spark, warehouse, topic, publish, consumer
):
    tracker = RecoveryTracker(warehouse, "p:d.ledger")

    def run_jobs():
        start_failure_bursts(
            topic.stream(spark), consumer, SCHEMAS, warehouse, ADDRESS
        ).wait()
        job = tracker.start(
            topic.stream(spark),
            replace(consumer, position=f"{consumer.position}-2"),
            SCHEMAS,
        ).wait()
        return (
            set(warehouse.table(ADDRESS).partitions()),
            set(tracker.failures.changes.partitions()),
            job.counters,
        )

    publish(*(message(day, BAD, at(days=day, hours=12)) for day in range(14)))
    burst_partitions_before, failure_partitions_before, _ = run_jobs()
    publish(message(99, BAD, at(days=1, hours=12, minutes=30)))
    burst_partitions_after, failure_partitions_after, counters = run_jobs()
    assert [
        partition.slot for partition in burst_partitions_before - burst_partitions_after
    ] == ["2025-03-02"]
    assert warehouse.read(ADDRESS).count() == 14
    assert (
        failure_partitions_before < failure_partitions_after
        and counters["failures"] == 1
    )


def test_write_to_known_destinations_runs_constant_number_of_sql_statements(
    spark, warehouse, monkeypatch
):
    destinations = RoutedTables(warehouse, Route(ADDRESS, "at_{site}", "{id}"), SCHEMA)
    statements = []
    run_sql = spark.sql

    def write_and_count_statements(batch_id, num_tables):
        record_expr = "struct(string(id) AS id, 'x' AS site) AS record"
        batch_df = spark.range(num_tables).selectExpr(
            "'ok' AS outcome", record_expr, "concat('p:at_x.', id) AS routed_to"
        )
        statements.clear()
        destinations.write(batch_df, Load("a", batch_id))
        return len(statements)

    monkeypatch.setattr(
        spark,
        "sql",
        lambda statement: statements.append(statement) or run_sql(statement),
    )
    assert write_and_count_statements(0, num_tables=30) > 30
    assert (
        write_and_count_statements(1, num_tables=30)
        == write_and_count_statements(2, num_tables=1)
        <= 4
    )
    assert warehouse.read("p:at_x.29").count() == 2
    existing_table = warehouse.create("p:at_x.30", SCHEMA)
    write_and_count_statements(3, num_tables=31)
    assert_same_rows(existing_table.read(), [("30", "x")])
