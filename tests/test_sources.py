"""Tests for topic, text file and query sources. All records are synthetic."""

import json

import pytest

from millrace.errors import MissingTableError, OptionError
from millrace.session import create_literal_df
from millrace.sources.queries import ReadOptions, read_rows
from millrace.sources.text_files import read_lines, write_error_log, write_lines
from millrace.sources.topics import KafkaTopic, messages_from_kafka, messages_to_kafka
from millrace.tables.dispositions import write_rows
from millrace.tables.table import Load
from tests.support.awkward import BOM
from tests.support.frames import BASE_TIME, assert_same_rows, create_payload_df


def test_publish_is_idempotent_per_load_and_assigns_message_ids(spark, topic):
    payload_df = spark.range(3).selectExpr("binary('x') AS payload")
    assert [
        topic.publish(payload_df, load)
        for load in (Load("w", 0), Load("w", 0), Load("w", 1))
    ] == [3, 0, 3]
    assert (
        topic.read(spark)
        .filter("event_time IS NOT NULL")
        .select("message_id")
        .distinct()
        .count()
        == 6
    )


def test_kafka_records_map_to_messages_and_back(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "headers array<struct<key: string, value: binary>>"
    )
    headers = [("a", b"old"), ("b", None), ("a", b"new")]
    kafka_df = create_literal_df(
        spark,
        [
            (b"k", b"\xff", "t", 0, 5, BASE_TIME, headers),
            (None, None, "t", 1, 5, BASE_TIME, None),
        ],
        kafka_schema,
    )
    messages_df = messages_from_kafka(kafka_df)
    assert_same_rows(
        messages_df,
        [
            (5, "t", "k", BASE_TIME, b"\xff", [("b", None), ("a", "new")]),
            (2**44 + 5, "t", None, BASE_TIME, None, None),
        ],
    )
    expected_headers = [{"key": "b", "value": None}, {"key": "a", "value": b"new"}]
    assert_same_rows(
        messages_to_kafka(messages_df),
        [(b"k", b"\xff", expected_headers), (None, None, None)],
    )


def test_kafka_reads_from_earliest_offset_unless_start_time_is_set():
    topic = KafkaTopic("broker.invalid:9092", "t", {"maxOffsetsPerTrigger": "9"})
    assert (
        topic.read_options(None).items()
        >= {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "9"}.items()
    )
    assert topic.read_options(BASE_TIME)["startingTimestamp"] == "1740787200000"


def test_text_round_trip_preserves_line_content_and_order(spark, tmp_path):
    lines = [BOM + "first", "", "a\rb", BOM, " \N{LINE SEPARATOR} ", ""]
    sorted_df = (
        create_payload_df(spark, lines)
        .coalesce(1)
        .sortWithinPartitions("place")
        .drop("place")
    )
    assert write_lines(sorted_df, f"{tmp_path}/a") == 6
    assert [
        row.line_text
        for row in read_lines(spark, f"{tmp_path}/a").orderBy("line_id").collect()
    ] == lines


def test_error_log_writes_single_file_and_supports_struct_records(spark, tmp_path):
    failures = [
        ({"n": 1}, "two\nlines", None),
        ({"n": None}, "", "trace"),
        (None, "bare", None),
        ({}, None, None),
    ]
    envelopes_df = create_literal_df(
        spark,
        failures,
        "original struct<n: int>, error_message string, stacktrace string",
    )
    assert write_error_log(envelopes_df, f"{tmp_path}/log") == (2, 2)
    (log_file,) = (tmp_path / "log").glob("part-*")
    expected = [
        {"message": "two\nlines", "stacktrace": None, "data": {"n": 1}},
        {"message": "", "stacktrace": "trace", "data": {"n": None}},
    ]
    assert_same_rows(
        [json.loads(line) for line in log_file.read_text().splitlines()], expected
    )


def test_read_requires_existing_table_or_query(warehouse):
    pytest.raises(OptionError, ReadOptions)
    with pytest.raises(MissingTableError):
        read_rows(warehouse, ReadOptions(table="p:d.absent"))
    assert_same_rows(
        read_rows(warehouse, ReadOptions("p:d.absent", "SELECT '`p:d.absent`'")),
        [("`p:d.absent`",)],
    )


def test_query_resolves_table_addresses_and_rejects_legacy_sql(spark, warehouse):
    write_rows(warehouse, "p:d.a", spark.range(2))
    write_rows(warehouse, "p:d.b", spark.range(1, 3))
    assert_same_rows(
        read_rows(
            warehouse,
            ReadOptions(query="SELECT id FROM `p:d.a` JOIN `p:d.b` USING (id)"),
        ),
        [(1,)],
    )
    assert not [table for table in spark.catalog.listTables() if table.isTemporary]
    with pytest.raises(OptionError, match="legacy SQL is not supported"):
        ReadOptions(query="SELECT id FROM [p:d.a], [p:d.b]", use_legacy_sql=True)
