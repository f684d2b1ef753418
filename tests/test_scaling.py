"""Tests for physical plan properties that affect performance on large or skewed input."""

import re

import pytest

from millrace.operators import skew
from millrace.operators.conform import accepted, refused
from millrace.operators.envelopes import wrap_messages
from millrace.operators.skew import join_lookup
from millrace.plans.workspace import Dataset
from millrace.reports import causes, outcomes, profiling, traffic
from millrace.session import cached
from millrace.streaming.ingest import classify_envelopes
from tests.support.frames import (
    assert_same_rows,
    get_final_adaptive_plan,
    get_physical_plan,
    collect_rows,
)


@pytest.fixture(scope="module")
def data(spark, samples):
    return Dataset(spark, samples / "sf0.001")


def test_ingest_parses_once_without_shuffles_or_python_udfs(data):
    classified_df = classify_envelopes(
        wrap_messages(data.recorded("usage")), data.schema("usage_v1"), "letter"
    )
    plan = get_physical_plan(accepted(classified_df))
    assert not re.search(
        "Exchange|Python", plan + get_physical_plan(refused(classified_df))
    )
    assert (plan.count("parseJson("), plan.count("from_json(")) == (1, 1)
    assert "EqualTo(topic,usage)" in plan
    assert "ReadSchema: struct<topic:string,payload:binary>" in plan


def test_reports_scan_messages_once(data):
    schemas = data.topic_schemas()
    for report_df in (
        outcomes.summarize_outcomes(data.recorded(), schemas, "usage", "amount"),
        outcomes.assess_schema_changes(
            data.recorded(), schemas["catalog"], {"other": schemas["parcels"]}
        ),
        profiling.profile_fields(data.recorded()),
        traffic.count_duplicate_deliveries(data.recorded()),
    ):
        assert get_final_adaptive_plan(report_df).count("FileScan") == 1


def test_ranked_reports_apply_window_group_limit_before_shuffle(data):
    senders_df = outcomes.rank_failing_senders(
        data.recorded(), {"catalog": data.schema("catalog_v1")}, top=20
    )
    for report_df in (
        senders_df,
        causes.sample_by_week(data.read("error_records"), 10),
    ):
        assert re.search("WindowGroupLimit .*Partial", get_physical_plan(report_df))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    key_expr = (
        "CASE id % 5 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(200).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "-id AS found")
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how, hot_key_rows=10),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_skew_join_keeps_hot_key_rows_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(9000, numPartitions=8).selectExpr("if(id % 3 = 0, 0, id) AS key")
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"], hot_key_rows=100)
    key_partitions = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) == 8


def test_skew_join_broadcasts_lookup_rows_only_within_size_limit(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(100).selectExpr("id div 50 AS key")
    lookup_df = session.range(2).selectExpr("id AS key", "repeat('x', 1000) AS wide")
    for max_bytes, expect_broadcast in ((10_000, True), (1_000, False)):
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_bytes)
        joined_df = join_lookup(df, lookup_df, ["key"], hot_key_rows=10)
        assert (
            bool(re.search("BroadcastHashJoin .*Inner", get_physical_plan(joined_df)))
            == expect_broadcast
        )
        assert joined_df.count() == 100


def test_caching_does_not_modify_session_conf(spark):
    original_conf = spark.conf.getAll
    with cached(spark.range(1)):
        assert spark.conf.getAll == original_conf
