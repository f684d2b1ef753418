"""Tests for report guarantees beyond the expected output on the sample tables. All records are synthetic."""

import json
from collections import Counter

import pytest

from millrace import files
from millrace.batch.recovery import BACKLOG_SCHEMA
from millrace.operators.conform import validate
from millrace.operators.envelopes import wrap_messages
from millrace.plans.reporting import triage_dead_letters
from millrace.plans.workspace import Dataset
from millrace.reports.causes import cluster_by_template, sample_by_week
from millrace.reports.inference import render_schema_lines, infer_fields
from millrace.reports.outcomes import estimate_publish_lag
from millrace.reports.profiling import profile_fields
from millrace.reports.reconciliation import audit_ingest
from millrace.reports.retries import find_chain_roots
from millrace.reports.triage import TriageModel, accuracy
from millrace.schema import Schema
from millrace.session import create_literal_df
from millrace.sources.text_files import write_lines
from tests.support.frames import assert_same_rows, at, message, messages, collect_rows


def _create_backlog_df(spark, errors):
    rows = [
        (error_id, "t", error_time, None, None, [], text, None)
        for error_id, (error_time, text) in enumerate(errors)
    ]
    return create_literal_df(spark, rows, BACKLOG_SCHEMA.ddl)


def test_resolves_long_retry_chains_and_leaves_cycles_unresolved(spark):
    chain = [message(n, None, retry_of=str(n - 1)) for n in range(70)]
    cycle = [message(100 + n, None, retry_of=str(100 + (n + 1) % 3)) for n in range(5)]
    expected = [("t", n, 0, n, 70) for n in range(70)] + [
        ("t", 100 + n, None, None, None) for n in range(5)
    ]
    assert_same_rows(find_chain_roots(messages(spark, chain * 2 + cycle)), expected)


def test_audit_detects_missing_and_duplicate_rows(spark):
    deliveries_df = messages(
        spark, [message(1, None), message(2, None), message(3, None, at(days=1))]
    )
    target_df = create_literal_df(
        spark, [(at().date(),), (at(days=1).date(),)], "partition_day date"
    )
    audit_df = audit_ingest(
        deliveries_df,
        target_df,
        create_literal_df(spark, [(at(days=1),)], "timestamp timestamp"),
    )
    assert_same_rows(
        audit_df, [(at().date(), 2, 1, 0, 1), (at(days=1).date(), 1, 1, 1, -1)]
    )


def test_inferred_schema_accepts_source_payloads_except_unsupported_fields(
    spark, tmp_path
):
    valid = [
        {"id": 1, "at": {"x": 1.5, "tags": ["a", 1]}},
        {"id": 2.0, "at": {"x": 2}, "list": [{"on": True}, {}]},
    ]
    valid[0] |= {"at.y": "dotted", "at2": {"}": 1}}
    conflicting = [
        {"id": 3, "at": {"x": 0}, "mixed": value, "hollow": {}}
        for value in ({"a": 1}, [1])
    ]
    sample_df = messages(
        spark,
        [
            message(message_id, json.dumps(row))
            for message_id, row in enumerate(valid + conflicting)
        ],
    )
    write_lines(render_schema_lines(infer_fields(sample_df)), f"{tmp_path}/schema")
    inferred_schema = Schema.from_json(files.read_text(spark, f"{tmp_path}/schema"))
    violations = ["unknown_field:hollow", "unknown_field:mixed"]
    assert_same_rows(
        validate(wrap_messages(sample_df), inferred_schema).select("violations"),
        [([],), ([],), (violations,), (violations,)],
    )


def test_profile_handles_deep_nesting_and_large_arrays(spark):
    payloads = [
        '{"a":' * 990 + "true" + "}" * 990,
        json.dumps({"b": [{"c": 1}] * 100_000}),
    ]
    profile_df = profile_fields(
        messages(spark, [message(1, payload) for payload in payloads])
    )
    leaf_fields_df = profile_df.filter("kind IN ('boolean', 'number')").drop("topic")
    assert_same_rows(
        leaf_fields_df,
        [(".".join("a" * 990), "boolean", 1, 1), ("b[].c", "number", 100_000, 1)],
    )


def test_schema_inference_has_no_field_limit(spark, tmp_path):
    dynamic_keys_df = spark.range(30_000).selectExpr(
        """binary(concat('{"gauges":{"g', id, '":1}}')) AS payload""",
        "map('', '') AS attributes",
    )
    write_lines(
        render_schema_lines(infer_fields(dynamic_keys_df)), f"{tmp_path}/schema"
    )
    (gauges,) = Schema.from_json(files.read_text(spark, f"{tmp_path}/schema"))
    assert len(gauges.fields.names) == 30_000


def test_lag_percentiles_stay_within_tolerance_after_sketch_compression(spark):
    count = 60_000
    deliveries_df = spark.range(count).selectExpr(
        "'t' AS topic",
        "timestamp_micros(id + 1) AS event_time",
        """binary('{"at":"1970-01-01T00:00:00Z"}') AS payload""",
        "map('', '') AS attributes",
    )
    row = estimate_publish_lag(
        deliveries_df, "t", Schema.from_ddl("at timestamp"), "at"
    ).first()
    assert [row.p50, row.p90, row.p99] == pytest.approx(
        [0.5 * count, 0.9 * count, 0.99 * count], abs=0.001 * count
    )


def test_sampling_is_uniform_and_deterministic_per_seed(spark):
    backlog_df = _create_backlog_df(
        spark, [(at(weeks=i // 10), str(i % 10)) for i in range(4000)]
    )
    sample = collect_rows(sample_by_week(backlog_df, 3, seed=1))
    assert_same_rows(sample_by_week(backlog_df.repartition(5), 3, seed=1), sample)
    other_sample = collect_rows(sample_by_week(backlog_df, 3, seed=2))
    assert {row["error_id"] for row in other_sample} != {
        row["error_id"] for row in sample
    }
    message_counts = Counter(row["error_message"] for row in sample)
    assert len(message_counts) == 10 and all(
        85 < count < 155 for count in message_counts.values()
    )


def test_clustering_extracts_templates_and_flags_new_ones(spark):
    names = ["alpha", "beta", "gamma", "delta", "omega"]
    baseline_errors = (
        [f"cannot store a value for {name}" for name in names]
        + [f"hook ran {n} ms" for n in range(9)]
        + [None]
    )
    baseline_errors += ["cannot open the file", "cannot find any shard"] * 3
    recent_errors = [f"cannot reach {name} in time" for name in names[:3]]
    clusters_df = cluster_by_template(
        _create_backlog_df(
            spark,
            [(at(), text) for text in baseline_errors]
            + [(at(days=20), text) for text in recent_errors],
        )
    )
    expected = [
        ("", 1, False),
        ("cannot find any shard", 3, False),
        ("cannot open the file", 3, False),
        ("cannot reach <*> in time", 3, True),
        ("cannot store a value for <*>", 5, False),
        ("hook ran <*> ms", 9, False),
    ]
    assert_same_rows(clusters_df.select("template", "failures", "is_new"), expected)


def test_bracket_masking_preserves_surrounding_text(spark):
    errors = ["[ERROR] disk full on node", "[ERROR] permission denied for table"]
    errors += [
        "Insert [batch] failed: quota exceeded",
        "Insert [batch] failed: table not found",
    ]
    errors += ['Row {"a": [1, {"b": "}"}]} was too large']
    expected = [
        error.replace("[ERROR]", "<*>").replace("[batch]", "<*>")
        for error in errors[:-1]
    ]
    clusters_df = cluster_by_template(
        _create_backlog_df(spark, [(at(), error) for error in errors])
    )
    assert_same_rows(
        clusters_df.select("template"),
        [(template,) for template in [*expected, "Row <*> was too large"]],
    )


def test_triage_supports_high_cardinality_labels(spark):
    labelled_df = _create_backlog_df(spark, [(at(), "failed")] * 1200).selectExpr(
        "*", "string(error_id) AS cause"
    )
    assert len(TriageModel.train(labelled_df).causes) == 1200
    assert len(TriageModel.train(labelled_df, max_examples=100).causes) < 150


def test_triage_meets_accuracy_threshold_on_test_split(spark, samples):
    dataset = Dataset(spark, samples / "sf0.01")
    predictions_df = triage_dead_letters(spark, dataset.data_dir).join(
        dataset.read("triage_labels"), "error_id"
    )
    assert accuracy(predictions_df.filter("split = 'test'")) >= 0.75


def test_triage_model_is_independent_of_partitioning(spark, samples):
    dataset = Dataset(spark, samples / "sf0.001")
    labelled_df = dataset.read("error_records").join(
        dataset.read("triage_labels"), "error_id"
    )
    first_df, second_df = (
        TriageModel.train(labelled_df.repartition(num_partitions)).predict(labelled_df)
        for num_partitions in (1, 5)
    )
    assert_same_rows(first_df, collect_rows(second_df))
    assert TriageModel.train(labelled_df.limit(0)) is None


def test_schema_inference_handles_deeply_nested_payloads(spark):
    fields_df = infer_fields(
        messages(spark, [message(1, '{"a":' * 990 + "1" + "}" * 990)])
    )
    assert_same_rows(
        fields_df.groupBy("field_type").count(), [("RECORD", 989), ("INTEGER", 1)]
    )
