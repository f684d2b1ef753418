import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from millrace.llm import plans
from millrace.llm.mixing import cyclic_weights, apply_mix_plan, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    sample_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)

INPUT_SCHEMA = "doc_id long, text string, source string"


def compute_source_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, remaining_budget = {}, Fraction(3, 2) * sizes.total()
    while weights:
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return sizes, targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return sizes, targets


def assert_meets_targets(plan_rows, rows):
    sizes, targets = compute_source_targets(rows)
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    assert sort_rows(row.doc_id for row in plan_rows) == sort_rows(source_by_doc_id)
    for source, target in targets.items():
        source_rows = [
            row for row in plan_rows if source_by_doc_id[row.doc_id] == source
        ]
        assert (
            {row.source_size for row in source_rows}
            == {sizes[source]}
            == {sum(row.size for row in source_rows)}
        )
        assert all(row.target == pytest.approx(float(target)) for row in source_rows)
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        sampling_rate = target / sizes[source] if sizes[source] else 0
        assert all(abs(row.copies - sampling_rate) < 1 for row in source_rows)
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "\uffff", "😀", "", None]
    base_rows = [
        (doc_id, "w " * rng.choice([3, 3, 10, 40, 90]), rng.choice(sources))
        for doc_id in range(1500)
    ]
    base_rows += [(2000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *base_rows,
        base_rows[0],
        (None, "no id", "a"),
        (3000, None, "silent"),
        (3001, "w " * 20_000, "long"),
    ]


def test_mix_meets_source_targets_on_edge_cases(spark, rows):
    docs_df = with_conflicting_columns(
        table(spark, rows, INPUT_SCHEMA),
        "size",
        "copies",
        "weight",
        "target",
        "document",
        "col",
    )
    plan_df = plans.plan_weighted_mix(docs_df)
    plan_rows = plan_df.collect()
    assert_meets_targets(plan_rows, rows)
    copies = {row.doc_id: row.copies for row in plan_rows}
    mixed_df = apply_mix_plan(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert collect_sorted_tuples(mixed_df, "doc_id", "text", "source") == sort_rows(
        row for row in rows for _ in range(copies[row[0]])
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    docs_df = table(spark, rows, INPUT_SCHEMA)
    weights_df = table(spark, [("hot", 1.0)], "source string, weight double")
    baseline = collect_sorted_tuples(plan_mix(docs_df, weights_df, 0.1))
    assert baseline == collect_sorted_tuples(
        plan_mix(docs_df.repartition(7), weights_df, 0.1)
    )
    assert baseline != collect_sorted_tuples(plan_mix(docs_df, weights_df, 0.1, seed=1))
    assert {row[1] for row in baseline if row[-1]} == {"hot"}


def test_oversized_budget_is_capped_by_max_copies(spark):
    docs_df = table(spark, [(1, "a b", "x"), (2, "c", "y")], INPUT_SCHEMA)
    weights_df = table(spark, [("x", 1.0), ("y", 9.0)], "source string, weight double")
    assert collect_sorted_tuples(
        plan_mix(docs_df, weights_df, budget=10, max_copies=3), "target", "copies"
    ) == [(3.0, 3), (6.0, 3)]


def test_assigns_cyclic_weights_without_single_partition_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    weights_df = cyclic_weights(
        session.range(2000).selectExpr("string(nullif(id % 1000, 0)) AS source"),
        (5, 2, 1),
    )
    assert collect_sorted_tuples(weights_df) == sort_rows(
        zip([*sorted(map(str, range(1, 1000))), None], cycle((5.0, 2.0, 1.0)))
    )
    weights_df.explain()
    assert "SinglePartition" not in capsys.readouterr().out


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, [], INPUT_SCHEMA)
    assert apply_mix_plan(docs_df, plans.plan_weighted_mix(docs_df)).count() == 0


def test_plan_meets_source_targets_on_sample_data(spark, samples):
    plan_rows = plans.source_mix(spark, samples / "sf0.01").collect()
    assert_meets_targets(
        plan_rows, sample_rows(samples, "documents", "doc_id", "text", "source")
    )
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in plan_rows)
