import random
from itertools import combinations

import numpy as np
import pytest

from millrace.llm import plans
from millrace.llm.minmax import MinMaxHash
from millrace.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    sort_rows,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = words(lower(text))
    return {
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {""}


def brute_force_near_dedup(rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            if min_label != max_label:
                components = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in components.items()
                }
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def apply_random_edits(text, num_edits, rng):
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def test_near_duplicates_match_brute_force_on_edge_cases(spark):
    base_words = generate_text(1, 44).split()
    other_words = generate_text(2, 45).split()
    long_text = generate_text(3, 200_000)
    at_threshold = [
        " ".join(base_words),
        " ".join(base_words[:34]).upper(),
        "a b c d e f g",
        "a b c d e f g h",
    ]
    below_threshold = [" ".join(other_words), " ".join(other_words[:34])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        "ONE",
        "É",
        "é",
        "la " * 50,
        "la " * 6,
    ]
    rows = list(
        enumerate(
            [
                *texts,
                long_text,
                f"{long_text} and more",
                f"{long_text[:50_000]} {generate_text(4, 9_000)}",
            ],
            -7,
        )
    )
    rows += [rows[4], rows[19]]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_shingles", "component", "node", "kept", "bucket"
    )
    assert collect_sorted_tuples(
        find_near_duplicates(docs_df)
    ) == brute_force_near_dedup(rows)


@pytest.mark.parametrize("block_shingles", [200_000, 1_500])
def test_finds_all_duplicates_in_large_buckets_and_transitive_chains(
    spark, block_shingles
):
    rng = random.Random(0)
    original = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    chain_words = generate_text(3, 400).split()
    texts = [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(300)]
    texts += [
        f"{boilerplate} {generate_text(100 + i, rng.randint(8, 50))}"
        for i in range(150)
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)
    ] + [generate_text(4, 30)] * 300
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        find_near_duplicates(documents(spark, rows), block_shingles=block_shingles)
    ) == brute_force_near_dedup(rows)


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = generate_text(1, 60)
    other_text = generate_text(2, 60)
    rows = [
        (3, text),
        (2, f"{text} end"),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept", "rows")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [rows[1], *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_minmax_hash_estimates_jaccard_similarity_without_bias():
    rng = np.random.default_rng(0)
    hasher = MinMaxHash()
    matches = []
    for _ in range(2000):
        union = rng.integers(1 << 64, size=8, dtype=np.uint64)
        matches.append(hasher.signature(union[:7]) == hasher.signature(union[1:]))
    min_hash_matches, max_hash_matches = np.hsplit(np.array(matches), 2)
    assert [min_hash_matches.mean(), max_hash_matches.mean()] == pytest.approx(
        [0.75, 0.75], abs=0.005
    )
    assert np.mean(matches, axis=1).var() < 0.75 * 0.25 / 240
    assert np.reshape(matches, (-1, 5)).all(axis=1).mean() == pytest.approx(
        0.75**5, abs=0.005
    )


def test_plan_matches_brute_force_on_sample_data(spark, samples):
    expected = brute_force_near_dedup(
        sample_rows(samples, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_tuples(plans.near_duplicates(spark, samples / "sf0.01"))
        == expected
    )
