import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from millrace.llm import plans
from millrace.llm.quality import fit_prior, evaluate_documents, filter_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    sample_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
    words,
)

INPUT_SCHEMA = "doc_id long, text string, source string"
METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    repeated_phrase = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 19),
        generate_text(2, 20),
        f"{repeated_phrase} {generate_text(3, 42)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(3, 41)} {repeated_phrase}",
        "la " * 8,
        "la " * 9,
        "<a> & b\n \n \n<a> & b\n<a> & b \n#*$%|",
        f"{generate_text(4, 700_000)}\n{generate_text(4, 1_000)}",
    ]
    rows = [
        (doc_id, text, None if doc_id % 2 else "site")
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[10], (None, generate_text(5, 30), "site")]
    docs_df = with_conflicting_columns(
        table(spark, rows, INPUT_SCHEMA), "n_words", "kept", "host", "domain", "lines"
    )
    assert collect_sorted_tuples(
        evaluate_documents(docs_df, col("source")), *METRIC_COLUMNS
    ) == sort_rows(compute_expected_metrics(*row[:2]) for row in rows)


def test_blocks_low_quality_host_only_with_sufficient_sample_size(spark):
    host_stats = {f"good{i}": (40, 2 + i % 3) for i in range(12)}
    host_stats |= {"large": (600, 20), "spam": (60, 57), "rare": (3, 2), None: (40, 39)}
    pages = [
        (host, i < n_failures)
        for host, (n_pages, n_failures) in host_stats.items()
        for i in range(n_pages)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 5 if fails else 30), host)
        for doc_id, (host, fails) in enumerate(pages)
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, INPUT_SCHEMA), "kept", "row_key"
    )
    filtered_df = filter_documents(docs_df, col("source"))
    assert filtered_df.columns == docs_df.columns
    expected = [
        row
        for row, (host, fails) in zip(rows, pages, strict=True)
        if not fails and host != "spam"
    ]
    assert collect_sorted_tuples(filtered_df, "doc_id", "text", "source") == sort_rows(
        expected
    )


def test_hosts_with_identical_failure_rates_are_not_blocked(spark):
    rows = [
        (None, generate_text(i, 30 if i < 4 else 2), f"host{i % 2}") for i in range(100)
    ]
    assert (
        filter_documents(table(spark, rows, INPUT_SCHEMA), col("source")).count() == 4
    )


def test_fit_prior_recovers_beta_binomial_parameters(spark):
    rng = random.Random(0)
    host_sizes = [rng.randint(5, 200) for _ in range(4000)]
    host_stats = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in host_sizes
    ]
    prior = fit_prior(table(spark, host_stats, "documents long, failures long"))
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.strength == pytest.approx(20, rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_documents(table(spark, [], INPUT_SCHEMA), col("source")).count() == 0
    )


def test_plan_keeps_all_documents_passing_base_rules(spark, samples):
    expected = [
        compute_expected_metrics(*row)
        for row in sample_rows(samples, "documents", "doc_id", "text")
    ]
    result_df = plans.quality_verdicts(spark, samples / "sf0.01")
    assert collect_sorted_tuples(result_df, *METRIC_COLUMNS, "kept") == sort_rows(
        (*row, not row[-1]) for row in expected
    )
