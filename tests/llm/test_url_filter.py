import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from millrace.llm import plans
from millrace.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from millrace.llm.url_model import ModelSettings, score_urls
from tests.llm.corpus import (
    lower,
    sort_rows,
    sample_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

INPUT_SCHEMA = "page_id long, url string"
# Synthetic test cases: (url, host, path, longest matching rule).
CASES = [
    (None, "", "", None),
    ("", "", "", None),
    ("example.com/en/", "", "", None),
    ("://", "", "", None),
    ("https://example.com", "example.com", "", None),
    ("https://example.com?next=/en/", "example.com", "", None),
    ("https://com/", "com", "/", "com/"),
    ("https://telecom/", "telecom", "/", None),
    (
        "HTTP://Blog.EXAMPLE.com/en/A?x#y",
        "blog.example.com",
        "/en/A",
        "example.com/en/",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/"),
    (
        "http://a.www.example.com/en/#/x",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("a/b?c://É😀.net/fr/\n://d", "É😀.net", "/fr/\n://d", "net/fr/"),
    ("http://x.net/es/" + "é" * 200_000, "x.net", "/es/" + "é" * 200_000, "net/es/"),
]


def test_applies_longest_matching_rule_on_edge_cases(spark):
    cases = [*enumerate(CASES), (8, CASES[8]), (None, CASES[6])]
    pages_df = with_conflicting_columns(
        table(spark, [(page_id, case[0]) for page_id, case in cases], INPUT_SCHEMA),
        "host",
        "rule",
        "gram",
    )
    classified_rows = classify_urls(pages_df, plans.URL_RULES).collect()
    actual = (
        (row.page_id, (row.url, row.host, row.path, row.rule))
        for row in classified_rows
    )
    assert sort_rows(actual) == sort_rows(cases)
    verdict_by_rule = {rule.name: rule.verdict for rule in plans.URL_RULES}
    assert all(
        (
            row.verdict == verdict_by_rule[row.rule]
            if row.rule
            else row.verdict in (ALLOW, BLOCK)
        )
        for row in classified_rows
    )


@pytest.mark.parametrize("broadcast_grams", [100_000, 20])
def test_scores_match_brute_force_markov_model(spark, broadcast_grams):
    rng = random.Random(0)
    urls = sorted(
        {"".join(rng.choices("abC/.é😀\n", k=rng.randint(0, 14))) for _ in range(200)}
    )
    rows = [(key, url, rng.choice([True, False, None])) for key, url in enumerate(urls)]
    urls_df = table(spark, rows, "url_key long, url string, rejected boolean")
    training_rows = urls_df.filter("pmod(xxhash64(url_key), 5) != 0").collect()

    def extract_ngrams(url):
        padded = f"\x02\x02\x02{lower(url)}\x03"
        return [
            (padded[start : start + 3], padded[start + 3])
            for start in range(len(url) + 1)
        ]

    transition_counts = defaultdict(Counter)
    for row in training_rows:
        for context, symbol in extract_ngrams(row.url):
            for start in range(4):
                transition_counts[row.rejected, context[start:]][symbol] += 1
    vocab_size = len({symbol for url in urls for _, symbol in extract_ngrams(url)})

    def estimate_prob(rejected, context, symbol):
        backoff_prob = (
            estimate_prob(rejected, context[1:], symbol) if context else 1 / vocab_size
        )
        counts = transition_counts[rejected, context]
        return (
            (counts[symbol] + len(counts) * backoff_prob)
            / (counts.total() + len(counts))
            if counts.total() >= 2
            else backoff_prob
        )

    def score_url(url):
        return sum(
            math.log(estimate_prob(True, *ngram) / estimate_prob(False, *ngram))
            for ngram in extract_ngrams(url)
        ) / (len(url) + 1)

    scored_df = score_urls(
        urls_df, ModelSettings(order=3, broadcast_grams=broadcast_grams)
    )
    assert dict(collect_sorted_tuples(scored_df, "url", "score")) == pytest.approx(
        {url: score_url(url) for url in urls}, abs=1e-8
    )


def test_models_generalize_to_unlisted_hosts(spark):
    # Synthetic sites whose paths mostly use words from their own class's vocabulary.
    rng = random.Random(1)
    vocabularies = {
        ALLOW: ["history", "science", "library", "manual"],
        BLOCK: ["casino", "jackpot", "xxx777", "pillz"],
    }

    def generate_url(host, label):
        return f"https://{host}/" + "-".join(
            rng.choices(
                vocabularies[label] * 6 + vocabularies[ALLOW] + vocabularies[BLOCK], k=6
            )
        )

    labels = [ALLOW, BLOCK] * 200
    rows = [
        (i, generate_url(f"site{i}.example", label)) for i, label in enumerate(labels)
    ]
    rows += [
        (-1, generate_url(f"s{i}.{label}.test", label))
        for i, label in enumerate(labels * 2)
    ] + [rows[0]] * 600
    rules = [UrlRule(label, f"{label}.test", "/") for label in vocabularies]
    unmatched_rows = (
        classify_urls(table(spark, rows, INPUT_SCHEMA), rules)
        .filter(col("rule").isNull())
        .collect()
    )
    assert len(unmatched_rows) == 1000
    assert (
        sum(row.verdict == labels[row.page_id] for row in set(unmatched_rows))
        >= 0.93 * 400
    )
    assert (
        sum(
            (row.block_probability - (labels[row.page_id] == BLOCK)) ** 2
            for row in set(unmatched_rows)
        )
        < 0.06 * 400
    )


def test_single_class_training_allows_unmatched_urls_and_block_rule_wins_ties(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "a.test", "/")]
    rows = [(i, f"http://{'ab'[i % 2]}.test/{i}") for i in range(20)]
    classified_df = classify_urls(table(spark, rows, INPUT_SCHEMA), rules)
    assert set(collect_sorted_tuples(classified_df, "host", "verdict")) == {
        ("a.test", BLOCK),
        ("b.test", ALLOW),
    }


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(table(spark, [], INPUT_SCHEMA), []).collect() == []


def test_models_agree_with_rules_on_sample_data(spark, samples):
    classified_rows = plans.url_verdicts(spark, samples / "sf0.1").collect()
    assert sort_rows(row[:1] for row in classified_rows) == sort_rows(
        sample_rows(samples, "pages", "page_id", scale="sf0.1")
    )
    matched_rows = [row for row in classified_rows if row.rule]
    assert sum(
        (row.block_probability > 0.5) == (row.verdict == BLOCK) for row in matched_rows
    ) >= 0.85 * len(matched_rows)
