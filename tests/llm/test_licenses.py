import random
import re
from itertools import pairwise

import pytest

from millrace.errors import OptionError
from millrace.llm import licenses, plans
from millrace.llm.license_notices import PHRASES, TEMPLATES
from millrace.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    sort_rows,
    generate_text,
    sample_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.frames import get_physical_plan


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def find_matching_blocks(text, templates, threshold_percent):
    tokens = words(text)
    stride = max(len(words(template)) for _, template in templates)
    template_bigram_sets = [set(pairwise(words(template))) for _, template in templates]
    for start in range(0, len(tokens), stride):
        block_bigrams = set(pairwise(tokens[start : start + 2 * stride + 1]))
        for template_index, template_bigrams in enumerate(template_bigram_sets):
            if 100 * len(template_bigrams & block_bigrams) >= threshold_percent * len(
                template_bigrams
            ):
                yield start, template_index, len(
                    template_bigrams & block_bigrams
                ) / len(template_bigrams)


def summary(doc_id, text):
    tokens = words(text)
    phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    phrase_matches = [
        (start, label)
        for start in range(len(tokens))
        for label, phrase in phrases
        if tokens[start : start + len(phrase)] == phrase
    ]
    template_matches = list(find_matching_blocks(text, TEMPLATES, 80))
    starts = [start for start, _ in phrase_matches]
    phrase_labels = {label for _, label in phrase_matches}
    labels = phrase_labels | {
        TEMPLATES[template_index][0] for _, template_index, _ in template_matches
    }
    score = max(
        [
            float(bool(phrase_matches)),
            *(containment for _, _, containment in template_matches),
        ]
    )
    span = min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(tokens),
        len(phrase_matches),
        *span,
        sorted(phrase_labels),
        sorted(labels),
        score,
    )


def test_phrase_and_notice_detection_matches_brute_force_on_edge_cases(spark):
    wrapped_notice = "# Redistribution and use in source\n# and binary forms, with or without\n# change, are permitted"
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY cc_by cc cc by\nby",
        "cc\u00a0by ccby cc byé général public license",
        "all rights",
        f"{generate_text(1, 50)} ALL\nRIGHTS...reserved",
        f"{generate_text(2, 23)}\n{wrapped_notice}\n# provided that the following conditions are met:",
        "Released under the GPL License, says MIT. The General Public; License.",
        f"{generate_text(3, 100_000)} Licensed under CC BY-NC 4.0.",
    ]
    rows = [*enumerate(texts), (None, "under the MIT license")]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[9]]), "words", "token", "label", "place", "score"
    )
    actual = collect_sorted_tuples(scan_licenses(docs_df).documents)
    assert actual == sort_rows(summary(*row) for row in rows)
    labels = {row[0]: row[-2] for row in actual}
    assert (labels[13], labels[14], labels[15]) == (
        ["bsd"],
        ["gpl"],
        ["cc-by", "cc-by-nc"],
    )


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)

    def generate_skewed_text(num_words):
        return " ".join(
            rng.choices("abcdefg", weights=[9, 6, 4, 3, 2, 1, 1], k=num_words)
        )

    templates = [
        (f"label{i}", generate_skewed_text(rng.randint(2, 14))) for i in range(25)
    ]
    rows = [(doc_id, generate_skewed_text(rng.randint(0, 90))) for doc_id in range(120)]
    matches_df = scan_licenses(documents(spark, rows), templates, (), percent).matches
    expected = [
        (doc_id, *match)
        for doc_id, text in rows
        for match in find_matching_blocks(text, templates, percent)
    ]
    assert len(expected) > 100
    assert collect_sorted_tuples(
        matches_df, "doc_id", "block_start", "template", "containment"
    ) == sort_rows(expected)


def test_word_delimiters_and_lowercasing_are_ascii_only(spark):
    texts = [
        f"{char}All{char}rights{char}{char}RESERVED{char}"
        for char in map(chr, [*range(258), 0x2028, 0x1F600])
    ]
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, rows)).documents
    ) == sort_rows(summary(*row) for row in rows)
    texts = [
        "é KEEP Édition",
        "\N{KELVIN SIGN}eep Édition",
        "keep édition",
        "so Keep ÉDITION",
        "keep ÉDİTİON",
    ]
    custom_notices = [("own", "Keep Édition")]
    result = scan_licenses(
        documents(spark, list(enumerate(texts))), custom_notices, custom_notices
    )
    assert collect_sorted_tuples(result.matches, "doc_id") == sort_rows([(0,), (3,)])
    assert collect_sorted_tuples(result.documents, "doc_id", "n_base") == sort_rows(
        enumerate([1, 0, 0, 1, 0])
    )


def test_scan_groups_rows_by_doc_id_including_null(spark):
    rows = [
        (1, "x CC BY"),
        (1, "x CC BY"),
        (1, "x y z cc by"),
        (None, None),
        (None, "cc by"),
        (2, None),
        (3, " - "),
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, rows)).documents,
        "doc_id",
        "n_words",
        "n_base",
        "last_word",
    )
    assert actual == sort_rows(
        [(1, 5, 2, 3), (None, 2, 1, 0), (2, 0, 0, None), (3, 0, 0, None)]
    )


def test_scan_reads_input_once_and_tokenizes_without_regex_ranges(
    spark, tmp_path, monkeypatch
):
    captured_plans = []
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: captured_plans.append(get_physical_plan(df)) or df,
    )
    documents(spark, [(1, "cc by")]).write.parquet(f"{tmp_path}/docs")
    scan_licenses(spark.read.parquet(f"{tmp_path}/docs"))
    (plan,) = captured_plans
    assert plan.count("FileScan") == 1
    assert not re.search(r"\\x\w\w-\\x", plan)


def test_scan_handles_empty_input(spark):
    assert scan_licenses(documents(spark, [])).documents.count() == 0


def test_scan_rejects_single_word_template(spark):
    with pytest.raises(OptionError):
        scan_licenses(documents(spark, []), [("mit", "MIT")])


def test_license_labels_match_brute_force_on_sample_data(spark, samples):
    expected = [
        summary(*row) for row in sample_rows(samples, "documents", "doc_id", "text")
    ]
    expected_formatted = (
        (*row[:5], ",".join(row[5]), ",".join(row[6]), row[7]) for row in expected
    )
    assert collect_sorted_tuples(
        plans.license_labels(spark, samples / "sf0.01")
    ) == sort_rows(expected_formatted)
    assert {"mit", "apache-2.0", "cc-by-nc"} <= {
        label for row in expected for label in row[6]
    }
