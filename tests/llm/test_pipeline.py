from collections import Counter
from hashlib import sha256

import corpus_pipeline
from millrace.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

INPUT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COOKIE_BANNER = "Accept the cookies of this made-up site"


def test_each_stage_produces_expected_output_on_edge_cases(spark):
    clean_texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(40)} | {
        40: generate_text(40, 30_000)
    }
    texts = clean_texts | {
        doc_id: f"{COOKIE_BANNER}\n{clean_texts[doc_id]}" for doc_id in (1, 2, 3)
    }
    texts |= {
        50: clean_texts[10],
        51: f"{clean_texts[11]} changed",
        52: "again and " * 40,
    } | dict(enumerate(EDGE_CASE_TEXTS, 60))
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        table(spark, [*rows, rows[5]], INPUT_SCHEMA),
        "n_lines",
        "n_dropped",
        "kept",
        "copies",
        "size",
    )
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    _, filtered_df, line_dedup_df, near_dedup_df, mixed_df, encoded_df = results

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert set(collect_sorted_tuples(mixed_df, *docs_df.columns[5:])) == {
        ("extra",) * 9
    }
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        [*clean_texts, 5, 50, 51]
    )
    expected_texts = clean_texts | {3: texts[3]}
    assert all(row.n_chars == len(row.text) for row in line_dedup_df.collect())
    assert collect_sorted_tuples(near_dedup_df, "doc_id", "text") == sort_rows(
        expected_texts.items()
    )
    copies = Counter(row.doc_id for row in mixed_df.collect())
    assert set(copies.values()) == {1, 2}
    expected_hashes = (
        (doc_id, sha256(expected_texts[doc_id].encode()).hexdigest())
        for doc_id in copies.elements()
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "decoded_sha256") == sort_rows(
        expected_hashes
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], INPUT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
