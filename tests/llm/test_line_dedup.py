import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from millrace.errors import OptionError
from millrace.llm.line_dedup import drop_common_lines, drop_seen_lines
from millrace.llm.line_runs import LineRuns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def key(line):
    return lower(line.strip(" \t\n\x0b\x0c\r"))


def brute_force_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                doc_ids_by_line[key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(doc_ids_by_line[key(line)]) < 3
            or doc_id in (None, max(doc_ids_by_line[key(line)]))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("batches", [1, 5])
def test_drop_common_lines_matches_brute_force_on_edge_cases(spark, batches):
    rng = random.Random(0)
    line_pool = [generate_text(seed, 6) for seed in range(150)] + [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        "",
    ]
    boilerplate = "Subscribe to our made-up newsletter"

    def randomize_formatting(line):
        return rng.choice([line, line.upper(), f" \t{line}\r", f"\u00a0{line}"])

    texts = [
        "\n".join(
            [*map(randomize_formatting, rng.choices(line_pool, k=2)), boilerplate]
        )
        for _ in range(300)
    ]
    long_text = "\n".join(f"line number {i} of a long text" for i in range(20_000))
    rows = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                long_text,
                long_text,
                long_text,
                f"{boilerplate}\n{boilerplate}",
            ],
            start=-50,
        )
    )
    rare_line = generate_text("pair", 8)
    rows += [
        (900, f"{rare_line}\n{rare_line}"),
        (901, rare_line),
        (901, rare_line),
        (None, f"{rare_line}\n{boilerplate}"),
        (0, f"own\n{rare_line}x"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "n_lines", "lines", "line", "dropped", "text_hash"
    )
    deduplicated_df = drop_common_lines(docs_df, batches=batches)
    assert deduplicated_df.columns == [*docs_df.columns, "n_dropped"]
    assert collect_sorted_tuples(deduplicated_df, *RESULT_COLUMNS) == sort_rows(
        brute_force_line_dedup(rows)
    )


def test_drop_common_lines_handles_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).count() == 0


def test_drop_seen_lines_deduplicates_across_batches_and_is_idempotent(spark, tmp_path):
    old_line = generate_text(1, 6)
    new_line = generate_text(2, 6)
    first_batch = [(1, old_line)]
    second_batch = [(5, f"{old_line}\n{new_line}"), (6, f"{new_line}\nshort")]
    expected = [[(1, old_line, 1, 0)], [(5, "", 2, 2), (6, f"{new_line}\nshort", 2, 0)]]
    for batch_id in (0, 1, 1, 0):
        runs = LineRuns(spark, str(tmp_path), buckets=2, fanout=2)
        assert (
            collect_sorted_tuples(
                drop_seen_lines(
                    documents(spark, [first_batch, second_batch][batch_id]),
                    runs,
                    batch_id,
                )
            )
            == expected[batch_id]
        )


def test_full_levels_are_compacted_into_sorted_runs(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), buckets=2, fanout=2)
    run_sizes = []
    for batch_id in range(5):
        rows = [(bytes([255 - i]), batch_id) for i in range(10 * batch_id + 10)]
        assert (
            runs.add(
                batch_id, table(spark, rows, "line_hash binary, doc_id long")
            ).count()
            == 10
        )
        run_sizes.append([len(run) for run in runs.live()])
    assert run_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert collect_sorted_tuples(runs.owners()) == sort_rows(
        (bytes([255 - i]), i // 10) for i in range(50)
    )
    assert len(runs.unused_folders()) == 5
    hashes_per_file = [
        pq.read_table(path)["line_hash"].to_pylist()
        for path in (tmp_path / "run-0-4").glob("*.parquet")
    ]
    assert len(hashes_per_file) == 2
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)


def test_runs_are_sort_merge_joined_without_shuffle(spark, tmp_path, capsys):
    runs = LineRuns(spark, str(tmp_path), buckets=3)
    old_df, new_df = (
        runs.add(batch_id, table(spark, [(b"a", 1)], "line_hash binary, doc_id long"))
        for batch_id in (0, 1)
    )
    new_df.join(old_df.hint("merge"), "line_hash", "left_anti").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_drop_seen_lines_rejects_gap_in_batch_ids(spark, tmp_path):
    with pytest.raises(OptionError):
        drop_seen_lines(documents(spark, []), LineRuns(spark, str(tmp_path)), batch=1)
