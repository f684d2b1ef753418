"""Tests for batch loads, exports and recovery, including side outputs and reruns. All records are synthetic."""

import json

import pytest

from millrace.batch.correction import correct_table
from millrace.batch.erasure import erase_mentions, erase_rows
from millrace.batch.exporting import IncrementalExport, export_documents
from millrace.batch.loading import SCHEMALESS_SCHEMA, load_files_strictly
from millrace.batch.recovery import (
    BACKLOG_SCHEMA,
    ERROR_ID,
    apply_retention,
    repair,
    replay,
    replay_dead_letters,
    replay_log,
    move_to_backlog,
)
from millrace.batch.refusals import route_failed_inserts
from millrace.errors import IdConflictError, MalformedInputError, OptionError
from millrace.operators.typed_rows import convert_typed_envelopes
from millrace.plans.workspace import INPUT_COLUMNS
from millrace.schema import Field, Schema
from millrace.session import create_literal_df
from millrace.sources.queries import ReadOptions
from millrace.sources.text_files import read_lines
from millrace.tables.compaction import compact
from millrace.tables.dispositions import open_dead_letters
from millrace.tables.foreign import ForeignTable
from millrace.tables.layout import ByDay
from tests.support.crashes import SWAP_STATEMENT_COUNT, crash_at_statement
from tests.support.frames import assert_same_rows, at

SCHEMA = Schema.of(Field("n", "INTEGER", "REQUIRED"))
DEAD_LETTER_TABLE = "p:d.dead"


def _read_output_lines(folder):
    return sorted(
        line
        for part in folder.rglob("part-*")
        for line in part.read_text().splitlines()
    )


@pytest.fixture
def backlog(spark, warehouse):
    def create_backlog(*records):
        rows = [
            (error_id, topic, error_time, text, None, [], "old", "old")
            for error_id, (topic, error_time, text) in enumerate(records)
        ]
        table = warehouse.create("p:d.backlog", BACKLOG_SCHEMA)
        table.append(create_literal_df(spark, rows, BACKLOG_SCHEMA.ddl))
        return table

    return create_backlog


def _interrupt_before_replace(table, job):
    """Run a job and simulate a crash just before it replaces the table's rows."""

    def crash(*_):
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(table, "replace", crash)
        job()


def test_strict_load_skips_malformed_files_or_aborts(spark, warehouse, tmp_path):
    (tmp_path / "good.json").write_text('{"a": 1}\n{"a": 1}\n')
    (tmp_path / "bad.json").write_text('{"b":1}\n{"b":2}\n\n{\n')
    lines_df = read_lines(spark, str(tmp_path))
    table = warehouse.create("p:d.t", SCHEMALESS_SCHEMA)
    with pytest.raises(MalformedInputError, match="bad.json, line 3"):
        load_files_strictly(lines_df, table, abort_on_error=True)
    assert table.read().isEmpty()
    assert_same_rows(
        load_files_strictly(lines_df, table).select(
            "line_count", "loaded_rows", "bad_line"
        ),
        [(2, 2, None), (4, 0, 3)],
    )
    assert_same_rows(table.read().select("row_json"), [('{"a":1}',)] * 2)


@pytest.mark.parametrize("keep_errors", [False, True])
def test_export_routes_failed_rows_to_dead_letter_table(
    warehouse, tmp_path, keep_errors
):
    query = "SELECT id, array(map('x', if(id = 0, double('nan'), 1D))) AS deep FROM range(3)"

    def transform_document(document):
        return json.dumps({"inverse": 1 / (json.loads(document)["id"] - 1)}, indent=1)

    counters = export_documents(
        warehouse,
        ReadOptions(query=query),
        f"{tmp_path}/out",
        DEAD_LETTER_TABLE,
        transform_document,
        keep_errors,
    )
    assert counters == {"SuccessProcessCounter": 1, "FailedProcessCounter": 2}
    assert [json.loads(line) for line in _read_output_lines(tmp_path)] == [
        {"inverse": 1}
    ]
    dead_letter_df = warehouse.read(DEAD_LETTER_TABLE).selectExpr(
        "payloadString", "isnotnull(errorMessage)", "isnotnull(stacktrace)"
    )
    rows = ('{"id":0,"deep":[{"x":"NaN"}]}', '{"id":1,"deep":[{"x":1.0}]}')
    assert_same_rows(dead_letter_df, [(row, keep_errors, keep_errors) for row in rows])


def test_interrupted_export_resumes_with_original_bounds(spark, warehouse, tmp_path):
    def create_source_df(*extra_rows):
        rows = [
            (0, None, 1.0),
            (1, at(days=1), 1.0),
            (2, at(days=2), 1.0),
            (3, at(days=2), float("inf")),
            *extra_rows,
        ]
        return create_literal_df(spark, rows, "id int, seen timestamp, score double")

    def create_export():
        return IncrementalExport(
            spark,
            str(tmp_path),
            "seen",
            open_dead_letters(warehouse, DEAD_LETTER_TABLE),
        )

    create_export().run(create_source_df(), at(days=2))
    create_export().write(create_source_df(), at(days=3))
    updated_df = create_source_df((4, at(days=4), 1.0))
    create_export().run(updated_df, at(days=9))
    create_export().run(updated_df)
    create_export().run(updated_df)
    with pytest.raises(OptionError):
        create_export().run(updated_df, at(days=1))
    documents_df = spark.read.json(create_export().documents_folder).select(
        "id", "run_number"
    )
    assert_same_rows(documents_df, [(0, 1), (1, 1), (2, 2), (4, 3)])
    assert warehouse.read(DEAD_LETTER_TABLE).count() == 1


def test_validates_nested_required_fields_in_typed_records(spark):
    schema = Schema.of(Field("parts", "RECORD", "REPEATED", SCHEMA))
    payloads = [(None,), ({"parts": None},), ({"parts": [{"n": 1}, {"n": None}]},)]
    converted_df = convert_typed_envelopes(
        create_literal_df(
            spark, payloads, "payload struct<parts: array<struct<n: int>>>"
        ),
        schema,
    )
    expected = [("there is no row", None), (None, "{}"), ("no value for parts.n", None)]
    assert_same_rows(converted_df.selectExpr("error_message", "to_json(row)"), expected)


def test_replay_is_idempotent_after_crash(warehouse, backlog):
    backlog_table = backlog(
        ("t", at(), '{"n":1}'),
        ("t", at(), '{"error_id":1,"n":1}'),
        ("other", at(), '{"n":1}'),
    )
    target = warehouse.create("p:d.t", Schema.of(ERROR_ID, *SCHEMA))
    _interrupt_before_replace(backlog_table, lambda: replay(backlog_table, "t", target))
    assert [replay(backlog_table, "t", target) for _ in range(2)] == [(0, 2), (0, 2)]
    assert_same_rows(target.read(), [(0, 1)])
    remaining_df = backlog_table.read().selectExpr(
        "error_id",
        "error_time",
        "payload_string",
        "contains(error_message, 'unknown_field')",
    )
    assert_same_rows(
        remaining_df,
        [(1, at(), '{"error_id":1,"n":1}', True), (2, at(), '{"n":1}', False)],
    )


def test_repair_removes_only_repaired_rows_from_backlog(warehouse, backlog):
    payloads = ['{"n":1,}', '{"n":"2"', '{"n":3', '{"n":"x"', '{"n":4}']
    backlog_table = backlog(*(("t", at(), text) for text in payloads))
    target = warehouse.create("p:d.t", Schema.of(ERROR_ID, *SCHEMA))
    repair(backlog_table, {"t": target})
    assert_same_rows(target.read(), [(0, 1), (1, 2)])
    assert_same_rows(
        backlog_table.read().select("payload_string"),
        [(text,) for text in payloads[2:]],
    )


def test_retention_archives_before_deleting_and_is_idempotent(warehouse, backlog):
    backlog_table = backlog(
        *[("t", at(microseconds=-1000), None), ("t", at(), None)] * 2
    )
    archive = warehouse.create("p:d.archive", BACKLOG_SCHEMA)
    _interrupt_before_replace(
        backlog_table, lambda: apply_retention(backlog_table, archive, at())
    )
    assert (backlog_table.read().count(), archive.read().count()) == (4, 1)
    for _ in range(2):
        assert apply_retention(backlog_table, archive, at()) == (0, 1)
        assert_same_rows(
            archive.read().union(backlog_table.read()).select("error_id", "copies"),
            [(0, 2), (1, 2)],
        )


def _create_dead_letter_df(spark, *payloads):
    return create_literal_df(
        spark,
        [(at(), text) for text in payloads],
        "timestamp timestamp, payloadString string",
    )


def test_replays_successive_dead_letter_batches_from_backlog(spark, warehouse, backlog):
    dead_letters = open_dead_letters(warehouse, DEAD_LETTER_TABLE)
    backlog_table = backlog()
    target = warehouse.create("p:d.t", Schema.of(ERROR_ID, *SCHEMA))
    for numbers in ([1, 2, 2], [2, 5, 6], []):
        dead_letters.append(
            _create_dead_letter_df(spark, *(f'{{"n":{n}}}' for n in numbers))
        )
        assert move_to_backlog(dead_letters, "t", backlog_table) == len(numbers)
        assert replay(backlog_table, "t", target) == (len(numbers), 0)
    assert_same_rows(target.read().select("n"), [(1,), (2,), (2,), (2,), (5,), (6,)])


def test_replay_raises_on_id_conflict(warehouse, backlog):
    target = warehouse.create("p:d.t", Schema.of(ERROR_ID, *SCHEMA))
    replay(backlog(("t", at(), '{"n":1}')), "t", target)
    backlog_table = backlog(("t", at(), '{"n":2}'))
    pytest.raises(IdConflictError, replay, backlog_table, "t", target)
    assert backlog_table.read().count() == 1


@pytest.mark.parametrize("statement", [1, 2, 3, SWAP_STATEMENT_COUNT])
def test_interrupted_replay_loads_exactly_once_across_compactions(
    spark, warehouse, statement
):
    dead_letters = open_dead_letters(warehouse, DEAD_LETTER_TABLE)
    target = warehouse.create("p:d.t", SCHEMA)
    target.append(spark.range(1).toDF("n"))
    for _ in range(2):
        dead_letters.append(_create_dead_letter_df(spark, '{"n":1}', "{"))
    with crash_at_statement(statement):
        replay_dead_letters(dead_letters, target)
    compact(target)
    compact(dead_letters)
    replay_dead_letters(dead_letters, target)
    assert replay_dead_letters(dead_letters, target) == 0
    assert_same_rows(target.read(), [(0,), (1,), (1,)])
    assert_same_rows(
        dead_letters.read().select("timestamp", "payloadString"), [(at(), "{")] * 2
    )


def test_correction_is_idempotent_after_query_failure_and_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    create_literal_df(spark, [(-1,), (None,), (None,)], "n int").write.parquet(
        f"{tmp_path}/plain"
    )
    warehouse.register("p:d.t", f"{tmp_path}/plain")

    def run_correction(expression="abs(n)"):
        return correct_table(
            warehouse,
            "p:d.t",
            f"SELECT {expression} AS n FROM `p:d.t`",
            SCHEMA,
            "p:d.held",
        )

    with pytest.raises(Exception, match="stop"):
        run_correction("int(raise_error('stop'))")
    with monkeypatch.context() as patched, pytest.raises(AttributeError):
        patched.delattr(ForeignTable, "_point_to")
        run_correction()
    assert_same_rows(warehouse.read("p:d.t"), [(-1,), (None,), (None,)])
    assert [run_correction(), run_correction()] == [(1, 0), (1, 0)]
    assert_same_rows(warehouse.read("p:d.t"), [(1,)])
    assert_same_rows(warehouse.read("p:d.held"), [(["missing_required:n"], None)] * 2)
    warehouse.sink("p:d.t").append(
        create_literal_df(spark, [(None,), (None,)], "n int")
    )
    assert run_correction() == (1, 2)


def test_erasure_deletes_own_files_and_reports_foreign_folders(spark, warehouse):
    ddl = "account bigint, seen timestamp"
    table = warehouse.create("p:d.t", Schema.from_ddl(ddl), ByDay("seen"))
    retained_rows = [(2, at()), (2, at()), (None, at()), (3, at(days=1))]
    table.append(create_literal_df(spark, [(1, at()), *retained_rows], ddl))
    warehouse.table("p:d.t").append(create_literal_df(spark, [(4, None)], ddl))
    accounts_df = create_literal_df(spark, [(1,), (4,), (4,), (None,)], "id bigint")
    unaffected_partitions = table.partitions(["2025-03-02"])
    with crash_at_statement(1):
        erase_rows(table, "account", accounts_df)
    erased_count, (foreign_folder,) = erase_rows(table, "account", accounts_df)
    assert (erased_count, erase_rows(table, "account", accounts_df).rows) == (2, 0)
    assert_same_rows(table.read(), retained_rows)
    assert table.partitions(["2025-03-02"]) == unaffected_partitions
    assert_same_rows(
        spark.read.parquet(table.folder, recursiveFileLookup=True),
        [*retained_rows, (4, None)],
    )
    assert_same_rows(
        spark.read.parquet(foreign_folder, recursiveFileLookup=True), [(4, None)]
    )


def test_erase_mentions_ignores_partial_account_id_matches(spark, warehouse):
    matching = [
        '{"account_id":12',
        '"{\\"account_id\\": \\"12\\"}"',
        "account_id 7 account_id:'-3'",
        "account_id 12.5",
    ]
    non_matching = [
        None,
        '{"account_id":123}',
        '{"account_id":012}',
        "account_id12",
        "Account_id:12",
        "account_id:-12",
    ]
    dead_letters = open_dead_letters(warehouse, DEAD_LETTER_TABLE)
    dead_letters.append(_create_dead_letter_df(spark, *matching, *non_matching))
    accounts_df = create_literal_df(spark, [(12,), (-3,)], "id bigint")
    assert erase_mentions(
        dead_letters, "account_id", ["payloadString", "payloadBytes"], accounts_df
    ) == (4, [])
    assert_same_rows(
        dead_letters.read().select("payloadString"), [(text,) for text in non_matching]
    )


def test_replay_log_copies_failed_lines_to_new_log(spark, warehouse, tmp_path):
    invalid_lines = ["plain text", '{"message":"m","data":{"n":"x"}}']
    (tmp_path / "old").write_text(
        "\n".join(['{"message":"m","data":"{\\"n\\":1}"}', *invalid_lines])
    )
    target = warehouse.create("p:d.t", SCHEMA)
    replay_log(read_lines(spark, f"{tmp_path}/old"), target, f"{tmp_path}/new")
    assert_same_rows(target.read(), [(1,)])
    assert _read_output_lines(tmp_path / "new") == invalid_lines


def test_routes_failed_inserts_to_retry_queue_or_dead_letter_table(
    spark, warehouse, tmp_path
):
    attempts = [(1, "invalid", 0), (1, "timeout", 1), (2, "timeout", 0), (2, None, 1)]
    rows = [
        (insert_id, "p:d.t", f"row {day}", at(days=day), [{"reason": reason}])
        for insert_id, reason, day in attempts
    ]
    dead_letters = open_dead_letters(warehouse, DEAD_LETTER_TABLE)
    route_failed_inserts(
        create_literal_df(spark, rows, INPUT_COLUMNS["insert_errors"]),
        f"{tmp_path}/retry",
        dead_letters,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/retry"), [(2, "row 1", "p:d.t")])
    assert_same_rows(
        dead_letters.read().select("payloadString", "errorMessage"),
        [("row 1", '{"errors":[{"reason":"invalid"}]}')],
    )
