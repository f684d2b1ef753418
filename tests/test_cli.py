"""Tests for the command-line interface. All records are synthetic."""

import json

import pytest

from millrace.cli import main
from millrace.tables.dispositions import write_rows
from tests.support.frames import message, messages

FIELDS = [
    {"name": "id", "type": "STRING", "mode": "REQUIRED"},
    {"name": "name", "type": "STRING"},
]


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(command):
        table_args = f"--warehouse {warehouse.root} --namespace {warehouse.namespace} --table p:d.t"
        exit_code = main(f"{command} {table_args}".split(), spark)
        captured = capsys.readouterr()
        return json.loads(captured.out) if exit_code == 0 else captured.err

    return run_command


def test_creates_loads_compacts_and_exports_table(spark, run, topic, tmp_path):
    (tmp_path / "narrow.json").write_text(json.dumps(FIELDS))
    (tmp_path / "wide.json").write_text(
        json.dumps([*FIELDS, {"name": "description", "type": "STRING"}])
    )
    (tmp_path / "lines.json").write_text('{"id":"c"}\nnot json\n')
    topic.publish(messages(spark, [message(1, "a|b|c"), message(2, "a|b")]))
    ingest_command = f"ingest --folder {topic.path} --use-subscription --catch-up"

    assert "does not exist" in run(ingest_command)
    assert "sql_name" in run(f"create --schema {tmp_path}/narrow.json")
    assert run(f"widen --schema {tmp_path}/wide.json") == {
        "columns": ["id", "name", "description"]
    }
    assert run(
        f"{ingest_command} --function millrace.plans.user_functions:pipes_to_json"
    ) == {"target": 1, "dead_letters": 1}
    assert run(f"load --input {tmp_path}/lines.json --error-log {tmp_path}/log") == {
        "loaded": 1,
        "failed": 1,
    }
    assert run("compact")["rows"] == 2
    assert (
        run(f"export --output {tmp_path}/out --dead-letter-table p:d.bad")[
            "SuccessProcessCounter"
        ]
        == 2
    )
    run(
        f"load --input {tmp_path}/lines.json --error-log {tmp_path}/log2 --write-disposition WRITE_TRUNCATE"
    )
    assert (
        run(f"export --output {tmp_path}/out2 --dead-letter-table p:d.bad")[
            "SuccessProcessCounter"
        ]
        == 1
    )
    (log_file,) = (tmp_path / "log").glob("part-*")
    assert json.loads(log_file.read_text())["data"] == "not json"


def test_runs_plan_by_name(spark, samples, tmp_path):
    assert (
        main(
            [
                "run",
                "exports.read_table",
                str(samples / "sf0.001"),
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "id",
        "name",
        "description",
    ]


def test_lists_plans_with_descriptions(capsys):
    assert main(["plans"]) == 0
    assert "address" in json.loads(capsys.readouterr().out)["exports.read_table"]


def test_replays_and_erases_dead_letters_and_corrects_table(
    spark, warehouse, run, topic, tmp_path
):
    (tmp_path / "narrow.json").write_text(json.dumps(FIELDS[:1]))
    (tmp_path / "wide.json").write_text(json.dumps(FIELDS))
    payloads = ['{"id":"1","name":"a"}', '{"id":"2","name":"b"}', '{"id":"1"']
    topic.publish(messages(spark, [message(1, payload) for payload in payloads]))
    write_rows(warehouse, "p:d.leavers", spark.sql("SELECT '1' AS id"))
    ingest_command = f"ingest --folder {topic.path} --topic t --use-subscription --catch-up --schema {tmp_path}/narrow.json"

    assert "must differ" in run(f"{ingest_command} --error-topic t")
    assert run(f"{ingest_command} --subscription other --error-topic errors") == {
        "target": 0,
        "total-failed-messages": 3,
    }
    assert run(ingest_command) == {"target": 0, "dead_letters": 3}
    run(f"widen --schema {tmp_path}/wide.json")
    assert run("replay") == {"replayed": 2}
    erasure_result = run("erase --column id --accounts p:d.leavers")
    assert (
        erasure_result["table"]["rows"],
        erasure_result["dead_letters"]["rows"],
    ) == (1, 1)
    correction_result = run(
        f"correct --query TABLE`p:d.t` --schema {tmp_path}/wide.json --quarantine-table p:d.held"
    )
    assert correction_result == {"kept": 1, "quarantined": 0}
