"""Command-line interface. Run with ``python -m millrace <command>`` or through ``spark-submit``."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from millrace import files, plans
from millrace.batch.correction import correct_table
from millrace.batch.erasure import erase_mentions, erase_rows
from millrace.batch.exporting import export_documents
from millrace.batch.loading import load_lines
from millrace.batch.recovery import replay_dead_letters
from millrace.errors import MillraceError, OptionError
from millrace.schema import Schema
from millrace.sources.queries import ReadOptions
from millrace.sources.text_files import read_lines, write_error_log
from millrace.sources.topics import FolderTopic, KafkaTopic, Topic
from millrace.streaming.launch import IngestOptions, launch_ingest
from millrace.tables.address import dead_letter_address
from millrace.tables.compaction import DEFAULT_FILE_BYTES, compact
from millrace.tables.dispositions import (
    CREATE_DISPOSITIONS,
    CREATE_IF_NEEDED,
    PARTITION_TYPES,
    UNPARTITIONED,
    WRITE_APPEND,
    WRITE_DISPOSITIONS,
    WriteOptions,
    open_target,
)
from millrace.tables.layout import INGESTION_TIME
from millrace.tables.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and print its result as JSON. Return exit code 2 if it raises a ``MillraceError``."""
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        print(json.dumps(plans.get_plan_summaries(), indent=2))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    if spark is None:
        builder = SparkSession.builder.appName(f"millrace {args.command}")
        spark = (
            builder.enableHiveSupport() if args.metastore else builder
        ).getOrCreate()
    try:
        print(json.dumps(args.run(spark, args)))
    except MillraceError as error:
        print(f"millrace: {error}", file=sys.stderr)
        return 2
    return 0


def _create(spark: SparkSession, args: argparse.Namespace) -> dict:
    table = open_target(
        _build_warehouse(spark, args),
        args.table,
        _build_write_options(args),
        _read_schema(spark, args),
    )
    return {"sql_name": table.name}


def _widen(spark: SparkSession, args: argparse.Namespace) -> dict:
    table = _build_warehouse(spark, args).table(args.table)
    table.widen(_read_schema(spark, args))
    return {"columns": table.schema.names}


def _ingest(spark: SparkSession, args: argparse.Namespace) -> dict:
    options = IngestOptions(
        _source(args),
        args.table,
        use_subscription=args.use_subscription,
        subscription=args.subscription,
        start_time=args.start_time,
        dead_letter_table=args.dead_letter_table,
        error_topic=_get_error_topic(args),
        drop_failures=args.drop_failures,
        function=args.function,
        write=_build_write_options(args),
        schema=_read_schema(spark, args),
        interval=None if args.catch_up else args.interval,
    )
    return launch_ingest(_build_warehouse(spark, args), options).wait().counters


def _load(spark: SparkSession, args: argparse.Namespace) -> dict:
    def log_failures(failures_df: DataFrame) -> int:
        return write_error_log(
            failures_df, args.error_log, args.error_log_files
        ).entries

    options = _build_write_options(args, args.write_disposition)
    table = open_target(
        _build_warehouse(spark, args), args.table, options, _read_schema(spark, args)
    )
    return load_lines(
        read_lines(spark, args.input), table, log_failures, options
    )._asdict()


def _export(spark: SparkSession, args: argparse.Namespace) -> dict:
    source = ReadOptions(args.table, args.query, args.use_legacy_sql)
    warehouse = _build_warehouse(spark, args)
    return export_documents(
        warehouse,
        source,
        args.output,
        args.dead_letter_table,
        args.function,
        args.keep_errors,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    table = _build_warehouse(spark, args).table(args.table)
    return compact(table, args.target_file_bytes)._asdict() | {
        "unused_folders": table.unused_folders()
    }


def _replay(spark: SparkSession, args: argparse.Namespace) -> dict:
    warehouse = _build_warehouse(spark, args)
    dead_letters = warehouse.table(
        dead_letter_address(args.table, args.dead_letter_table)
    )
    return {"replayed": replay_dead_letters(dead_letters, warehouse.table(args.table))}


def _correct(spark: SparkSession, args: argparse.Namespace) -> dict:
    warehouse = _build_warehouse(spark, args)
    return correct_table(
        warehouse,
        args.table,
        args.query,
        _read_schema(spark, args),
        args.quarantine_table,
    )._asdict()


def _erase(spark: SparkSession, args: argparse.Namespace) -> dict:
    warehouse = _build_warehouse(spark, args)
    table = warehouse.table(args.table)
    accounts_df = warehouse.read(args.accounts).select(args.column)
    dead_letters = warehouse.table(
        dead_letter_address(args.table, args.dead_letter_table)
    )
    search_columns = ["payloadString", "payloadBytes", "errorMessage", "stacktrace"]
    return {
        "dead_letters": erase_mentions(
            dead_letters, args.column, search_columns, accounts_df
        )._asdict(),
        "table": erase_rows(table, args.column, accounts_df)._asdict(),
    }


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> dict:
    result_df = args.plan(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()
    return {"columns": result_df.columns}


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse, args.namespace)
    if args.link:
        warehouse.link(args.table, args.link)
    return warehouse


def _read_schema(spark: SparkSession, args: argparse.Namespace) -> Schema | None:
    if args.schema is None:
        return None
    if not files.exists(spark, args.schema):
        raise OptionError(f"the schema file {args.schema} does not exist")
    return Schema.from_json(files.read_text(spark, args.schema))


def _build_write_options(
    args: argparse.Namespace, write_disposition: str = WRITE_APPEND
) -> WriteOptions:
    return WriteOptions(
        write_disposition,
        args.create_disposition,
        args.partition_type,
        args.partition_column,
    )


def _source(args: argparse.Namespace) -> Topic:
    if args.folder:
        return FolderTopic(
            args.folder, (args.topic,) if args.topic else (), args.files_per_batch
        )
    if not args.topic:
        raise OptionError("--kafka needs --topic")
    return KafkaTopic(args.kafka, args.topic)


def _get_error_topic(args: argparse.Namespace) -> Topic | None:
    if args.error_folder:
        return FolderTopic(
            args.error_folder, (args.error_topic,) if args.error_topic else ()
        )
    if args.error_topic:
        return (
            KafkaTopic(args.kafka, args.error_topic)
            if args.kafka
            else FolderTopic(args.folder, (args.error_topic,))
        )
    return None


def _import_object(name: str) -> object:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot import {name}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Fail-safe JSON ingestion and export on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_table_command(
        name: str, run: Callable, summary: str, needs_table: bool = True
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=run)
        command.add_argument(
            "--warehouse",
            required=True,
            help="the folder that holds tables and saved positions",
        )
        command.add_argument(
            "--namespace", help="a prefix for the warehouse's databases in the catalog"
        )
        command.add_argument(
            "--no-metastore",
            dest="metastore",
            action="store_false",
            help="forget tables on exit",
        )
        command.add_argument(
            "--table", required=needs_table, help="an address, project:dataset.table"
        )
        command.add_argument(
            "--link",
            metavar="SQL_NAME",
            help="an existing catalog table that --table stands for",
        )
        return command

    _add_table_definition_arguments(
        add_table_command("create", _create, "Create a table from a declared schema."),
        required=True,
    )

    widen = add_table_command(
        "widen", _widen, "Add fields to a table, or relax REQUIRED ones."
    )
    widen.add_argument(
        "--schema", required=True, help="a JSON file with the wider schema"
    )

    _add_ingest_arguments(
        add_table_command("ingest", _ingest, "Stream JSON messages into a table.")
    )

    load = add_table_command(
        "load", _load, "Load newline-delimited JSON files into a table."
    )
    load.add_argument("--input", required=True, help="a file, folder or glob")
    load.add_argument(
        "--error-log", required=True, help="a new folder for the bad lines"
    )
    load.add_argument(
        "--error-log-files",
        type=int,
        help="the number of files in the log; default: one per task",
    )
    load.add_argument(
        "--write-disposition", choices=WRITE_DISPOSITIONS, default=WRITE_APPEND
    )
    _add_table_definition_arguments(load)

    export = add_table_command(
        "export",
        _export,
        "Write a table or a query as JSON documents.",
        needs_table=False,
    )
    export.add_argument(
        "--query", help="Spark SQL, with addresses in backticks; wins over --table"
    )
    export.add_argument(
        "--use-legacy-sql",
        action="store_true",
        help="refused: only Spark SQL is supported",
    )
    export.add_argument(
        "--output", required=True, help="a new folder for the documents"
    )
    export.add_argument(
        "--dead-letter-table",
        required=True,
        help="where rows go that cannot be exported",
    )
    export.add_argument(
        "--keep-errors",
        action="store_true",
        help="store each failed row's error and trace",
    )
    _add_user_function(export)

    compaction = add_table_command(
        "compact", _compact, "Rewrite a table's small files into large ones."
    )
    compaction.add_argument("--target-file-bytes", type=int, default=DEFAULT_FILE_BYTES)

    replay = add_table_command(
        "replay", _replay, "Move the dead letters that fit a table by now into it."
    )
    _add_dead_letter_table(replay)

    correct = add_table_command(
        "correct",
        _correct,
        "Replace a table's rows by those of a query that may read it.",
    )
    correct.add_argument(
        "--query", required=True, help="Spark SQL, with addresses in backticks"
    )
    correct.add_argument(
        "--schema",
        required=True,
        help="a JSON file with the schema that the rows must fit",
    )
    correct.add_argument(
        "--quarantine-table", required=True, help="where rows go that do not fit"
    )

    erase = add_table_command(
        "erase", _erase, "Erase accounts from a table and its dead letters."
    )
    erase.add_argument(
        "--column",
        required=True,
        help="the column, and the key in payloads, that names an account",
    )
    erase.add_argument(
        "--accounts",
        required=True,
        help="the address of a table that lists them in that column",
    )
    _add_dead_letter_table(erase)

    commands.add_parser("plans", help="List the plans and what each one does.")
    plan = commands.add_parser(
        "run", help="Run one of the plans over a folder of Parquet tables."
    )
    plan.set_defaults(run=_run_plan, metastore=False)
    plan.add_argument(
        "plan",
        type=lambda name: _import_object(f"millrace.plans.{name}"),
        help="such as ingestion.ingest",
    )
    plan.add_argument("data_dir")
    plan.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    return parser


def _add_ingest_arguments(command: argparse.ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--folder", help="a folder of Parquet message files")
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    command.add_argument(
        "--topic", help="the topic to read; for a folder, all by default"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="the most message files in one batch"
    )
    command.add_argument(
        "--use-subscription",
        action="store_true",
        help="read from the start, and resume later",
    )
    command.add_argument(
        "--subscription", help="the name under which the position is saved"
    )
    command.add_argument(
        "--start-time",
        type=datetime.fromisoformat,
        help="when a new consumer attaches; default now",
    )
    _add_dead_letter_table(command)
    command.add_argument(
        "--error-topic",
        help="publish failures under this name, by default where the source is",
    )
    command.add_argument(
        "--error-folder", help="publish failures to this message folder"
    )
    command.add_argument(
        "--drop-failures", action="store_true", help="discard bad messages"
    )
    command.add_argument(
        "--interval",
        default="1 minute",
        help="the time between batches; default: %(default)s",
    )
    command.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once everything published has been read",
    )
    _add_user_function(command)
    _add_table_definition_arguments(command)


def _add_dead_letter_table(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--dead-letter-table", help="default: the table's address plus _error_records"
    )


def _add_user_function(command: argparse.ArgumentParser) -> None:
    group = command.add_mutually_exclusive_group()
    group.add_argument(
        "--function",
        type=_import_object,
        help="module:function that rewrites each record's text",
    )
    group.add_argument(
        "--expression",
        dest="function",
        metavar="SQL",
        help="the same as SQL over `payload`",
    )


def _add_table_definition_arguments(
    command: argparse.ArgumentParser, required: bool = False
) -> None:
    command.add_argument(
        "--schema",
        required=required,
        help="a JSON schema file, to create the table if it is missing",
    )
    command.add_argument(
        "--create-disposition", choices=CREATE_DISPOSITIONS, default=CREATE_IF_NEEDED
    )
    command.add_argument(
        "--partition-type", choices=PARTITION_TYPES, default=UNPARTITIONED
    )
    command.add_argument(
        "--partition-column",
        default=INGESTION_TIME,
        help="default: the time of publishing",
    )
