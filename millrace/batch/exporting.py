"""Full and incremental export of rows as JSON documents."""

import json
from contextlib import nullcontext
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from millrace import files
from millrace.errors import OptionError
from millrace.functions import sql, times
from millrace.operators.dead_letters import text_error_rows
from millrace.operators.documents import (
    can_fail_to_serialize,
    serialize_to_envelopes,
    to_text_envelopes,
)
from millrace.operators.envelopes import failed, filter_successful
from millrace.operators.user_function import UserFunction, apply_user_function
from millrace.session import cached
from millrace.sources.queries import ReadOptions, read_rows
from millrace.sources.text_files import write_lines
from millrace.tables.dispositions import open_dead_letters
from millrace.tables.table import Load, Table
from millrace.tables.warehouse import Warehouse

SUCCESS_COUNTER = "SuccessProcessCounter"
FAILURE_COUNTER = "FailedProcessCounter"


def export_documents(
    warehouse: Warehouse,
    source: ReadOptions,
    path: str,
    dead_letter_table: str,
    function: UserFunction | None = None,
    keep_errors: bool = False,
) -> dict[str, int]:
    """Write a table or query result to a new folder as newline-delimited JSON and return the counters.

    ``function`` optionally transforms each document. Rows that fail serialization or the transform
    are appended to the dead-letter table, with error details only if ``keep_errors`` is set.
    """
    df = read_rows(warehouse, source)
    dead_letters = open_dead_letters(warehouse, dead_letter_table)
    envelopes = apply_user_function(serialize_to_envelopes(df), function)
    if function is None and not can_fail_to_serialize(df):
        return {SUCCESS_COUNTER: write_documents(envelopes, path), FAILURE_COUNTER: 0}
    envelopes = envelopes.withColumn(
        "original", expr("if(error_message IS NULL, NULL, original)")
    )
    # Rescanning a table is cheaper than caching its documents, but a query or user function must run only once.
    with cached(envelopes) if function or source.query else nullcontext():
        return {
            SUCCESS_COUNTER: write_documents(envelopes, path),
            FAILURE_COUNTER: _write_dead_letters(envelopes, dead_letters, keep_errors),
        }


def write_documents(envelopes: DataFrame, path: str) -> int:
    """Write successful payloads, one per line. Raw line breaks are only whitespace in JSON, so they become spaces."""
    return write_lines(
        filter_successful(envelopes).selectExpr(
            r"replace(replace(payload, '\n', ' '), '\r', ' ')"
        ),
        path,
    )


class ExportRun(NamedTuple):
    """One run of an incremental export. Bounds are epoch microseconds; the first run has no lower bound."""

    number: int
    since: int | None
    cutoff: int
    writer: str


class IncrementalExport:
    """Exports a table incrementally, with each run covering the range from the last committed cutoff to its own.

    Rows with a null timestamp belong to the first run. Bounds are persisted before any output is written,
    so an interrupted run resumes with the same bounds and writes no duplicates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, time_column: str, dead_letters: Table
    ):
        self.spark = spark
        self.folder = folder
        self.time = sql.name(time_column)
        self.dead_letters = dead_letters

    @property
    def documents_folder(self) -> str:
        """The output folder, with one ``run_number=N`` partition per run."""
        return f"{self.folder}/documents"

    def run(self, df: DataFrame, cutoff: datetime | None = None) -> ExportRun:
        """Write and commit the next run, up to ``cutoff`` (exclusive) or, by default, through the latest row."""
        run = self.write(df, cutoff)
        files.write_text(
            self.spark, self._note("saved", run.number), json.dumps(run._asdict())
        )
        return run

    def write(self, df: DataFrame, cutoff: datetime | None = None) -> ExportRun:
        """Write the next run's documents and dead letters without committing its cutoff."""
        run = self._plan(df, cutoff)
        before_cutoff = f"{self.time} < timestamp_micros({run.cutoff}L)"
        if run.since is None:
            batch_df = df.filter(f"{before_cutoff} OR {self.time} IS NULL")
        else:
            batch_df = df.filter(
                f"{before_cutoff} AND {self.time} >= timestamp_micros({run.since}L)"
            )
        envelopes = serialize_to_envelopes(batch_df)
        folder = f"{self.documents_folder}/run_number={run.number}"
        files.write_once(
            self.spark,
            folder,
            lambda staging_path: write_documents(envelopes, staging_path),
        )
        _write_dead_letters(
            envelopes,
            self.dead_letters,
            keep_errors=True,
            load=Load(run.writer, run.number),
        )
        return run

    def _plan(self, df: DataFrame, cutoff: datetime | None) -> ExportRun:
        run_number = len(files.children(self.spark, f"{self.folder}/saved")) + 1
        if files.exists(self.spark, self._note("planned", run_number)):
            return self._read_note("planned", run_number)
        since = (
            self._read_note("saved", run_number - 1).cutoff if run_number > 1 else None
        )
        if cutoff is None:
            (data_upper_bound,) = df.selectExpr(
                f"unix_micros(max({self.time})) + 1"
            ).first()
            bounds = (since, data_upper_bound, times.epoch_micros(datetime.min))
            until = max(bound for bound in bounds if bound is not None)
        else:
            until = times.epoch_micros(cutoff)
        if since is not None and until < since:
            raise OptionError(
                f"the cut-off {cutoff} lies before the one that run {run_number - 1} saved"
            )
        run = ExportRun(run_number, since, until, Load.one_off().writer)
        files.write_text(
            self.spark, self._note("planned", run_number), json.dumps(run._asdict())
        )
        return run

    def _note(self, state: str, run_number: int) -> str:
        return f"{self.folder}/{state}/{run_number:08d}.json"

    def _read_note(self, state: str, run_number: int) -> ExportRun:
        return ExportRun(
            **json.loads(files.read_text(self.spark, self._note(state, run_number)))
        )


def _write_dead_letters(
    envelopes: DataFrame,
    dead_letters: Table,
    keep_errors: bool,
    load: Load | None = None,
) -> int:
    return dead_letters.append(
        text_error_rows(to_text_envelopes(failed(envelopes), keep_errors)), load
    )
