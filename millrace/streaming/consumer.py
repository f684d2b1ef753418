"""Write a stream to multiple outputs, delivering every micro-batch to each output exactly once."""

from __future__ import annotations

import json
import logging
import re
import time
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from millrace import files
from millrace.errors import MillraceError
from millrace.session import cached
from millrace.tables.table import Load

# Writes one micro-batch under the given load and returns the number of rows written.
OutputWriter = Callable[[DataFrame, Load], int]

# Transient network or remote storage errors that may clear on retry.
_TRANSIENT_ERROR_PATTERN = re.compile(
    r"\b(Connect|NoRouteToHost|Retriable|SafeMode|Socket|SocketTimeout|Timeout|TTransport)Exception\b"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Consumer:
    """Checkpoint, trigger and retry settings for a stream.

    ``position`` is the checkpoint location; a job started with the same location resumes from it. A
    batch is committed only after it is written to all outputs. With a trigger ``interval`` such as
    ``"1 minute"`` the job runs indefinitely; without one, it processes the available data and stops.

    On transient errors, a write is attempted up to ``attempts`` times with exponential backoff.
    ``halt_before(batch_id, output_name)`` is called before each write and stops the job if it returns True.
    """

    position: str
    interval: str | None = None
    attempts: int = 5
    first_pause_seconds: float = 1.0
    halt_before: Callable[[int, str], bool] | None = None


class StreamHalted(MillraceError):
    """Raised to stop a stream at the consumer's request, leaving the current batch uncommitted."""


class StreamJob:
    """A started streaming query. ``counters`` holds the number of rows written to each output in this run.

    Outputs are written in order from one cached batch, after the optional ``prepare`` step. Each
    receives a ``Load`` built from the query ID and batch ID, which tables and folder topics use as an
    idempotency key to detect batches replayed after a restart.
    """

    def __init__(
        self,
        stream: DataFrame,
        consumer: Consumer,
        outputs: Mapping[str, OutputWriter],
        prepare: Callable[[DataFrame, Load], DataFrame] | None = None,
    ):
        self.counters = dict.fromkeys(outputs, 0)
        self.halted = False
        self._spark = stream.sparkSession
        self._consumer = consumer
        self._outputs = outputs
        self._prepare = prepare
        trigger = (
            {"processingTime": consumer.interval}
            if consumer.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.option(
            "checkpointLocation", consumer.position
        ).trigger(**trigger)
        self.query = writer.foreachBatch(self._write_batch).start()

    def wait(self) -> StreamJob:
        """Block until the job terminates, and raise its error if it failed."""
        try:
            self.query.awaitTermination()
        except StreamingQueryException:
            if not self.halted:
                raise
        return self

    def drain(self) -> StreamJob:
        """Process all available data, then stop."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self

    @cached_property
    def _writer(self) -> str:
        """The query ID from the checkpoint metadata. A new checkpoint gets a new ID and restarts at batch 0."""
        return json.loads(
            files.read_text(self._spark, f"{self._consumer.position}/metadata")
        )["id"].replace("-", "")

    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load = Load(self._writer, batch_id)
        self._halt_if_asked(batch_id, next(iter(self._outputs)))
        with ExitStack() as stack:
            if self._prepare:
                batch_df = self._prepare(stack.enter_context(cached(batch_df)), load)
            if len(self._outputs) > 1:
                stack.enter_context(cached(batch_df))
            for output_name, output_writer in self._outputs.items():
                self._halt_if_asked(batch_id, output_name)
                self.counters[output_name] += self._write_patiently(
                    output_writer, batch_df, load
                )
        _log.info("batch %s is written; rows so far: %s", batch_id, self.counters)

    def _halt_if_asked(self, batch_id: int, output_name: str) -> None:
        if self._consumer.halt_before and self._consumer.halt_before(
            batch_id, output_name
        ):
            self.halted = True
            raise StreamHalted(
                f"halted on request before writing {output_name} in batch {batch_id}"
            )

    def _write_patiently(
        self, output_writer: OutputWriter, batch_df: DataFrame, load: Load
    ) -> int:
        for attempt in range(self._consumer.attempts - 1):
            try:
                return output_writer(batch_df, load)
            except Exception as error:
                if not (
                    isinstance(error, ConnectionError | TimeoutError)
                    or _TRANSIENT_ERROR_PATTERN.search(str(error))
                ):
                    raise
                _log.warning(
                    "load %s met a transient error and is tried again: %s", load, error
                )
                time.sleep(self._consumer.first_pause_seconds * 2**attempt)
        return output_writer(batch_df, load)
