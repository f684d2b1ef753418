"""An LSM-style index of the line hashes seen in a growing corpus, stored as levelled sorted runs."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace import files
from millrace.errors import OptionError
from millrace.functions import sql

_RUN_COLUMNS = "line_hash binary, doc_id bigint"


class LineRuns:
    """Maps each line hash to the document that introduced it. Batches are numbered from 0.

    A run covers a range of batches. It is a Parquet directory, bucketed and sorted by hash, so a batch can
    sort-merge join against it without shuffling it. Level 0 has one run per recent batch. Each higher level has at
    most one run and ``fanout`` times the capacity of the level below, and a full level is compacted into the next.

    Runs are immutable and written atomically, so the directory listing is the only state and an
    interrupted job can simply retry its batch. An existing directory keeps its own ``buckets`` and ``fanout``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 4,
    ):
        if fanout < 2:
            raise OptionError("the fanout must be at least 2")
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        layout_file = f"{self.folder}/_layout.json"
        if not files.exists(spark, layout_file):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.write_text(
                spark, layout_file, json.dumps({"buckets": buckets, "fanout": fanout})
            )
        layout = json.loads(files.read_text(spark, layout_file))
        self.buckets = layout["buckets"]
        self.fanout = layout["fanout"]

    def add(self, batch: int, lines: DataFrame) -> DataFrame:
        """Store and return the hashes in ``lines`` not seen in earlier batches, each with its largest ``doc_id``."""
        previous_runs = self.live(before=batch)
        if sum(map(len, previous_runs)) != batch:
            raise OptionError(f"batch {batch} needs the runs of all batches before it")
        new_hashes = lines.groupBy("line_hash").agg(
            F.max("doc_id").cast("long").alias("doc_id")
        )
        new_hashes = new_hashes.repartition(self.buckets, "line_hash")
        for run in previous_runs:
            new_hashes = new_hashes.join(
                self.read(run).hint("merge"), "line_hash", "left_anti"
            )
        new_run = range(batch, batch + 1)
        self._write(new_run, new_hashes)
        self._compact(new_run.stop)
        return self.read(new_run)

    def owners(self) -> DataFrame:
        """Return every stored ``line_hash`` with the ``doc_id`` that introduced it."""
        empty_df = self.spark.range(0).select(
            lit(b"").alias("line_hash"), col("id").alias("doc_id")
        )
        return reduce(DataFrame.union, map(self._read_files, self.live()), empty_df)

    def live(self, before: int | None = None) -> list[range]:
        """Return the minimal set of runs covering all batches (or those preceding ``before``), oldest first."""
        stored_runs = (
            run for run in self._stored() if before is None or run.stop <= before
        )
        runs: list[range] = []
        for run in sorted(stored_runs, key=lambda run: (run.start, -run.stop)):
            if not runs or run.start >= runs[-1].stop:
                runs.append(run)
        return runs

    def unused_folders(self) -> list[str]:
        """Return the paths of runs superseded by compaction. They are safe to delete while no job is running."""
        live_runs = self.live()
        return [self._path(run) for run in self._stored() if run not in live_runs]

    def read(self, run: range) -> DataFrame:
        """Read a run as a bucketed table so Spark can use its bucketing."""
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_RUN_COLUMNS}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
                f"INTO {self.buckets} BUCKETS LOCATION {sql.text(self._path(run))}"
            )
            return self.spark.table(table)

    def _compact(self, num_batches: int) -> None:
        """Merge any levels that became full after ``num_batches`` batches into the next level."""
        capacity = self.fanout
        while num_batches % capacity == 0:
            capacity *= self.fanout
        if capacity > self.fanout:
            merged = range(num_batches - num_batches % capacity, num_batches)
            self._write(
                merged,
                self._read_files(
                    *(run for run in self.live(num_batches) if run.start in merged)
                ),
            )

    def _write(self, run: range, df: DataFrame) -> None:
        def write_bucketed(staging_path: str) -> None:
            writer = df.repartition(self.buckets, "line_hash").write.bucketBy(
                self.buckets, "line_hash"
            )
            with self._table_name() as table:
                writer.sortBy("line_hash").saveAsTable(
                    table, format="parquet", path=staging_path
                )

        files.write_once(self.spark, self._path(run), write_bucketed)

    def _read_files(self, *runs: range) -> DataFrame:
        return self.spark.read.schema(_RUN_COLUMNS).parquet(*map(self._path, runs))

    def _stored(self) -> list[range]:
        return [
            range(*map(int, name.split("-")[1:]))
            for name in files.children(self.spark, self.folder)
        ]

    def _path(self, run: range) -> str:
        return f"{self.folder}/run-{run.start}-{run.stop}"

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through its catalog. Dropping an external table leaves its files in place.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
