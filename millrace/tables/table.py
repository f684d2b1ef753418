"""Read and write a single catalog table.

Each write goes to a new folder and is then committed as a *load* with ``ALTER TABLE ... ADD PARTITION``.
Unlike plain appends, this guarantees that readers never see a partial write, a micro-batch
retried after a crash is stored exactly once, and concurrent writers do not conflict. Replacing
rows drops partitions from the catalog without modifying any files. Reads go through a view, which
exposes either the old or the new partitions during a swap.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.types import StructType

from millrace import files
from millrace.errors import SchemaError
from millrace.functions import sql
from millrace.schema import Schema
from millrace.session import write_and_count, temporary_conf
from millrace.tables.layout import INGESTION_TIME, Layout, layout_from_column

LOAD_COLUMN = "ingest_load"

_NULL_SLOT = "__HIVE_DEFAULT_PARTITION__"
# Records the in-progress partition swap so that it can be completed after a crash.
_SWAP_PROPERTY = "millrace.swap"
# Per-writer high-water mark of rewritten loads, which must not be added again.
_COMPACTED_LOADS_PROPERTY = "millrace.absorbed"
# By default Spark adds partitions to the catalog in batches of 100, so a larger load could be partially visible.
_ADD_PARTITION_BATCH_SIZE_CONF = ("spark.sql.addPartitionInBatch.size", str(2**31 - 1))
# Above this many partition values, one full listing is cheaper than listing each value separately.
_MAX_PARTITIONS_LISTED_INDIVIDUALLY = 8


class Load(NamedTuple):
    """Identifies one write. Each writer uses increasing load numbers and can safely retry its latest load."""

    writer: str
    number: int | None = None

    @classmethod
    def one_off(cls) -> Load:
        return cls(uuid4().hex)

    @classmethod
    def parse(cls, load_id: str) -> Load:
        writer, _, number = load_id.partition(".")
        return cls(writer, int(number) if number else None)

    def __str__(self) -> str:
        return self.writer if self.number is None else f"{self.writer}.{self.number}"


class Partition(NamedTuple):
    """Identifies a partition by load and partition value (``slot``): a day, bucket or destination string, or None."""

    load: str
    slot: str | None = None


class _WrittenLoad(NamedTuple):
    """A load whose files are fully written but not necessarily registered in the catalog yet."""

    table: str
    path: str
    partitions: Sequence[Partition]
    rows: int


@dataclass
class Table:
    """A table handle obtained from a ``Warehouse``. Use ``name`` to query the table in SQL.

    Any number of writers may append concurrently, even during a rewrite. Only one may rewrite at a time.
    """

    spark: SparkSession
    name: str
    folder: str
    schema: Schema
    layout: Layout | None = None
    _own_paths: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, spark: SparkSession, name: str, folder: str) -> Table:
        """Open an existing table, reading its schema and layout from the catalog."""
        columns = [
            column
            for column in spark.table(get_storage_table_name(name)).schema
            if column.name != LOAD_COLUMN
        ]
        layout = layout_from_column(columns[-1])
        return cls(
            spark,
            name,
            folder,
            Schema.from_spark(StructType(columns[:-1] if layout else columns)),
            layout,
        )

    def read(self, partition_values: Collection[object] | None = None) -> DataFrame:
        """Read the declared columns, optionally filtered to the given days or buckets."""
        df = (
            self.scan()
            if partition_values is None
            else self.scan().filter(
                self._in_slots(_stringify_partition_values(partition_values))
            )
        )
        return df.selectExpr(*self.schema.quoted_names)

    def read_with_slot(self) -> DataFrame:
        """Read a partitioned table with its day or bucket partition column first."""
        return self.scan().selectExpr(self.layout.column, *self.schema.quoted_names)

    def read_partitions(self, partitions: Sequence[Partition]) -> DataFrame:
        """Read exactly the given partitions, regardless of concurrent appends."""
        return self.scan(partitions).selectExpr(*self.schema.quoted_names)

    def scan(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Scan the table with its partition columns. Restricting it to ``partitions`` also exposes ``_metadata``."""
        if partitions is None:
            return self.spark.table(self.name)
        return self.spark.table(get_storage_table_name(self.name)).filter(
            self._in_partitions(partitions)
        )

    def partitions(
        self, partition_values: Collection[object] | None = None
    ) -> list[Partition]:
        """List all partitions, or those with the given values, after completing any interrupted swap."""
        self.finish_swap()
        if partition_values is None:
            return self._listed()
        requested_values = _stringify_partition_values(partition_values)
        if len(requested_values) > _MAX_PARTITIONS_LISTED_INDIVIDUALLY:
            return [
                partition
                for partition in self._listed()
                if partition.slot in requested_values
            ]
        return [
            partition
            for value in requested_values
            for partition in self._listed(f"{self.layout.column} = {sql.text(value)}")
        ]

    def partitions_of(self, load: Load) -> list[Partition]:
        return self._listed(f"{LOAD_COLUMN} = {sql.text(str(load))}")

    def location(self, partition: Partition) -> str:
        """Return the folder that contains a partition's files."""
        description_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {get_storage_table_name(self.name)} {self._spec(partition)}"
        )
        return next(
            value
            for key, value, _ in description_df.collect()
            if key == "Location" and "/" in value
        )

    def append(self, df: DataFrame, load: Load | None = None) -> int:
        """Append ``df``, matching columns by name, and return the row count. Retrying a committed load is a no-op."""
        load = load or Load.one_off()
        if self._has(load):
            return 0
        written_load = self._write(df, load)
        self._add(written_load)
        return written_load.rows

    def replace(
        self,
        old_partitions: Sequence[Partition],
        df: DataFrame,
        load: Load | None = None,
    ) -> int:
        """Replace a subset of ``partitions()`` with ``df`` and return the number of rows written.

        The old rows remain until the new ones are written, so a failure loses no data. If ``df`` already
        has the partition column, it is written with its current partitioning, without a shuffle.
        """
        load = load or Load.one_off()
        if not old_partitions or self._has(load):
            return self.append(df, load)
        written_load = self._write(df, load)
        self._swap(old_partitions, load, written_load)
        return written_load.rows

    def overwrite(self, df: DataFrame) -> int:
        """Replace all rows with ``df``, which may itself read from this table."""
        return self.replace(self.partitions(), df)

    def rewrite(
        self,
        old_partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
        load: Load | None = None,
    ) -> int:
        """Rewrite the given partitions by applying ``transform`` to their rows."""
        return self.replace(
            old_partitions, transform(self.read_partitions(old_partitions)), load
        )

    def move(
        self,
        old_partitions: Sequence[Partition],
        retained_df: DataFrame,
        target: Table,
        moved_df: DataFrame,
        load_prefix: str,
    ) -> int:
        """Replace partitions with ``retained_df``, append ``moved_df`` to ``target`` and return the moved row count.

        If the job is interrupted, either neither table has changed or the next job completes both changes.
        The new load ID starts with ``load_prefix``, which must be a single word without dots.
        """
        load = Load(f"{load_prefix}-{uuid4().hex}", 0)
        target_load = target._write(moved_df, load)
        if target_load.rows:
            self._swap(
                old_partitions, load, target_load, self._write(retained_df, load)
            )
        return target_load.rows

    def finish_swap(self) -> None:
        """Complete any partition swap left pending by an interrupted job."""

        def parse_partitions(pairs: list[list]) -> list[Partition]:
            return [Partition(*pair) for pair in pairs]

        if pending_swap := self._properties().get(_SWAP_PROPERTY):
            dropped, added = json.loads(pending_swap)
            written_loads = [
                _WrittenLoad(table, path, parse_partitions(pairs), row_count)
                for table, path, pairs, row_count in added
            ]
            self._finish(parse_partitions(dropped), written_loads)

    def widen(self, schema: Schema) -> None:
        """Evolve the schema by adding fields at any depth or relaxing REQUIRED ones, without rewriting data files."""
        breaking_changes = list(self.schema.breaking_changes(schema))
        if breaking_changes:
            raise SchemaError(
                f"cannot change {self.name}: {'; '.join(breaking_changes)}"
            )
        self.finish_swap()
        # ALTER TABLE cannot modify nested struct fields of a Parquet table, so call the session catalog directly.
        session_state = self.spark._jsparkSession.sessionState()
        identifier = session_state.sqlParser().parseTableIdentifier(
            get_storage_table_name(self.name)
        )
        session_state.catalog().alterTableDataSchema(
            identifier, session_state.sqlParser().parseTableSchema(schema.ddl)
        )
        self.spark.catalog.refreshTable(get_storage_table_name(self.name))
        self._hide([])
        self.schema = schema

    def unused_folders(self) -> list[str]:
        """List folders of replaced or uncommitted partitions. They are safe to delete while no job uses the table."""
        partitions_by_load = defaultdict(list)
        paths_by_load = defaultdict(list)
        for partition in self.partitions():
            partitions_by_load[partition.load].append(partition)
        for name in files.children(self.spark, self.folder):
            paths_by_load[name.rpartition("-")[0]].append(f"{self.folder}/{name}")
        unused_paths = []
        for load, attempt_paths in paths_by_load.items():
            for path in attempt_paths:
                if (
                    not partitions_by_load[load]
                    or len(attempt_paths) > 1
                    and path.rpartition("/")[2]
                    not in self.location(partitions_by_load[load][0])
                ):
                    unused_paths.append(path)
                elif self.layout:
                    active_values = {
                        partition.slot for partition in partitions_by_load[load]
                    }
                    names = files.children(self.spark, path)
                    unused_paths += [
                        f"{path}/{name}"
                        for name in names
                        if parse_partition_value(name) not in active_values
                    ]
        return unused_paths

    def discard_own_unused_folders(self) -> list[str]:
        """Delete the ``unused_folders`` written by this instance and return the rest."""
        remaining_folders = []
        for folder in self.unused_folders():
            if self._own_paths.isdisjoint((folder, folder.rpartition("/")[0])):
                remaining_folders.append(folder)
            else:
                files.remove_folder(self.spark, folder)
        return remaining_folders

    def _write(self, df: DataFrame, load: Load) -> _WrittenLoad:
        """Write ``df`` to a new folder."""
        path = f"{self.folder}/{load}-{uuid4().hex[:8]}"
        self._own_paths.add(path)
        if self.layout is None:
            row_count = write_and_count(
                align_columns(df, self.schema.spark_type),
                lambda output_df: output_df.write.parquet(path),
            )
            return _WrittenLoad(
                self.name, path, [Partition(str(load))] if row_count else [], row_count
            )
        partition_column = self.layout.column
        if INGESTION_TIME not in df.columns:
            df = df.withColumn(INGESTION_TIME, current_timestamp())
        if partition_column not in df.columns:
            # Rebalance to write few files per partition and to split partitions that are too large for one task.
            df = df.withColumn(
                partition_column, expr(self.layout.value(self.schema))
            ).hint("rebalance", partition_column)
        df = align_columns(df, self.schema.spark_type.add(df.schema[partition_column]))
        row_count = write_and_count(
            df,
            lambda output_df: output_df.write.partitionBy(partition_column).parquet(
                path
            ),
        )
        partitions = [
            Partition(str(load), parse_partition_value(name))
            for name in files.children(self.spark, path)
        ]
        return _WrittenLoad(self.name, path, partitions, row_count)

    def _add(self, written_load: _WrittenLoad) -> None:
        clauses = []
        for partition in written_load.partitions:
            subpath = (
                f"/{self.layout.column}={quote(partition.slot or _NULL_SLOT)}"
                if self.layout
                else ""
            )
            clauses.append(
                f"{self._spec(partition)} LOCATION {sql.text(written_load.path + subpath)}"
            )
        if clauses:
            with temporary_conf(self.spark, *_ADD_PARTITION_BATCH_SIZE_CONF):
                self._alter("ADD IF NOT EXISTS " + " ".join(clauses))

    def _swap(
        self, old_partitions: Sequence[Partition], load: Load, *new_loads: _WrittenLoad
    ) -> None:
        """Swap partitions; ``new_loads[-1]`` belongs to this table. Once recorded, the next rewrite can resume it."""
        high_water_marks = self._absorbed()
        for writer, number in (
            load,
            *(Load.parse(partition.load) for partition in old_partitions),
        ):
            if number is not None:
                high_water_marks[writer] = max(
                    number, high_water_marks.get(writer, number)
                )
        properties = {
            _SWAP_PROPERTY: json.dumps([old_partitions, new_loads]),
            _COMPACTED_LOADS_PROPERTY: json.dumps(high_water_marks),
        }
        self._hide(new_loads[-1].partitions)
        self._alter(
            f"SET TBLPROPERTIES ({', '.join(f'{key} = {sql.text(value)}' for key, value in properties.items())})"
        )
        self._finish(old_partitions, new_loads)

    def _finish(
        self, old_partitions: Sequence[Partition], new_loads: Sequence[_WrittenLoad]
    ) -> None:
        *target_loads, own_load = new_loads
        for target_load in target_loads:
            target = Table.open(
                self.spark, target_load.table, target_load.path.rpartition("/")[0]
            )
            if not target._has(Load.parse(target_load.partitions[0].load)):
                target._add(target_load)
        self._add(own_load)
        self._hide(old_partitions)
        self._alter("DROP IF EXISTS " + ", ".join(map(self._spec, old_partitions)))
        self._hide([])
        self._alter(f"UNSET TBLPROPERTIES IF EXISTS ({_SWAP_PROPERTY})")

    def _has(self, load: Load) -> bool:
        """Return whether a numbered load has already been committed.

        Check order matters: a rewrite records a load before dropping its partitions, so checking the
        partitions first ensures that a concurrent rewrite cannot make both checks miss it.
        """
        if load.number is None:
            return False
        return bool(self.partitions_of(load)) or load.number <= self._absorbed().get(
            load.writer, -1
        )

    def _absorbed(self) -> dict[str, int]:
        return json.loads(self._properties().get(_COMPACTED_LOADS_PROPERTY, "{}"))

    def _properties(self) -> dict[str, str]:
        return dict(
            self.spark.sql(
                f"SHOW TBLPROPERTIES {get_storage_table_name(self.name)}"
            ).collect()
        )

    def _listed(self, partition_spec: str | None = None) -> list[Partition]:
        partition_clause = f"PARTITION ({partition_spec})" if partition_spec else ""
        listing = self.spark.sql(
            f"SHOW PARTITIONS {get_storage_table_name(self.name)} {partition_clause}"
        ).collect()
        split_paths = (path.rpartition("/") for (path,) in listing)
        return [
            Partition(
                load_spec.partition("=")[2],
                parse_partition_value(layout_spec) if layout_spec else None,
            )
            for layout_spec, _, load_spec in split_paths
        ]

    def _spec(self, partition: Partition) -> str:
        layout_spec = (
            f"{self.layout.column} = {sql.text(partition.slot)}, "
            if self.layout
            else ""
        )
        return f"PARTITION ({layout_spec}{LOAD_COLUMN} = {sql.text(partition.load)})"

    def _in_partitions(self, partitions: Sequence[Partition]) -> str:
        """Build a filter for exactly these partitions, with simple predicates first for metastore partition pruning."""
        if not partitions:
            return "false"
        load_predicate = f"{LOAD_COLUMN} IN ({sql.string_literals(sorted({load for load, _ in partitions}))})"
        if self.layout is None:
            return load_predicate
        pair_literals = sql.string_literals(
            "/".join(filter(None, partition)) for partition in partitions
        )
        pair_predicate = f"concat_ws('/', {LOAD_COLUMN}, string({self.layout.column})) IN ({pair_literals})"
        return f"({self._in_slots({value for _, value in partitions})}) AND {load_predicate} AND {pair_predicate}"

    def _in_slots(self, partition_values: Collection[str | None]) -> str:
        non_null_values = sorted(
            value for value in partition_values if value is not None
        )
        predicates = (
            [f"{self.layout.column} IN ({sql.string_literals(non_null_values)})"]
            if non_null_values
            else []
        )
        if None in partition_values:
            predicates.append(f"{self.layout.column} IS NULL")
        return " OR ".join(predicates) or "false"

    def _hide(self, partitions: Sequence[Partition]) -> None:
        """Redefine the view to expose all partitions except the given ones."""
        where_clause = (
            f"WHERE ({self._in_partitions(partitions)}) IS NOT TRUE"
            if partitions
            else ""
        )
        self._run(
            f"ALTER VIEW {self.name} AS SELECT * FROM {get_storage_table_name(self.name)} {where_clause}"
        )

    def _alter(self, clause: str) -> None:
        self._run(f"ALTER TABLE {get_storage_table_name(self.name)} {clause}")

    def _run(self, statement: str) -> None:
        self.spark.sql(statement)


def get_storage_table_name(view_name: str) -> str:
    """Return the name of the partitioned Parquet table backing a view.

    No address maps to a table name with a double underscore, so the name cannot collide.
    """
    return re.sub("`?$", r"__loads\g<0>", view_name, count=1)


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema`` by column name. Missing columns become null; unknown ones raise ``SchemaError``."""
    df = df.drop(INGESTION_TIME)
    unknown_columns = set(df.columns) - set(schema.names)
    if unknown_columns:
        raise SchemaError(f"the table has no column for {sorted(unknown_columns)}")
    return df if df.schema.simpleString() == schema.simpleString() else df.to(schema)


def parse_partition_value(folder_name: str) -> str | None:
    """Parse the value from a partition folder name of the form ``column=value``."""
    value = unquote(folder_name.partition("=")[2])
    return None if value == _NULL_SLOT else value


def _stringify_partition_values(values: Collection[object]) -> set[str | None]:
    return {None if value is None else str(value) for value in values}
