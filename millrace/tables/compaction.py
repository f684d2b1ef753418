"""Small-file compaction for tables written by long-running ingest jobs."""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, batched
from typing import NamedTuple

from pyspark.sql.functions import expr

from millrace import files
from millrace.errors import OptionError
from millrace.tables.table import LOAD_COLUMN, Partition, Table

DEFAULT_FILE_BYTES = 256 * 1024 * 1024
LOADS_BEFORE_COMPACTION = 8

# Larger compactions are split into several swaps to bound the size of SQL statements and catalog metadata.
_PARTITIONS_PER_SWAP = 2_000


class CompactionResult(NamedTuple):
    """The number of small files replaced and the number of rows they contained."""

    files: int
    rows: int


def compact(
    table: Table, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> CompactionResult:
    """Compact the loads whose average file size is under half the target; other loads are not rewritten.

    The data is unchanged. An interrupted run neither loses nor duplicates rows, and streams may append concurrently.
    """
    if target_file_bytes < 1:
        raise OptionError("the target file size must be positive")
    sorted_partitions = sorted(
        table.partitions(), key=lambda partition: partition.slot or ""
    )
    results = [
        _compact(table, chunk, target_file_bytes)
        for chunk in batched(sorted_partitions, _PARTITIONS_PER_SWAP)
    ]
    return CompactionResult(
        sum(result.files for result in results), sum(result.rows for result in results)
    )


def _compact(
    table: Table, candidates: Sequence[Partition], target_file_bytes: int
) -> CompactionResult:
    partition_expr = f"string({table.layout.column if table.layout else 'NULL'})"
    small_file_stats = (
        table.scan(candidates)
        .selectExpr(
            LOAD_COLUMN,
            f"{partition_expr} AS slot",
            "_metadata.file_path",
            "_metadata.file_size",
        )
        .distinct()
        .groupBy(LOAD_COLUMN, "slot")
        .agg(expr("count(1) AS files"), expr("sum(file_size) AS bytes"))
        .filter(f"bytes / files < {target_file_bytes / 2}")
        .withColumn("files_in_slot", expr("sum(files) OVER (PARTITION BY slot)"))
        .filter("files_in_slot > 1")
        .collect()
    )
    if not small_file_stats:
        return CompactionResult(0, 0)
    partitions = [Partition(row[LOAD_COLUMN], row.slot) for row in small_file_stats]
    target_file_count = math.ceil(
        sum(row.bytes for row in small_file_stats) / target_file_bytes
    )
    df = table.scan(partitions)
    if table.layout:
        df = df.repartitionByRange(
            target_file_count, table.layout.column, "_metadata.file_path"
        )
    else:
        df = df.coalesce(target_file_count)
    return CompactionResult(
        sum(row.files for row in small_file_stats),
        table.replace(partitions, df.drop(LOAD_COLUMN)),
    )


def find_partitions_to_compact(
    table: Table, partitions: Sequence[Partition]
) -> list[Partition]:
    """Return the state partitions that a stream should now compact into one load per partition value.

    For a partition value with many loads, select the smallest ones, up to the largest that is no bigger than all
    smaller ones combined. Each compaction thus at least doubles a row's load size, limiting write amplification.
    """
    partitions_by_value = defaultdict(list)
    for partition in partitions:
        partitions_by_value[partition.slot].append(partition)
    to_compact = []
    for loads in partitions_by_value.values():
        if len(loads) >= LOADS_BEFORE_COMPACTION:
            loads_by_size = sorted(
                (files.size(table.spark, table.location(load)), load) for load in loads
            )
            cumulative_sizes = accumulate(size for size, _ in loads_by_size)
            eligible_indices = [
                i
                for i, total in enumerate(cumulative_sizes)
                if i and total >= 2 * loads_by_size[i][0]
            ]
            to_compact += [
                load
                for _, load in loads_by_size[: max(eligible_indices, default=-1) + 1]
            ]
    return to_compact
