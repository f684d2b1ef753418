"""Range partitioning into shards of near-equal byte size, using histogram sort (Kale and Krishnan).

The splitter search reads only keys and sizes. Full rows are shuffled once.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    row_number,
    struct,
    when,
)

from millrace.errors import OptionError
from millrace.llm.frames import literal, evaluate_once, pack_rows, unpack_rows
from millrace.session import materialize

TASK_BYTES = 1 << 30

_PROBES_PER_SPLITTER = 64
_PROBES_PER_PASS = 200_000
# Task boundaries within a shard only balance load, so they may be off by this fraction of a task's size.
_TASK_TOLERANCE = 0.25
_INT64_RANGE_SIZE = 1 << 64
_INT64_MIN = -(1 << 63)


class SplitPoint(NamedTuple):
    """A position in (key, id) order, encoded as a 128-bit integer, with the exact byte and row counts below it."""

    place: int
    bytes_below: int
    rows_below: int


class _Bin(NamedTuple):
    """A histogram bin: the tightest known bounds on the rows between two probes."""

    start: SplitPoint
    end: SplitPoint


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.001,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a consecutive ``slot`` within that shard, both zero-based.

    Rows are sorted by ``key``, a deterministic long, with ties broken by ``doc_id``. ``size`` is the row size
    in bytes. Each boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position, or
    as close as row boundaries allow. Rows with equal keys are adjacent and are split only where a boundary
    requires it. A shard larger than ``task_bytes`` is sorted by multiple tasks.

    Null keys and ids sort first, and a size that is null or below 1 is treated as 1. Rows with the same key
    and id get consecutive slots in one shard. Some shards are empty if a row is larger than a shard or there
    are too few rows. Existing ``shard`` and ``slot`` columns are overwritten, and other columns pass through.
    Empty input returns an empty result.
    """
    if num_shards < 1 or task_bytes < 1 or not 0 <= tolerance < 0.5:
        raise OptionError(
            "shards and task_bytes must be positive, and the tolerance from 0 to below 0.5"
        )
    sort_columns = {
        "key": coalesce(key.cast("long"), lit(_INT64_MIN)),
        "id": coalesce(col("doc_id").cast("long"), lit(_INT64_MIN)),
    }
    keys_df = materialize(
        pack_rows(docs, **sort_columns, size=greatest(size.cast("long"), lit(1))).drop(
            "row"
        )
    )
    bins = _compute_histogram(keys_df, [])
    total_bytes = bins[0].end.bytes_below if bins else 0
    tasks_per_shard = max(math.ceil(total_bytes / num_shards / task_bytes), 1)
    num_tasks = num_shards * tasks_per_shard
    task_margin = _TASK_TOLERANCE * total_bytes / num_tasks
    shard_margin = min(tolerance * total_bytes / num_shards, task_margin)
    targets = [
        (
            total_bytes * i / num_tasks,
            task_margin if i % tasks_per_shard else shard_margin,
        )
        for i in range(1, num_tasks)
    ]
    splitters = _find_splitters(keys_df, bins, targets) if bins else []

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[i - i % tasks_per_shard]
        for i, offset in enumerate(row_offsets)
    ]
    assigned_df = pack_rows(docs, **sort_columns).withColumn(
        "task", evaluate_once(_bisect_right([s.place for s in splitters]))
    )
    task = col("task")
    index_in_task = (
        row_number().over(Window.partitionBy("task").orderBy("key", "id")) - 1
    )
    numbered_df = assigned_df.repartitionById(num_tasks, task).withColumn(
        "place", index_in_task
    )
    slot = literal(slot_offsets, "array<long>")[task] + col("place")
    return unpack_rows(
        numbered_df, shard=floor(task / tasks_per_shard).cast("int"), slot=slot
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory partitioned by ``shard``, with each file sorted by ``slot``."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_splitters(
    keys_df: DataFrame, bins: list[_Bin], targets: Sequence[tuple[float, float]]
) -> list[SplitPoint]:
    """Find a splitter for each target, given as (cumulative bytes, allowed error in bytes).

    Uses the nearer edge of the bin containing the target if it is close enough; otherwise refines that bin.
    """
    splitters = []
    while targets:
        cumulative_bytes = [bin_.end.bytes_below for bin_ in bins]
        unresolved, bins_to_refine = [], Counter()
        for target_bytes, margin in targets:
            bin_ = bins[
                min(bisect_right(cumulative_bytes, target_bytes), len(bins) - 1)
            ]
            nearest = (
                bin_.start
                if 2 * target_bytes <= bin_.start.bytes_below + bin_.end.bytes_below
                else bin_.end
            )
            if (
                abs(nearest.bytes_below - target_bytes) <= margin
                or bin_.end.place - bin_.start.place == 1
            ):
                splitters.append(nearest)
            else:
                unresolved.append((target_bytes, margin))
                bins_to_refine[bin_] += 1
        targets = unresolved
        if targets:
            bins = _compute_histogram(keys_df, _generate_probes(bins_to_refine))
    return sorted(splitters)


def _generate_probes(bins_to_refine: Counter[_Bin]) -> list[int]:
    """Generate evenly spaced probes in each bin, in proportion to its number of unresolved targets."""
    probes_per_target = min(
        max(_PROBES_PER_PASS // bins_to_refine.total(), 2), _PROBES_PER_SPLITTER
    )
    probes = set()
    for (start, end), num_targets in bins_to_refine.items():
        steps = num_targets * probes_per_target
        probes.update(
            start.place + (end.place - start.place) * step // steps
            for step in range(steps + 1)
        )
    return sorted(probes)


def _compute_histogram(keys_df: DataFrame, probes: list[int]) -> list[_Bin]:
    """Return the non-empty bins in order. Aggregates map-side and collects only one row per bin."""
    bin_stats_df = keys_df.groupBy(_bisect_right(probes).alias("bin")).agg(
        F.sum("size"), count("*"), F.min("key"), F.min("id"), F.max("key"), F.max("id")
    )
    edges = [0, *probes, _INT64_RANGE_SIZE**2]
    bins, bytes_below, rows_below = [], 0, 0
    for index, num_bytes, num_rows, *bounds in sorted(bin_stats_df.collect()):
        start = SplitPoint(
            max(_place(*bounds[:2]), edges[index]), bytes_below, rows_below
        )
        bytes_below = bytes_below + num_bytes
        rows_below = rows_below + num_rows
        bins.append(
            _Bin(
                start,
                SplitPoint(
                    min(_place(*bounds[2:]) + 1, edges[index + 1]),
                    bytes_below,
                    rows_below,
                ),
            )
        )
    return bins


def _place(key: int, row_id: int) -> int:
    return (key - _INT64_MIN) * _INT64_RANGE_SIZE + row_id - _INT64_MIN


def _bisect_right(positions: list[int]) -> Column:
    """Count the sorted ``positions`` at or below each row's (``key``, ``id``), using binary search."""
    pairs = (
        divmod(position, _INT64_RANGE_SIZE)
        for position in positions
        if position < _INT64_RANGE_SIZE**2
    )
    boundaries = literal(
        [{"key": key + _INT64_MIN, "id": row_id + _INT64_MIN} for key, row_id in pairs],
        "array<struct<key: long, id: long>>",
    )
    strides = literal(
        [1 << power for power in reversed(range(len(positions).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride - 1) <= struct("key", "id"), index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)
