"""Approximate nearest neighbour search by inner product, using stable random projections and a kd-tree.

The top of the tree is fitted on a sample and partitions the rows into cells; each cell's subtree is built
in the task that searches it. A query first searches its home cell. Its k-th best score there sets the
search radius for the chi-square stopping test, and a second pass searches only cells within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    struct,
    xxhash64,
)

from millrace.errors import OptionError
from millrace.llm.frames import literal, evaluate_once
from millrace.llm.kd_tree import KdTree, depth_for
from millrace.llm.projection import LeafIndex, Projection
from millrace.session import materialize

_MATCH_COLUMNS = "query_id long, vec_id long, score double"
_SAMPLE_ROWS_PER_CELL = 16
_ROUTING_BATCH_SIZE = 512


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. ``confidence`` is the minimum probability, over the projections, of finding a true neighbour.

    The top of the tree is fitted on at most ``sample_rows`` projected rows. A task holds about ``task_rows`` rows
    and ``task_queries`` queries; a cell that exceeds either, for example due to duplicates, is split by id hash.
    """

    projections: int = 8
    confidence: float = 0.95
    sample_rows: int = 65_536
    leaf_rows: int = 64
    task_rows: int = 16_384
    task_queries: int = 2_048
    seed: int = 0

    def __post_init__(self):
        sizes = (
            self.projections,
            self.sample_rows,
            self.leaf_rows,
            self.task_rows,
            self.task_queries,
        )
        if min(sizes) < 1 or not 0 < self.confidence < 1:
            raise OptionError(
                "sizes must be positive, and the confidence between 0 and 1"
            )


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` rows by inner product for each query, or all rows if there are fewer.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, computed on the original vectors in double precision.
    Ties are broken by the smaller id, and a query never matches its own id.

    Rows are skipped if the id or vector is null, or the vector is empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the
    vector that sorts first. If either input is empty, the result is empty.
    """
    if k < 1:
        raise OptionError("k must be positive")
    rows = materialize(_clean_embeddings(rows))
    queries = materialize(_clean_embeddings(queries))
    n_rows, dim, max_norm = rows.agg(
        count("*"), F.max(size("vector")), F.max("norm")
    ).first()
    dim = max(dim or 1, queries.agg(F.max(size("vector"))).first()[0] or 1)
    projection = Projection(
        dim, max_norm or 1.0, settings.projections, settings.confidence, settings.seed
    )
    tree = _build_partition_tree(rows, n_rows, projection, settings)
    unassigned = rows.drop("norm").withColumn("cell", lit(0))
    indexed = materialize(
        unassigned.mapInArrow(partial(_place, projection, tree), unassigned.schema)
    )
    row_splits = _splits_per_cell(indexed, tree, settings.task_rows)

    def search_cells(bounded_queries: DataFrame, at_home: bool) -> DataFrame:
        unrouted = bounded_queries.select(
            "id", "vector", "floor", array(lit(0)).cast("array<int>").alias("cells")
        )
        routed = materialize(
            unrouted.mapInArrow(
                partial(_route_queries, projection, tree, at_home), unrouted.schema
            )
        )
        probes = routed.select("id", "vector", "floor", explode("cells").alias("cell"))
        query_splits = _splits_per_cell(probes, tree, settings.task_queries)
        row_tiles = _assign_tiles(
            indexed, "part", row_splits, "block", query_splits
        ).groupBy("cell", "part", "block")
        query_tiles = _assign_tiles(
            probes, "block", query_splits, "part", row_splits
        ).groupBy("cell", "part", "block")
        return row_tiles.cogroup(query_tiles).applyInArrow(
            lambda tile, block: _search_tile(
                projection, k, settings.leaf_rows, tile, block
            ),
            _MATCH_COLUMNS,
        )

    home_matches = materialize(
        _rank_top_k(
            search_cells(queries.withColumn("floor", lit(-math.inf)), at_home=True), k
        )
    )
    min_scores = home_matches.filter(col("rank") == k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    other_matches = search_cells(
        queries.join(min_scores, "id", "left").fillna({"floor": -math.inf}),
        at_home=False,
    )
    return _rank_top_k(home_matches.drop("rank").unionByName(other_matches), k)


def _clean_embeddings(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    vectors = df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )
    with_norm = vectors.withColumn("norm", evaluate_once(sqrt(squared_norm)))
    valid = with_norm.filter(
        col("id").isNotNull() & (col("norm") > 0) & (col("norm") < math.inf)
    )
    return (
        valid.groupBy("id")
        .agg(F.min(struct("vector", "norm")).alias("chosen"))
        .select("id", "chosen.*")
    )


def _build_partition_tree(
    rows: DataFrame, n_rows: int, projection: Projection, settings: SearchSettings
) -> KdTree:
    stride = max(math.ceil(n_rows / settings.sample_rows), 1)
    sample = rows.filter(pmod(xxhash64("id", lit(settings.seed)), lit(stride)) == 0)
    projected = sample.mapInArrow(
        partial(_project, projection), "id long, point array<double>"
    )
    points = _matrix(
        projected.orderBy("id").limit(settings.sample_rows).toArrow()["point"],
        settings.projections,
    )
    return KdTree(
        points,
        min(
            depth_for(n_rows, settings.task_rows),
            depth_for(len(points), _SAMPLE_ROWS_PER_CELL),
        ),
    )


def _splits_per_cell(df: DataFrame, tree: KdTree, rows_per_split: int) -> Column:
    """Return the number of splits needed for each row's cell. The sample size bounds the number of cells collected."""
    sizes = dict(df.groupBy("cell").count().collect())
    splits = [
        math.ceil(sizes.get(cell, 0) / rows_per_split) for cell in range(tree.leaves)
    ]
    return literal(splits, "array<int>")[col("cell")]


def _assign_tiles(
    df: DataFrame,
    split_col: str,
    n_splits: Column,
    other_col: str,
    n_other_splits: Column,
) -> DataFrame:
    """Hash each row to one split on its own side and replicate it for every split on the other side."""
    assigned = df.filter(n_other_splits > 0).withColumn(
        split_col, pmod(xxhash64("id"), n_splits).cast("int")
    )
    return assigned.withColumn(other_col, explode(sequence(lit(0), n_other_splits - 1)))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(list_array), dim))
    matrix[np.arange(dim) < list_array.value_lengths().to_numpy()[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _project(
    projection: Projection, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = projection.of_rows(_matrix(batch["vector"], projection.width))
        yield pa.record_batch(
            {"id": batch["id"], "point": pa.array(list(points), pa.list_(pa.float64()))}
        )


def _place(
    projection: Projection, tree: KdTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = tree.leaf_of(
            projection.of_rows(_matrix(batch["vector"], projection.width))
        )
        yield batch.drop_columns("cell").append_column(
            "cell", pa.array(cells, pa.int32())
        )


def _route_queries(
    projection: Projection,
    tree: KdTree,
    at_home: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Route each query to its home cell if ``at_home``, otherwise to all other cells within its search radius."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROUTING_BATCH_SIZE):
            chunk = batch.slice(start, _ROUTING_BATCH_SIZE)
            queries = _matrix(chunk["vector"], projection.width)
            points = projection.of_queries(queries)
            probe_mask = tree.leaf_of(points)[:, None] == np.arange(tree.leaves)
            if not at_home:
                squared_radius = projection.reach(queries, chunk["floor"].to_numpy())
                probe_mask = ~probe_mask & (
                    tree.squared_gaps(points) <= squared_radius[:, None]
                )
            cells = pa.array(
                [np.flatnonzero(row).tolist() for row in probe_mask],
                pa.list_(pa.int32()),
            )
            yield chunk.drop_columns("cells").append_column("cells", cells)


def _search_tile(
    projection: Projection, k: int, leaf_rows: int, rows: pa.Table, queries: pa.Table
) -> pa.Table:
    if not rows.num_rows or not queries.num_rows:
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    index = LeafIndex(
        projection,
        rows["id"].to_numpy(),
        _matrix(rows["vector"], projection.width),
        k,
        leaf_rows,
    )
    query_ids = queries["id"].to_numpy()
    matches = index.search(
        query_ids,
        _matrix(queries["vector"], projection.width),
        queries["floor"].to_numpy(),
    )
    return pa.table(
        {
            "query_id": query_ids[matches.query],
            "vec_id": matches.vec_id,
            "score": matches.score,
        }
    )
