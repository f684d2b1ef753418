"""Near-duplicate detection using min-max hash LSH, exact shingle-set verification and connected components.

Candidate pairs are never fully enumerated, and bucket sizes are not capped:

1. Collapse documents with identical shingle sets into one node.
2. Compare each node with the pivot (smallest node id) of each of its buckets. This connects nearly every
   duplicate cluster, regardless of size, in linear time.
3. In buckets that still span multiple components, compare the nodes outside the largest component with
   all nodes in the bucket. This runs in tiles of bounded size, which emit only cross-component edges.

The resulting components are the same as if every pair in every bucket had been verified.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from millrace.llm.components import connected_components
from millrace.llm.frames import salted_join, evaluate_once, pack_rows, unpack_rows
from millrace.llm.minmax import MinMaxHash
from millrace.session import materialize, materialize_and_count

BLOCK_SHINGLES = 200_000

# main_blocks counts the blocks of a bucket's largest component (by shingle count); stray_blocks counts the rest.
_IS_OVERSIZED_BUCKET = "stray_blocks > 1"
_HAS_DOMINANT_COMPONENT = "main_blocks > stray_blocks"


def find_near_duplicates(
    docs: DataFrame,
    hasher: MinMaxHash = MinMaxHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (``doc_id``, ``text``).

    Shingles are word n-grams over the full text, with ASCII letters lowercased; a text with too few words
    is a single shingle. ``component_id`` is the smallest id in the connected component, and that document
    is kept. The similarity threshold is inclusive. Each tile holds two blocks of about ``block_shingles``
    shingles, which bounds task memory without affecting the result.

    Null or blank texts have no shingles and match nothing. Rows with the same id and text get the same
    result. Rows with a null id are kept and have a null component. Other columns are ignored, and empty
    input returns an empty result.
    """
    sketches = materialize(hasher.sketches(docs))
    nodes = materialize(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    members = materialize(_shared_buckets(nodes))
    candidates = docs.select("doc_id", "text").join(
        members.selectExpr("node AS doc_id").distinct(), "doc_id", "semi"
    )
    shingles = materialize(hasher.sets(candidates).withColumnRenamed("doc_id", "node"))

    components = connected_components(
        materialize(_links_to_pivots(members, shingles, hasher))
    )
    labelled = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    edges, n_edges = materialize_and_count(
        _find_cross_component_links(
            materialize(labelled), shingles, hasher, block_shingles
        ),
        "true",
    )
    if n_edges:
        components = connected_components(components.union(edges))

    assignments = nodes.join(components, "node", "left").select(
        "fingerprint", "copies", "node", "component"
    )
    joined = salted_join(
        sketches.drop("buckets"),
        assignments,
        "fingerprint",
        "copies",
        col("doc_id"),
        "left",
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "node", "doc_id"))
    is_kept = component.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return one row per id kept by ``find_near_duplicates``, plus all rows with a null id, preserving all columns.

    If several rows share a kept id, the one whose text sorts first is retained.
    """
    results = find_near_duplicates(docs, hasher).filter("doc_id IS NOT NULL")
    id_stats = results.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_ids, n_duplicate_ids = materialize_and_count(
        id_stats.filter("NOT kept OR rows > 1"), "kept"
    )
    packed = pack_rows(docs, doc_id=col("doc_id"))
    deduped = packed.join(flagged_ids, "doc_id", "left_anti").select("row")
    if n_duplicate_ids:
        duplicates = packed.join(
            flagged_ids.filter("kept"), "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduped = deduped.union(
            duplicates.agg(min_by("row", struct("row.text")).alias("row")).select("row")
        )
    return unpack_rows(deduped)


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, with the bucket's smallest node id as ``pivot``."""
    entries = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return salted_join(
        entries, materialize(buckets.filter("size > 1")), "bucket", "size", col("node")
    ).drop("size")


def _links_to_pivots(
    members: DataFrame, shingles: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    pairs = members.filter("node != pivot").select("node", "pivot").distinct()
    pivots = (
        pairs.groupBy("pivot")
        .count()
        .join(shingles.toDF("pivot", "pivot_shingles"), "pivot")
    )
    joined = salted_join(pairs, pivots, "pivot", "count", col("node")).join(
        shingles, "node"
    )
    joined = joined.withColumn(
        "shared",
        evaluate_once(size(array_intersect("shingles", "pivot_shingles")).cast("long")),
    )
    is_similar = hasher.similar(
        col("shared"), size("shingles").cast("long") + size("pivot_shingles")
    )
    return joined.filter(is_similar).select("node", "pivot")


def _find_cross_component_links(
    members: DataFrame, shingles: DataFrame, hasher: MinMaxHash, block_shingles: int
) -> DataFrame:
    """Return verified edges between components that share a bucket."""
    buckets, n_oversized = materialize_and_count(
        _find_multi_component_buckets(members, block_shingles), _IS_OVERSIZED_BUCKET
    )
    if n_oversized:
        members = _prune_unmatchable_nodes(
            members, buckets.filter(_IS_OVERSIZED_BUCKET), shingles, hasher
        )
        buckets = materialize(_find_multi_component_buckets(members, block_shingles))
    if not buckets.filter(_HAS_DOMINANT_COMPONENT).isEmpty():
        members = _merge_dominated_buckets(members, buckets)
        buckets = materialize(_find_multi_component_buckets(members, block_shingles))
    is_minor = col("component") != col("main")
    node_hash = xxhash64("node")
    n_minor = col("stray_blocks")
    n_blocks = col("stray_blocks") + col("main_blocks")
    assigned = salted_join(members, buckets, "bucket", "size", col("node")).select(
        "bucket",
        "node",
        "component",
        when(is_minor, pmod(node_hash, n_minor))
        .otherwise(n_minor + pmod(node_hash, "main_blocks"))
        .alias("block"),
        when(is_minor, n_blocks).otherwise(n_minor).alias("partners"),
    )
    tiles = assigned.join(shingles, "node").withColumn(
        "partner", explode(sequence(lit(0), col("partners") - 1))
    )
    tiles = tiles.select(
        "bucket",
        least("block", "partner").alias("first_block"),
        greatest("block", "partner").alias("second_block"),
        (col("block") <= col("partner")).alias("probes"),
        "component",
        "shingles",
    )
    grouped = tiles.groupBy("bucket", "first_block", "second_block")
    return grouped.applyInArrow(
        lambda tile: _link_tile(hasher, tile), "node long, component long"
    ).distinct()


def _find_multi_component_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return buckets that span multiple components, deduplicated by membership, with their block counts."""
    component_stats = members.groupBy("bucket", "component").agg(
        count("*").alias("size"),
        F.sum("n_shingles").alias("weight"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        bit_xor("roster").alias("roster"),
        F.sum("size").alias("size"),
        F.max(struct("weight", "component"))["component"].alias("main"),
        ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "stray_blocks"
        ),
    )
    by_membership = buckets.filter("stray_blocks > 0").groupBy(
        "roster", "size", "main", "main_blocks", "stray_blocks"
    )
    return by_membership.agg(F.min("bucket").alias("bucket")).drop("roster")


def _prune_unmatchable_nodes(
    members: DataFrame, oversized: DataFrame, shingles: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Remove nodes from oversized buckets if they have too many unique shingles to reach the threshold.

    Boilerplate can hash unrelated documents to the same bucket. A single shingle frequency count across
    the oversized buckets rules them out, which avoids comparing them pairwise in the tiles.
    """
    flagged = salted_join(
        members,
        oversized.select("bucket", "size"),
        "bucket",
        "size",
        col("node"),
        "left",
    )
    flagged = materialize(flagged.withColumn("crowded", col("size").isNotNull()))
    oversized_nodes = shingles.join(flagged.filter("crowded"), "node", "left_semi")
    by_shingle = oversized_nodes.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    with_counts = flagged.join(
        unique_shingles.groupBy("node").agg(count("*").alias("private")), "node", "left"
    )
    max_overlap = col("n_shingles") - coalesce("private", lit(0))
    can_match = 100 * max_overlap >= hasher.min_percent * col("n_shingles")
    return materialize(
        with_counts.filter(~col("crowded") | can_match).select(*members.columns)
    )


def _merge_dominated_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Merge buckets dominated by the same component, so its shingle sets are shuffled once rather than per band."""
    merged_bucket = when(expr(_HAS_DOMINANT_COMPONENT), xxhash64("main")).otherwise(
        col("bucket")
    )
    joined = salted_join(members, buckets, "bucket", "size", col("node"))
    return materialize(
        joined.select(
            merged_bucket.alias("bucket"), "node", "n_shingles", "component"
        ).distinct()
    )


def _link_tile(hasher: MinMaxHash, tile: pa.Table) -> pa.Table:
    """Intersect each probe set with every shingle set in the tile and return a spanning forest of the new edges."""
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    _, codes, frequencies = np.unique(
        shingles.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    max_overlap = np.add.reduceat(frequencies[codes] > 1, offsets, dtype=np.int64)
    components = tile["component"].to_numpy().copy()
    edges: list[tuple[int, int]] = []
    for probe in np.flatnonzero(
        tile["probes"].to_numpy() & (100 * max_overlap >= hasher.min_percent * sizes)
    ):
        src = components[probe]
        in_other_component = components != src
        if not in_other_component.any():
            break
        in_probe = np.zeros(len(frequencies), bool)
        in_probe[codes[offsets[probe] : offsets[probe] + sizes[probe]]] = True
        overlap = np.add.reduceat(in_probe[codes], offsets, dtype=np.int64)
        for dst in set(
            components[
                in_other_component & hasher.similar(overlap, sizes + sizes[probe])
            ].tolist()
        ):
            edges.append((src, dst))
            components[components == dst] = src
    edge_array = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table({"node": edge_array[:, 0], "component": edge_array[:, 1]})
