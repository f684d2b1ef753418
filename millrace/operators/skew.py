"""Joins and aggregations that handle key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from millrace.session import create_literal_df, materialize

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_SKETCHES_PER_MERGE = 512


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most one row per key; ``how`` must be an inner or left join type.

    Lookup rows for hot keys are broadcast to avoid shuffling the skewed rows. If they exceed
    ``MAX_BROADCAST_BYTES``, they are joined from storage instead so that adaptive execution can split the
    join, which it cannot do while the lookup is an aggregate on the same keys. All other rows use a regular
    join, in which no key holds more than 1 / ``MAX_HOT_KEYS`` of the rows. Hot key detection is skipped
    when ``row_count`` is given and is at most ``hot_key_rows``.
    """
    keys = list(keys)
    hot_key_hashes = (
        []
        if row_count is not None and row_count <= hot_key_rows
        else _find_hot_key_hashes(df, keys, hot_key_rows)
    )
    if not hot_key_hashes:
        return df.join(lookup_df, keys, how)
    hot_keys_df = broadcast(
        create_literal_df(df.sparkSession, hot_key_hashes, "_hot bigint")
    )
    is_hot = xxhash64(*keys) == col("_hot")
    hot_lookup_df = materialize(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    if (
        hot_lookup_df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0]
        or 0
    ) <= MAX_BROADCAST_BYTES:
        hot_lookup_df = broadcast(hot_lookup_df)
    hot_joined_df = df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, keys, how
    )
    return hot_joined_df.unionByName(
        df.join(hot_keys_df, is_hot, "left_anti").join(lookup_df, keys, how)
    )


def aggregate_sketches(
    df: DataFrame, keys: Sequence[str], build: str, merge: str
) -> DataFrame:
    """Compute a ``row_count`` and ``sketch`` per key, using the ``build`` and ``merge`` aggregate expressions.

    A frequent key produces a partial sketch in every task. These are merged in groups first so that
    a single task does not have to read them all.
    """
    grouped = df.selectExpr(
        "*", f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS _tasks"
    ).groupBy(*keys, "_tasks")
    partial_df = grouped.agg(expr("count(1) AS row_count"), expr(f"{build} AS sketch"))
    return partial_df.groupBy(*keys).agg(
        expr("sum(row_count) AS row_count"), expr(f"{merge} AS sketch")
    )


def _find_hot_key_hashes(
    df: DataFrame, keys: list[str], hot_key_rows: int
) -> list[tuple]:
    """Collect hashes of the most frequent keys. Hashing keeps the result small regardless of key width."""
    key_counts_df = (
        df.groupBy(xxhash64(*keys).alias("_hot"))
        .count()
        .filter(f"count > {hot_key_rows}")
    )
    return [
        tuple(row)
        for row in key_counts_df.orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_hot")
        .collect()
    ]
