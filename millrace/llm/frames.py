"""DataFrame utilities that are robust to key skew."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
    xxhash64,
)

from millrace.session import materialize

ROWS_PER_SALT = 256
MAX_SALTS = 16_384
MAX_SALTED_KEYS = 10_000


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct and add working columns, avoiding collisions with input column names."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the rows nested by ``pack_rows`` and add result columns, replacing input columns of the same name."""
    row = col("row")
    for name, column in result_cols.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def evaluate_once(value: Column) -> Column:
    """Wrap a select expression so it is evaluated once per row: Spark never inlines a generator downstream."""
    return explode(array(value))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, which is evaluated once and never inlined.

    This works because aggregating an empty array passes the initial value straight to the finish function.
    """
    return aggregate(array(), value, lambda acc, _: acc, body)


def literal(value: object, data_type: str) -> Column:
    """Build a nested literal. It is sent to the JVM as one JSON string, which the optimizer constant-folds."""
    return from_json(
        lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), data_type
    )


def literal_table(spark: SparkSession, rows: Sequence[dict], columns: str) -> DataFrame:
    """Build a DataFrame of literal rows entirely in the JVM. ``columns`` is a schema like ``a: int, b: string``."""
    return spark.range(1, numPartitions=1).select(
        inline(literal(rows, f"array<struct<{columns}>>"))
    )


def digest(text: Column) -> Column:
    """Hash text of any length to 16 bytes. Null maps to a distinct value, so joins on the digest are null-safe."""
    return coalesce(unhex(substring(sha2(text, 256), 1, 32)), lit(b""))


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    size: str,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``groups`` (one row per key), salting skewed keys to spread them across tasks.

    ``size`` names the row count column of ``groups``, and ``salt_by`` distinguishes rows within a group.
    ``key`` must have bounded width so that the ``MAX_SALTED_KEYS`` most frequent keys are safe to
    broadcast. Any other key holds at most ``1 / MAX_SALTED_KEYS`` of the rows. ``groups`` is read
    twice. ``how`` must be an inner or left join.
    """
    num_salts = greatest(lit(1), least(ceil(col(size) / ROWS_PER_SALT), lit(MAX_SALTS)))
    skewed_keys = (
        groups.filter(col(size) > ROWS_PER_SALT)
        .orderBy(desc(size), key)
        .limit(MAX_SALTED_KEYS)
    )
    salted_rows = (
        rows.join(
            broadcast(skewed_keys.select(key, num_salts.alias("_salts"))), key, "left"
        )
        .withColumn("_salt", coalesce(pmod(xxhash64(salt_by), "_salts"), lit(0)))
        .drop("_salts")
    )
    replicated_groups = groups.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_groups, [key, "_salt"], how).drop("_salt")


def join_without_sort(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow lookup table with a shuffle hash join, which avoids sorting the rows.

    The lookup table grows with the corpus and compresses so well that a small file size does not justify a broadcast.
    """
    return rows.join(lookup.hint("shuffle_hash"), key, how)


def with_running_sum(
    rows: DataFrame, name: str, value: str, key: str, order: Sequence[Column]
) -> DataFrame:
    """Add an inclusive running sum of ``value`` for each ``key``, which must not be null.

    Rows are range-partitioned and each partition is summed independently, so only one subtotal per partition
    and key is combined in a single task. Range boundaries are sampled, so the partitions are materialized before use.
    """
    ranges = materialize(
        rows.repartitionByRange(col(key), *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    totals = ranges.groupBy(key, "_range").agg(F.sum(value).alias("_total"))
    offset_window = (
        Window.partitionBy(key)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        key,
        "_range",
        coalesce(F.sum("_total").over(offset_window), lit(0)).alias("_start"),
    )
    sum_window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summed = ranges.join(offsets, [key, "_range"]).withColumn(
        name, col("_start") + F.sum(value).over(sum_window)
    )
    return summed.drop("_range", "_start")
