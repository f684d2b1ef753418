"""Idempotent table updates: upserts, inserts of missing keys and backfills."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.errors import OptionError
from millrace.functions import sql
from millrace.operators.skew import join_lookup
from millrace.session import cached
from millrace.tables.layout import ByDay
from millrace.tables.table import Load, Partition, Table


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], last: bool = True
) -> DataFrame:
    """Return the last or first row per key, ordered by the SQL expressions in ``order_by``.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    row_struct = f"struct({', '.join(map(sql.name, df.columns))})"
    agg_expr = f"{'max_by' if last else 'min_by'}({row_struct}, struct({', '.join(order_by)})) AS picked"
    return df.groupBy(*keys).agg(expr(agg_expr)).select("picked.*")


def merge(
    table: Table,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    load: Load | None = None,
) -> int:
    """Write ``merge_fn(existing_df, changes_df)``, reading and rewriting only the affected partitions."""
    with cached(changes_df):
        return table.rewrite(
            find_affected_partitions(table, changes_df),
            lambda existing_df: merge_fn(existing_df, changes_df),
            load,
        )


def find_affected_partitions(table: Table, df: DataFrame) -> list[Partition]:
    """Return the existing partitions for the days or buckets present in ``df``."""
    if table.layout is None:
        return table.partitions()
    partition_values = (
        df.selectExpr(table.layout.value(table.schema)).distinct().collect()
    )
    return table.partitions([value for (value,) in partition_values])


def upsert(
    table: Table, updates_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> int:
    """Upsert the latest update per key, replacing all rows with that key. Other rows, even duplicates, are kept."""
    _require_partitioning_by_keys(table, keys)

    def apply_updates(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
        return latest_df.unionByName(
            join_lookup(existing_df, latest_df.select(*keys), keys, "left_anti")
        )

    latest_df = deduplicate_by_key(updates_df, keys, order_by).selectExpr(
        *table.schema.quoted_names
    )
    return merge(table, latest_df, apply_updates)


def insert_missing(
    table: Table, source_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> int:
    """Append the first source row for each key not yet in the table. Only the table's key columns are read."""
    deduplicated_df = deduplicate_by_key(source_df, keys, order_by, last=False)
    new_df = deduplicated_df.join(
        table.read().select(*keys).distinct(), list(keys), "left_anti"
    )
    return table.append(new_df.selectExpr(*table.schema.quoted_names))


def overwrite_day_partitions(
    table: Table, df: DataFrame, first: date, last: date
) -> int:
    """Overwrite the day partitions from ``first`` to ``last``, inclusive, with the rows of ``df`` in that range.

    Days with no new rows end up empty. No other partition is read or written.
    """
    if not isinstance(table.layout, ByDay):
        raise OptionError(f"{table.name} is not partitioned by day")
    if first > last:
        raise OptionError(f"the range from {first} to {last} holds no day")
    old_partitions = [
        part
        for part in table.partitions()
        if part.slot and first.isoformat() <= part.slot <= last.isoformat()
    ]
    return table.replace(
        old_partitions,
        df.filter(
            f"{table.layout.value(table.schema)} BETWEEN DATE'{first}' AND DATE'{last}'"
        ),
    )


def _require_partitioning_by_keys(table: Table, keys: Sequence[str]) -> None:
    """Check that the keys determine the partition; otherwise a merge would miss older versions of a key."""
    if table.layout and not set(table.layout.sources) <= set(keys):
        raise OptionError(
            f"{table.name} is partitioned by {table.layout.sources}, which {keys} do not determine"
        )
