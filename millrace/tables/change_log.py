"""Merge-on-read tables for frequent small updates: changes are appended, merged by a view and compacted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.functions import sql
from millrace.schema import Schema
from millrace.tables.compaction import find_partitions_to_compact
from millrace.tables.layout import Layout
from millrace.tables.table import Load
from millrace.tables.warehouse import Warehouse


class ChangeLog:
    """A merge-on-read view at ``address`` over the table ``<address>_changes``.

    ``merge_query`` selects from ``{changes}`` and returns one row per key with the same columns. Pre-applying it
    to any subset of the changes must not alter its result, and a key's changes must share a partition value.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        address: str,
        schema: Schema,
        merge_query: str,
        layout: Layout | None = None,
    ):
        self.changes = warehouse.create(f"{address}_changes", schema, layout)
        self.name = warehouse.sql_name(address)
        self._combine = merge_query
        warehouse.define_view(address, merge_query.format(changes=self.changes.name))

    def read(self) -> DataFrame:
        return self.changes.spark.table(self.name)

    def add(self, changes: DataFrame, load: Load) -> int:
        """Append the merged changes and return their row count. Cost scales with the changes, not the table size."""
        row_count = self.changes.append(self._combined(changes), load)
        partition_values = (
            {partition.slot for partition in self.changes.partitions_of(load)}
            if self.changes.layout
            else None
        )
        if to_compact := find_partitions_to_compact(
            self.changes, self.changes.partitions(partition_values)
        ):
            self.changes.rewrite(to_compact, self._combined)
        return row_count

    def _combined(self, changes: DataFrame) -> DataFrame:
        return changes.sparkSession.sql(self._combine, changes=changes)


def open_latest_versions(
    warehouse: Warehouse,
    address: str,
    schema: Schema,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> ChangeLog:
    """Open a table of the latest record per key by the SQL expressions in ``order_by``. Stale updates are ignored."""
    latest_expr = f"max_by(struct({', '.join(schema.quoted_names)}), struct({', '.join(order_by)}))"
    prefix = f"SELECT latest.* FROM (SELECT {latest_expr} AS latest"
    suffix = f"GROUP BY {', '.join(map(sql.name, keys))})"
    query = " FROM {changes} ".join(
        part.replace("{", "{{").replace("}", "}}") for part in (prefix, suffix)
    )
    return ChangeLog(warehouse, address, schema, query)
