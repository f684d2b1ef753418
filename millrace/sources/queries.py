"""Read rows from a table or a user-supplied SQL query."""

import re
import threading
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame

from millrace.errors import OptionError
from millrace.functions import sql
from millrace.tables.address import ADDRESS_PATTERN
from millrace.tables.warehouse import Warehouse

# Table addresses are registered as temp views only during query analysis. Lock because views are session-scoped.
_views_lock = threading.Lock()


@dataclass(frozen=True)
class ReadOptions:
    """The table or query to read. ``query`` takes precedence over ``table``.

    Queries use Spark SQL and may also reference a table by its address in backticks. Legacy SQL is
    rejected because Spark would interpret some queries differently, e.g. treating a comma as a join.
    """

    table: str | None = None
    query: str | None = None
    use_legacy_sql: bool = False

    def __post_init__(self) -> None:
        if self.table is None and self.query is None:
            raise OptionError("give a table or a query to read")
        if self.query is not None and self.use_legacy_sql:
            raise OptionError(
                "legacy SQL is not supported; write the query in Spark SQL, with addresses in backticks"
            )


def read_rows(warehouse: Warehouse, options: ReadOptions) -> DataFrame:
    """Read the configured table or query. Filters and projections on the result are pushed down to the scan."""
    if options.query is None:
        return warehouse.read(options.table)
    addresses = {
        match.group(1) for match in re.finditer(f"`({ADDRESS_PATTERN})`", options.query)
    }
    with _views_lock, ExitStack() as stack:
        for address in filter(warehouse.exists, addresses):
            warehouse.read(address).createTempView(sql.name(address))
            stack.callback(warehouse.spark.catalog.dropTempView, address)
        return warehouse.spark.sql(options.query)
