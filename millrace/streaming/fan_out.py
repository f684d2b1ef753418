"""Multi-table ingestion: parent/child tables and content-based routing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.errors import SchemaError
from millrace.functions import sql
from millrace.operators.conform import OK, accepted, conform
from millrace.operators.dead_letters import add_failure_details, ingest_dead_letter_expr
from millrace.operators.envelopes import wrap_messages
from millrace.operators.routing import Route
from millrace.schema import Schema
from millrace.session import run_concurrently
from millrace.streaming.consumer import Consumer, StreamJob
from millrace.streaming.ingest import (
    DEAD_LETTERS,
    MESSAGE_ID,
    POSITION,
    TARGET,
    make_dead_letter_writer,
    classify_envelopes,
)
from millrace.tables.foreign import Sink
from millrace.tables.layout import DESTINATION, ByDestination
from millrace.tables.table import Load, Partition
from millrace.tables.warehouse import Warehouse

PARENTS = "parents"
CHILDREN = "children"

UNROUTABLE_ERROR = (
    "a value that names the row's table is missing, or is not 1 to 40 of a-z, 0-9 and _"
)


def start_parent_child_ingest(
    messages: DataFrame,
    consumer: Consumer,
    warehouse: Warehouse,
    schema: Schema,
    dead_letters: Sink,
    *,
    parent_table: str,
    child_table: str,
    list_field: str,
    parent_key: str,
) -> StreamJob:
    """Explode each message's ``list_field`` into a child table and write its other fields to a parent table.

    Child rows reference their parent by message id and ``parent_key``. A message with a schema violation
    at any depth is written to neither table. Both tables are created if needed.
    """
    array_field = schema.get(list_field)
    key_field = schema.get(parent_key)
    if not (key_field and array_field and array_field.repeated and array_field.fields):
        raise SchemaError(
            f"the schema needs a field {parent_key} and a repeated record {list_field}"
        )
    parents = warehouse.create(
        parent_table, Schema.of(MESSAGE_ID, *schema.without(list_field))
    )
    children = warehouse.create(
        child_table, Schema.of(MESSAGE_ID, key_field, POSITION, *array_field.fields)
    )
    join_keys = (MESSAGE_ID.name, sql.name(parent_key))

    def write_parents(batch: DataFrame, load: Load) -> int:
        return parents.append(accepted(batch, MESSAGE_ID.name).drop(list_field), load)

    def write_children(batch: DataFrame, load: Load) -> int:
        explode_expr = (
            f"posexplode({sql.name(list_field)}) AS ({POSITION.name}, _child)"
        )
        children_df = (
            accepted(batch, MESSAGE_ID.name)
            .selectExpr(*join_keys, explode_expr)
            .selectExpr(*join_keys, POSITION.name, "_child.*")
        )
        return children.append(children_df, load)

    classified_df = classify_envelopes(
        wrap_messages(messages), schema, MESSAGE_ID.name, "letter"
    )
    outputs = {
        PARENTS: write_parents,
        CHILDREN: write_children,
        DEAD_LETTERS: make_dead_letter_writer(dead_letters),
    }
    return StreamJob(classified_df, consumer, outputs)


class RoutedTables:
    """A route's destinations. Each is a view over its partitions of ``<table>_routed``, created on first use."""

    def __init__(self, warehouse: Warehouse, route: Route, schema: Schema):
        self.warehouse = warehouse
        self.route = route
        self.schema = schema
        self.table = warehouse.create(f"{route.table}_routed", schema, ByDestination())
        self._known: set[str] = set()

    def write(self, batch: DataFrame, load: Load) -> int:
        """Write all destinations in one pass and register their partitions in one statement.

        Rebalancing produces one file for a low-volume destination and splits a skewed one across tasks.
        """
        row_count = self.table.append(
            accepted(batch, DESTINATION).hint("rebalance", DESTINATION), load
        )
        new_addresses = {
            partition.slot for partition in self.table.partitions_of(load)
        } - self._known
        run_concurrently(
            self.warehouse.spark,
            lambda address: self._open(address, load),
            new_addresses,
        )
        return row_count

    def read(self) -> DataFrame:
        """Read all routed rows in one scan, with each row's table address in ``DESTINATION``."""
        return self.table.read_with_slot()

    def _open(self, address: str, load: Load) -> None:
        """Create a destination's view. If a physical table already exists at the address, copy each load into it."""
        columns = ", ".join(self.schema.quoted_names)
        predicate = f"{DESTINATION} = {sql.text(address)}"
        is_new = self.warehouse.define_view(
            address, f"SELECT {columns} FROM {self.table.name} WHERE {predicate}"
        )
        if is_new or self.warehouse.is_view(address):
            self._known.add(address)
        else:
            self.warehouse.sink(address).append(
                self.table.read_partitions([Partition(str(load), address)]), load
            )


def start_routing_ingest(
    messages: DataFrame,
    consumer: Consumer,
    destinations: RoutedTables,
    dead_letters: Sink,
) -> StreamJob:
    """Route each row to a table based on its field values. Unroutable rows go to the dead-letter table."""
    schema = destinations.schema
    validated_df = conform(wrap_messages(messages), schema)
    routed_df = validated_df.withColumn(
        DESTINATION, expr(destinations.route.destination("record", schema))
    )
    is_unroutable = f"outcome = '{OK}' AND {DESTINATION} IS NULL"
    flagged_df = routed_df.withColumns(
        {
            "outcome": expr(f"if({is_unroutable}, 'unroutable', outcome)"),
            "error_message": expr(
                f"if({is_unroutable}, {sql.text(UNROUTABLE_ERROR)}, NULL)"
            ),
        }
    )
    classified_df = add_failure_details(flagged_df, schema).selectExpr(
        "outcome", "record", DESTINATION, f"{ingest_dead_letter_expr()} AS letter"
    )
    return StreamJob(
        classified_df,
        consumer,
        {
            TARGET: destinations.write,
            DEAD_LETTERS: make_dead_letter_writer(dead_letters),
        },
    )
