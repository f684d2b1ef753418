"""Look up and create tables by address."""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from millrace import files
from millrace.errors import MissingTableError, SchemaError, TableNotEmptyError
from millrace.functions import sql
from millrace.schema import Schema
from millrace.session import new_scratch_path
from millrace.tables.address import TableAddress, to_catalog_identifier
from millrace.tables.foreign import ForeignTable, Sink
from millrace.tables.layout import (
    BUCKET_COLUMN,
    DAY_COLUMN,
    DESTINATION,
    INGESTION_TIME,
    Layout,
)
from millrace.tables.table import LOAD_COLUMN, Table, get_storage_table_name

_RESERVED_COLUMNS = {
    LOAD_COLUMN,
    DAY_COLUMN,
    BUCKET_COLUMN,
    DESTINATION,
    INGESTION_TIME.lower(),
}


class Warehouse:
    """A set of tables stored under one root folder and registered in the session's catalog.

    Tables persist only as long as the catalog does, so production sessions need a metastore. Namespaces
    isolate warehouses that share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.namespace = namespace
        self._databases: set[str] = set()
        self._links: dict[TableAddress, str] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark), f"scratch_{uuid4().hex[:12]}")

    def sql_name(self, address: str) -> str:
        """Return the table's SQL identifier."""
        parsed_address = TableAddress.parse(address)
        return (
            self._links.get(parsed_address)
            or f"{self._database(parsed_address)}.{sql.name(to_catalog_identifier(parsed_address.table))}"
        )

    def folder(self, address: str) -> str:
        """Return the table's storage location."""
        return "/".join((self.root, *TableAddress.parse(address)))

    def exists(self, address: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(address))

    def read(self, address: str) -> DataFrame:
        """Read a table, whether or not this library created it."""
        df = self._catalog_rows(address)
        return df.drop(*_RESERVED_COLUMNS) if LOAD_COLUMN in df.columns else df

    def table(self, address: str) -> Table:
        """Open an existing table created by this library."""
        table = self.sink(address)
        if isinstance(table, ForeignTable):
            raise SchemaError(
                f"{address} is not partitioned by {LOAD_COLUMN}, so it cannot be changed in part"
            )
        return table

    def sink(self, address: str) -> Sink:
        """Open an existing table for writing, whether or not this library created it."""
        name = self.sql_name(address)
        if self.spark.catalog.tableExists(get_storage_table_name(name)):
            return Table.open(self.spark, name, self.folder(address))
        return ForeignTable(
            self.spark, name, Schema.of_table(self._catalog_rows(address).schema)
        )

    def create(
        self, address: str, schema: Schema, layout: Layout | None = None
    ) -> Table:
        """Return the table at this address, creating it if needed. An existing table is left unchanged."""
        reserved_columns = _RESERVED_COLUMNS & {name.lower() for name in schema.names}
        if reserved_columns:
            raise SchemaError(
                f"the column names {sorted(reserved_columns)} are reserved for partitions"
            )
        if layout:
            layout.check(schema)
        folder = self.folder(address)
        has_files = bool(files.children(self.spark, folder))
        if self.exists(address):
            return self.table(address)
        if has_files:
            # A new table would hide the existing rows, which consumer checkpoints still record as loaded.
            raise TableNotEmptyError(
                f"{folder} holds a table that this catalog does not know; use its metastore"
            )
        files.make_folder(self.spark, folder)
        partition_ddl = (
            f"{layout.ddl}, {LOAD_COLUMN} string" if layout else f"{LOAD_COLUMN} string"
        )
        name = self.sql_name(address)
        table_ddl = f"({schema.ddl}) USING parquet PARTITIONED BY ({partition_ddl}) LOCATION {sql.text(folder)}"
        is_new = self._define(
            address, f"CREATE TABLE {get_storage_table_name(name)} {table_ddl}"
        )
        self.define_view(address, f"SELECT * FROM {get_storage_table_name(name)}")
        return (
            Table(self.spark, name, folder, schema, layout)
            if is_new
            else self.table(address)
        )

    def define_view(self, address: str, query: str) -> bool:
        """Create a view at this address. Return False and change nothing if the address is already in use."""
        return self._define(address, f"CREATE VIEW {self.sql_name(address)} AS {query}")

    def is_view(self, address: str) -> bool:
        """Return whether an existing address refers to a read-only view."""
        name = self.sql_name(address)
        catalog = self.spark.catalog
        return (
            not catalog.tableExists(get_storage_table_name(name))
            and catalog.getTable(name).tableType == "VIEW"
        )

    def register(self, address: str, path: str, schema_ddl: str | None = None) -> None:
        """Register existing Parquet data as an external table at this address, without copying it."""
        definition = f"({schema_ddl}) USING parquet" if schema_ddl else "USING parquet"
        table_ddl = (
            f"{definition} LOCATION {sql.text(files.qualify_path(self.spark, path))}"
        )
        if not self._define(
            address, f"CREATE TABLE {self.sql_name(address)} {table_ddl}"
        ):
            raise TableNotEmptyError(f"the address {address} is taken")

    def link(self, address: str, sql_name: str) -> None:
        """Alias an address to an existing table in any of the session's catalogs, such as a remote store."""
        if not self.spark.catalog.tableExists(sql_name):
            raise MissingTableError(f"the table {sql_name} does not exist")
        self._links[TableAddress.parse(address)] = sql_name

    def position_folder(self, consumer_name: str) -> str:
        """Return the checkpoint location for the given consumer."""
        return f"{self.root}/consumer.positions/{to_catalog_identifier(consumer_name)}"

    def _define(self, address: str, statement: str) -> bool:
        """Run a CREATE statement, creating the address's database first if needed.

        Return False if the object already exists, for example because another job created it.
        """
        parsed_address = TableAddress.parse(address)
        database = self._database(parsed_address)
        if database not in self._databases:
            folder = f"{self.root}/{parsed_address.project}/{parsed_address.dataset}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {sql.text(folder)}"
            )
            self._databases.add(database)
        try:
            self.spark.sql(statement)
        except AnalysisException as error:
            if (
                error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS"
                and not self.exists(address)
            ):
                raise
            return False
        return True

    def _catalog_rows(self, address: str) -> DataFrame:
        if not self.exists(address):
            raise MissingTableError(f"the table {address} does not exist")
        return self.spark.table(self.sql_name(address))

    def _database(self, address: TableAddress) -> str:
        name_parts = filter(None, (self.namespace, address.project, address.dataset))
        return sql.name("__".join(map(to_catalog_identifier, name_parts)))
