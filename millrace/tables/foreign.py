"""Tables created by other tools. Their existing schemas determine which rows are valid."""

import re
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace import files
from millrace.functions import sql
from millrace.schema import Schema
from millrace.session import write_and_count, materialize
from millrace.tables.table import Load, Table, align_columns, parse_partition_value

_FILE_FORMATS = ("avro", "csv", "hive", "json", "orc", "parquet", "text")
_REWRITE_SUFFIX = "-rewrite-"


@dataclass
class ForeignTable:
    """A catalog table of any format. Loads are not tracked, so replaying a batch writes duplicates."""

    spark: SparkSession
    name: str
    schema: Schema

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, df: DataFrame, load: Load | None = None) -> int:
        return self._insert(self.name, df)

    def overwrite(self, df: DataFrame) -> int:
        """Replace all rows, preserving the schema, format and partitioning. ``df`` may read from this table.

        Spark would delete a file-based table's files before writing the new ones. Such a table is instead
        written to a sibling directory and its location updated, which leaves the old files in place.
        """
        metadata = {
            key: value
            for key, value, _ in self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.name}"
            ).collect()
        }
        if metadata.get("Provider", "").lower() not in _FILE_FORMATS:
            return self._insert(self.name, materialize(df), overwrite=True)
        base_location = re.sub(
            f"{_REWRITE_SUFFIX}[0-9a-f]+$", "", metadata["Location"].rstrip("/")
        )
        location = f"{base_location}{_REWRITE_SUFFIX}{uuid4().hex}"
        staging_table = f"draft_{uuid4().hex}"
        files.make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION {sql.text(location)}"
        )
        try:
            row_count = self._insert(staging_table, df)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")
        self._point_to(
            location,
            "# Partition Information" in metadata and "Partition Provider" in metadata,
        )
        return row_count

    def _insert(self, table_name: str, df: DataFrame, overwrite: bool = False) -> int:
        aligned_df = align_columns(df, self.schema.spark_type)
        row_count = write_and_count(
            aligned_df,
            lambda output_df: output_df.write.insertInto(table_name, overwrite),
        )
        self.spark.catalog.refreshTable(table_name)
        return row_count

    def _point_to(self, location: str, has_partitions: bool) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {sql.text(location)}")
        if has_partitions:
            for (path,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect():
                partition_spec = (
                    f"{sql.name(segment.partition('=')[0])} = {sql.text(parse_partition_value(segment))}"
                    for segment in path.split("/")
                )
                files.make_folder(self.spark, f"{location}/{path}")
                alter_clause = f"PARTITION ({', '.join(partition_spec)}) SET LOCATION {sql.text(f'{location}/{path}')}"
                self.spark.sql(f"ALTER TABLE {self.name} {alter_clause}")
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)


# Any table that a job can append to or overwrite.
Sink = Table | ForeignTable
