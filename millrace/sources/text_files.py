"""Read and write directories of line-delimited text files: JSON documents and error logs."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.json_text import BYTE_ORDER_MARK
from millrace.operators.error_log import IS_LOGGABLE, encode_entries
from millrace.session import write_and_count

# The lower 33 bits of this ID hold the row number within the partition.
_FIRST_IN_FILE = f"monotonically_increasing_id() & {2**33 - 1} = 0"


class LogCounts(NamedTuple):
    """Counts of entries written and of envelopes skipped for a missing error message or original record."""

    entries: int
    unloggable: int


def read_lines(spark: SparkSession, path: str, separator: str = "\n") -> DataFrame:
    """Read one row per line, with ``file_name``, ``line_text`` and a ``line_id`` that increases within each file.

    Lines are split only on ``separator``, so an embedded carriage return does not split a record.
    """
    return spark.read.text(
        path, lineSep=separator, recursiveFileLookup=True
    ).selectExpr(
        "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS place) AS line_id",
        "_metadata.file_path AS file_name",
        "make_valid_utf8(value) AS line_text",
    )


def write_lines(
    lines: DataFrame, path: str, shards: int | None = None, separator: str = "\n"
) -> int:
    """Write a single-column DataFrame losslessly to a new directory and return the line count.

    ``shards`` sets the number of output files. Upstream stages stay parallel even with a single shard.
    """
    lines = lines.toDF("line")
    if shards:
        lines = lines.repartition(shards)
    # Readers strip one byte-order mark (BOM) from the start of a file, so add another if the first line starts with one.
    bom_prefix_expr = f"if({_FIRST_IN_FILE} AND startswith(line, '{BYTE_ORDER_MARK}'), '{BYTE_ORDER_MARK}', '')"
    escaped_df = lines.selectExpr(f"concat({bom_prefix_expr}, line) AS line")
    return write_and_count(
        escaped_df, lambda df: df.write.text(path, lineSep=separator)
    )


def write_error_log(
    envelopes: DataFrame, path: str, shards: int | None = 1
) -> LogCounts:
    """Write failed envelopes to an error log: one file by default, or one per task with ``shards=None``."""
    entry_count = write_lines(encode_entries(envelopes), path, shards)
    return LogCounts(entry_count, envelopes.filter(f"NOT ({IS_LOGGABLE})").count())
