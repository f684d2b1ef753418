"""Erase accounts from a table and from dead letters, whose raw payloads would otherwise retain their data.

Only partitions containing matching rows are rewritten, and an interrupted run is safe to retry. Replaced
files are deleted if the same table handle wrote them. All others are reported, and the erasure is
complete only once the storage owner has deleted them.
"""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from millrace.functions import sql
from millrace.operators.skew import join_lookup
from millrace.session import materialize_and_count
from millrace.tables.table import LOAD_COLUMN, Partition, Table

_ROW_LOCATION = "struct(_metadata.file_path, _metadata.row_index) AS _place"


class ErasureResult(NamedTuple):
    """The number of deleted rows, and the unreferenced folders that may still contain them or earlier copies."""

    rows: int
    folders_to_remove: list[str]


def erase_rows(table: Table, column: str, accounts_df: DataFrame) -> ErasureResult:
    """Delete rows whose ``column`` value appears in the single-column ``accounts_df``. Nulls never match."""
    return _erase(table, f"array({sql.name(column)})", accounts_df.toDF("_account"))


def erase_mentions(
    table: Table, key: str, columns: list[str], accounts_df: DataFrame
) -> ErasureResult:
    """Delete rows that mention an account in any of the given string or binary columns.

    A mention is ``key`` followed by colons, spaces, backslashes or quotes, then the full id as a decimal
    integer. Payloads are not parsed, so truncated, wrapped and batched payloads also match.
    """
    pattern = sql.text(rf"""{re.escape(key)}[: \\'"]++(-?[0-9]++)""")
    text_exprs = (
        f"coalesce({sql.decode_utf8(sql.name(column))}, '')" for column in columns
    )
    extracted_ids = ", ".join(
        f"regexp_extract_all({text_expr}, {pattern}, 1)" for text_expr in text_exprs
    )
    string_ids_df = accounts_df.toDF("_account").selectExpr(
        "string(_account) AS _account"
    )
    return _erase(table, f"array_distinct(concat({extracted_ids}))", string_ids_df)


def _erase(table: Table, accounts_expr: str, accounts_df: DataFrame) -> ErasureResult:
    partition_expr = (
        f"string({table.layout.column if table.layout else 'NULL'}) AS _slot"
    )
    refs_df = table.scan(table.partitions()).selectExpr(
        LOAD_COLUMN, partition_expr, _ROW_LOCATION, f"{accounts_expr} AS _accounts"
    )
    refs_df = refs_df.selectExpr(
        "* EXCEPT (_accounts)", "explode(_accounts) AS _account"
    )
    matched_df = (
        join_lookup(refs_df, accounts_df.distinct(), ["_account"], "left_semi")
        .drop("_account")
        .distinct()
    )
    matched_df, erased_count = materialize_and_count(matched_df, "true")
    if erased_count:
        partitions = [
            Partition(*row)
            for row in matched_df.select(LOAD_COLUMN, "_slot").distinct().collect()
        ]
        df = table.scan(partitions).selectExpr("*", _ROW_LOCATION)
        table.replace(
            partitions,
            df.join(matched_df.select("_place"), "_place", "left_anti").drop(
                "_place", LOAD_COLUMN
            ),
        )
    return ErasureResult(erased_count, table.discard_own_unused_folders())
