"""Small synthetic corpora and pure-Python reference implementations shared across tests."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n",
    "one",
    "One  two\tTHREE four",
    "École ÉCOLE école İstanbul Kelvin ΟΔΟΣ straße",
    "no\u00a0break\u2003here\x1cat\x85all",
    "😀 👨‍👩‍👧 漢字かな 한국어 e\u0301 \x00nul",
]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words):
    """Generate a reproducible string of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def table(spark, rows, schema_ddl):
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(3)


def documents(spark, rows):
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df, *column_names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("row", "_salt", "_salts", "count", *column_names)
        }
    )


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()), key=repr
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def sample_rows(samples_dir, table_name, *columns, scale="sf0.01"):
    rows = pq.read_table(
        samples_dir / scale / f"{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row[column] for column in columns) for row in rows]
