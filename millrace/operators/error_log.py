"""Encode and decode error logs: one JSON line with ``message``, ``stacktrace`` and ``data`` per failure."""

from pyspark.sql import DataFrame

from millrace.functions import json_text, rendering, sql
from millrace.operators.parsing import parse_texts

ENTRY_KEYS = ("message", "stacktrace", "data")

# The stack trace is the only nullable field of an entry.
IS_LOGGABLE = "error_message IS NOT NULL AND original IS NOT NULL"


def encode_entries(envelopes: DataFrame) -> DataFrame:
    """Serialize each loggable envelope to ``line_text``. The original may be a string or a row."""
    entry = sql.struct(
        dict(zip(ENTRY_KEYS, ("error_message", "stacktrace", "original"), strict=True))
    )
    return envelopes.filter(IS_LOGGABLE).selectExpr(
        f"{rendering.to_json_line(entry, keep_nulls=True)} AS line_text"
    )


def decode_entries(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into log entries. Invalid lines are retained and never fail the job.

    Adds ``key_count`` and ``valid``. Valid lines also get ``message``, ``stacktrace``, ``data_kind``
    and either ``data_text`` (for string data) or ``data_json`` (for any other type).
    """
    fields_ddl = ", ".join(f"{key}: variant" for key in ENTRY_KEYS)
    parsed_df = parse_texts(lines, "line_text").selectExpr(
        "* EXCEPT (row)",
        f"{json_text.keys('row')} AS _keys",
        f"try_cast(row AS struct<{fields_ddl}>) AS _entry",
    )
    is_valid = f"""coalesce(forall(_keys, _key -> _key IN ({sql.string_literals(ENTRY_KEYS)})), false)
        AND {json_text.kind("_entry.message")} = 'string'
        AND {json_text.kind("_entry.stacktrace")} IN ('string', 'null')
        AND NOT {json_text.is_absent("_entry.data")}"""
    validated_df = parsed_df.selectExpr(
        "*", f"{is_valid} AS valid", f"{json_text.kind('_entry.data')} AS _kind"
    )
    message, stacktrace, data = (
        json_text.strip_tag(f"string(_entry.{key})") for key in ENTRY_KEYS
    )
    return validated_df.selectExpr(
        *map(sql.name, lines.columns),
        "array_size(_keys) AS key_count",
        "valid",
        f"if(valid, {message}, NULL) AS message",
        f"if(valid, {stacktrace}, NULL) AS stacktrace",
        "if(valid, _kind, NULL) AS data_kind",
        f"if(valid AND _kind = 'string', {data}, NULL) AS data_text",
        f"if(valid AND _kind != 'string', {json_text.render('_entry.data')}, NULL) AS data_json",
    )
