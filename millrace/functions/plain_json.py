"""Fast path for JSON that already conforms to its schema.

Most messages are valid and conventionally formatted. A single regex derived from the schema identifies
them, and Spark's built-in JSON reader converts them several times faster than the per-field rules
in ``coercion``. False negatives are safe: input that does not match is not necessarily invalid,
and falls back to the slow path.
"""

import json
import re

from pyspark.sql.types import (
    ByteType,
    DecimalType,
    IntegerType,
    IntegralType,
    ShortType,
)

from millrace.functions import sql
from millrace.schema import Field, Schema

_SPACE = r"[ \t\r\n]*"
_UNESCAPED = r'[^"\\\x00-\x1f]*'
_STRING = rf'"(?>{_UNESCAPED})(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"'
_INTEGER = "(?:-?[1-9][0-9]{0,17}+|0)"
_NUMBER = rf"(?:{_INTEGER}|-0(?=\.))(?:\.[0-9]{{1,20}}+)?"
# Matches every valid date from 1900 to 2099, except leap days.
_MONTH_DAY = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_DATE = f"(?:19|20)[0-9][0-9]-(?:{_MONTH_DAY})"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6}+)?"

# For each declared type, the formats that Spark's JSON reader and the coercion rules convert identically.
_TYPE_PATTERNS = {
    "BOOLEAN": "true|false",
    "BYTES": '"(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"',
    "DATE": f'"{_DATE}"',
    "DATETIME": f'"{_DATE}[T ]{_TIME}"',
    "FLOAT": _NUMBER,
    "INTEGER": f'{_INTEGER}|"{_INTEGER}"',
    "NUMERIC": f'{_NUMBER}|"{_NUMBER}"',
    "STRING": f"{_STRING}|{_INTEGER}",
    "TIME": f'"{_TIME}"',
    "TIMESTAMP": f'"{_DATE}[T ]{_TIME}(?:Z|[+-](?:0[0-9]|1[0-4]):[0-5][0-9])?"',
}

# Number of digits guaranteed to fit in each narrow integer type.
_SAFE_DIGITS = {ByteType(): 2, ShortType(): 4, IntegerType(): 9}

# Stay below the string length limit of Spark's JSON reader.
_MAX_BYTES = 16_000_000


def matches_schema(text: str, schema: Schema) -> str:
    """Return true only for valid JSON that has no schema violations and that ``read`` converts exactly."""
    pattern = _SPACE + _object(schema) + _SPACE
    return f"(octet_length({text}) < {_MAX_BYTES} AND {sql.matches(text, pattern)})"


def read(text: str, schema: Schema) -> str:
    """Parse JSON that satisfies ``matches_schema`` into a typed record."""
    options = "map('timeZone', 'UTC', 'columnNameOfCorruptRecord', '')"
    parsed = f"from_json({text}, {sql.text(_relaxed_read_type(schema))}, {options})"
    return sql.bind("_loose", parsed, _finalize_record("_loose", schema))


def _object(schema: Schema) -> str:
    required = "".join(_member_lookahead(field) for field in schema if field.required)
    members = "|".join(
        f"{_key_pattern(field)} ?(?:{_value(field)})" for field in schema
    )
    return rf'\{{{required}(?:{_SPACE}(?:{members})(?:,(?={_SPACE}")|(?={_SPACE}\}})))*+{_SPACE}\}}'


def _value(field: Field) -> str:
    pattern = _object(field.fields) if field.fields else _value_pattern(field)
    if field.repeated:
        pattern = rf"\[(?:{_SPACE}(?:{pattern})(?:,(?!{_SPACE}\])|(?={_SPACE}\])))*+{_SPACE}\]"
    return pattern if field.required else f"{pattern}|null"


def _value_pattern(field: Field) -> str:
    """Return a scalar field's regex, limiting integer digits so narrow numeric types cannot overflow even if rounded."""
    match field.stored_as:
        case IntegralType():
            max_digits = _SAFE_DIGITS[field.stored_as]
        case DecimalType(precision=precision, scale=scale):
            max_digits = precision - scale - 1
        case _:
            return _TYPE_PATTERNS[field.type]
    return f'(?!"?-?[0-9]{{{max_digits + 1}}})(?:{_TYPE_PATTERNS[field.type]})'


def _key_pattern(field: Field) -> str:
    return re.escape(json.dumps(field.name, ensure_ascii=False)) + ":"


def _member_lookahead(field: Field) -> str:
    """Build a lookahead for a key in the current object, skipping strings and objects nested one level deep."""
    skip_pattern = rf'{_STRING}|[^"{{}}]+'
    return rf"(?=(?:(?!{_key_pattern(field)})(?:{skip_pattern}|\{{(?:{skip_pattern})*+\}}))*+{_key_pattern(field)})"


def _relaxed_read_type(schema: Schema) -> str:
    """Build the read schema. Integers are read as strings and cast later, since the reader rejects quoted integers."""

    def get_read_type(field: Field) -> str:
        if field.fields:
            item_type = _relaxed_read_type(field.fields)
        else:
            item_type = (
                "string" if field.type == "INTEGER" else field.item_type.simpleString()
            )
        return f"array<{item_type}>" if field.repeated else item_type

    return (
        "struct<"
        + ", ".join(
            f"{sql.name(field.name)}: {get_read_type(field)}" for field in schema
        )
        + ">"
    )


def _finalize_record(record: str, schema: Schema) -> str:
    """Cast a parsed record's integer fields to their declared types and replace null arrays with empty ones."""

    def finalize_value(value: str, field: Field) -> str:
        if field.fields:
            return f"if({value} IS NULL, NULL, {_finalize_record(value, field.fields)})"
        return (
            f"cast({value} AS {field.item_type.simpleString()})"
            if field.type == "INTEGER"
            else value
        )

    def finalize_field(field: Field) -> str:
        value = f"{record}.{sql.name(field.name)}"
        if field.repeated:
            return f"coalesce(transform({value}, _item -> {finalize_value('_item', field)}), array())"
        return finalize_value(value, field)

    return sql.struct({field.name: finalize_field(field) for field in schema})
