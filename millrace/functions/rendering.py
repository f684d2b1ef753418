"""Serialize typed values as JSON documents or schemaless VARIANT values."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions import sql, times

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": _TIMESTAMP_FORMAT + "'Z'",
    "timeZone": "UTC",
}

# Characters that could terminate a script, tag or attribute when a document is embedded in markup.
_MARKUP_CHARS = "&'<=>\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def to_json_line(row: str, keep_nulls: bool = False) -> str:
    """Serialize a struct as one JSON line, with microsecond timestamps, base64 bytes and, by default, no null fields."""
    options = _JSON_OPTIONS | {"ignoreNullFields": str(not keep_nulls).lower()}
    return f"to_json({row}, map({', '.join(sql.string_literals(option) for option in options.items())}))"


def escape_markup(document: str) -> str:
    """Escape markup characters in a JSON document and normalize hex escapes to lowercase."""
    # Control characters never appear unescaped in JSON, so one is a safe placeholder for escaped backslashes.
    backslash = sql.text("\\\\")
    placeholder = "chr(1)"
    escaped = f"replace({document}, {backslash}, {placeholder})"
    for code in range(0x20):
        if f"{code:X}" != f"{code:x}":
            escaped = f"replace({escaped}, {_hex_escape(f'{code:04X}')}, {_hex_escape(f'{code:04x}')})"
    for char in _MARKUP_CHARS:
        escaped = (
            f"replace({escaped}, {sql.text(char)}, {_hex_escape(f'{ord(char):04x}')})"
        )
    # These substring searches are several times faster than a single regex.
    needs_escaping = " OR ".join(
        f"contains({document}, {substring})"
        for substring in (_hex_escape(""), *map(sql.text, _MARKUP_CHARS))
    )
    return f"if({needs_escaping}, replace({escaped}, {placeholder}, {backslash}), {document})"


def contains_non_finite(value: str, data_type: DataType) -> str | None:
    """Build a check for NaN or infinity, which JSON cannot represent. Return None if the type cannot contain them."""
    match data_type:
        case DoubleType() | FloatType():
            # NaN sorts above infinity.
            return f"coalesce(abs({value}) >= double('infinity'), false)"
        case StructType():
            predicates = (
                contains_non_finite(f"{value}.{sql.name(field.name)}", field.dataType)
                for field in data_type
            )
            return " OR ".join(filter(None, predicates)) or None
        case ArrayType():
            predicate = contains_non_finite("_item", data_type.elementType)
            return (
                predicate and f"coalesce(exists({value}, _item -> {predicate}), false)"
            )
        case MapType():
            return contains_non_finite(
                f"map_values({value})", ArrayType(data_type.valueType)
            )
    return None


def to_schemaless(value: str, data_type: DataType) -> str:
    """Convert a typed value to a VARIANT, dropping null fields. Decimals, bytes, dates and times become strings."""
    match data_type:
        case StructType():
            members = (
                f"{sql.text(field.name)}, {to_schemaless(f'{value}.{sql.name(field.name)}', field.dataType)}"
                for field in data_type
            )
            non_null_members = f"map_filter(map({', '.join(members)}), (_key, _member) -> _member IS NOT NULL)"
            return f"if({value} IS NULL, NULL, to_variant_object({non_null_members}))"
        case ArrayType():
            return f"to_variant_object(transform({value}, _item -> {to_schemaless('_item', data_type.elementType)}))"
        case MapType():
            member = to_schemaless("_item", data_type.valueType)
            return f"to_variant_object(transform_values({value}, (_key, _item) -> {member}))"
    return f"cast({_render_scalar(value, data_type)} AS variant)"


def flatten_schemaless(
    variant: str,
    data_type: DataType,
    keys: Sequence[str] = (),
    position: str = "int(NULL)",
) -> str:
    """Flatten ``to_schemaless`` output into an array of scalars, including nulls, each with its path and array index.

    Floating-point numbers are stored in ``value_number`` and all other values in ``value_text``.
    """
    match data_type:
        case StructType():
            fields_ddl = ", ".join(
                f"{sql.name(field.name)}: variant" for field in data_type
            )
            members = (
                flatten_schemaless(
                    f"_members.{sql.name(field.name)}",
                    field.dataType,
                    [*keys, field.name],
                    position,
                )
                for field in data_type
            )
            return sql.bind(
                "_members",
                f"cast({variant} AS struct<{fields_ddl}>)",
                f"concat({', '.join(members)})",
            )
        case ArrayType():
            element = flatten_schemaless("_item", data_type.elementType, keys, "_place")
            elements = f"transform(cast({variant} AS array<variant>), (_item, _place) -> {element})"
            return f"coalesce(flatten({elements}), array())"
        case DoubleType() | FloatType():
            text = "string(NULL)"
            number = f"double({variant})"
        case _:
            text = f"string({variant})"
            number = "double(NULL)"
    leaf = {
        "path": sql.text(".".join(keys)),
        "position": position,
        "value_text": text,
        "value_number": number,
    }
    return f"array({sql.struct(leaf)})"


def _render_scalar(value: str, data_type: DataType) -> str:
    match data_type:
        case BinaryType():
            return rf"replace(base64({value}), '\r\n')"
        case DateType() | DecimalType():
            # Unlike cast, try_cast never formats a decimal in scientific notation.
            return f"try_cast({value} AS string)"
        case TimestampNTZType():
            return times.format_wall_clock(value)
        case TimestampType():
            return f"concat({times.format_wall_clock(times.to_utc_wall_clock(value))}, 'Z')"
    return value


def _hex_escape(digits: str) -> str:
    return sql.text("\\u" + digits)
