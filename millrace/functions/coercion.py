"""SQL expressions that coerce a parsed JSON object to a declared schema and report schema violations."""

from collections.abc import Callable

from pyspark.sql.types import NumericType

from millrace.functions import json_text, sql
from millrace.schema import SCALAR_TYPES, Field, Schema

# Violation reasons, in order of precedence when determining a rejected row's outcome.
UNKNOWN_FIELD, MISSING_REQUIRED, TYPE_MISMATCH = REASONS = (
    "unknown_field",
    "missing_required",
    "type_mismatch",
)

_TAG = f"(?:{json_text.NUMBER_TAG})?"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = _HOUR_MINUTE + r":[0-5][0-9](?:\.[0-9]{1,6})?"
_DATETIME = f"{_DATE}[T ]{_TIME}"
_BASE64 = "[A-Za-z0-9+/]*+={0,2}"


def convert_objects(
    values: str, schema: Schema, project: Callable[[str], str] = str, prefix: str = ""
) -> str:
    """Convert each VARIANT in an array to a struct of ``source``, ``violations`` and the typed ``record``.

    Non-object values yield a null record and no violations. ``project`` optionally narrows the record
    expression. Members are extracted and converted once, then reused for the record and its violations.
    """
    field_exprs = [_FieldExpressions(field, prefix + field.name) for field in schema]
    fields_ddl = ", ".join(
        f"{sql.name(expr.field.name)}: {'string' if expr.scalar else 'variant'}"
        for expr in field_exprs
    )
    unknown_keys = f"filter({json_text.keys('_object')}, _key -> _key NOT IN ({sql.string_literals(schema.names)}))"
    violations = [
        f"transform({unknown_keys}, _key -> concat({sql.text(f'{UNKNOWN_FIELD}:{prefix}')}, _key))",
        f"filter(array({', '.join(expr.own_violation() for expr in field_exprs)}), _own -> _own IS NOT NULL)",
        *(expr.inner_violations() for expr in field_exprs if expr.field.fields),
    ]
    record = sql.struct({expr.field.name: expr.typed() for expr in field_exprs})
    result_fields = {
        "source": "_object",
        "violations": f"coalesce(concat({', '.join(violations)}), array())",
        "record": f"if(_members IS NULL, NULL, {project(record)})",
    }
    converted = sql.struct({expr.field.name: expr.convert() for expr in field_exprs})
    body = sql.bind("_values", converted, sql.struct(result_fields))
    return f"transform({values}, _object -> {sql.bind('_members', f'try_cast(_object AS struct<{fields_ddl}>)', body)})"


def convert_scalar(
    type_name: str, text: str, is_quoted: str, stored_as: NumericType | None = None
) -> str:
    """Cast a scalar to its declared type, returning null if it is invalid or overflows ``stored_as``.

    ``text`` is the JSON value as text and ``is_quoted`` indicates whether it was a JSON string. Regex
    validation is needed because Spark's casts also accept values such as ``yes``, ``2024`` or ``1d``.
    """
    untagged = json_text.strip_tag(text)
    is_number = sql.matches(text, _TAG + json_text.NUMBER)
    as_double = f"try_cast({untagged} AS double)"
    cast_value = f"try_cast({untagged} AS {(stored_as or SCALAR_TYPES[type_name]).simpleString()})"
    match type_name:
        case "BOOLEAN":
            cases = {f"{text} = 'true'": "true", f"{text} = 'false'": "false"}
        case "BYTES":
            is_base64 = f"{sql.matches(text, _BASE64)} AND length({text}) % 4 = 0"
            cases = {is_base64: f"if({is_quoted}, unbase64({text}), NULL)"}
        case "DATE":
            cases = {sql.matches(text, _DATE): f"try_cast({text} AS date)"}
        case "DATETIME":
            cases = {sql.matches(text, _DATETIME): f"try_cast({text} AS timestamp_ntz)"}
        case "FLOAT":
            cases = {
                f"{is_number} AND abs({cast_value}) < double('infinity')": cast_value
            }
        case "INTEGER":
            cases = {sql.matches(text, _TAG + "-?[0-9]++"): cast_value}
        case "NUMERIC":
            # Even try_cast throws when rescaling a very large exponent, so check the magnitude first.
            cases = {
                f"{is_number} AND abs({as_double}) < 1e39": f"if(abs({as_double}) < 1e-40, 0.0, {cast_value})"
            }
        case "TIME":
            cases = {sql.matches(text, _TIME): text}
        case "TIMESTAMP":
            utc_timestamp = f"try_cast(concat(replace({text}, 'Z'), 'Z') AS timestamp)"
            local_timestamp = f"try_cast(concat(substr({text}, 1, length({text}) - 6), 'Z') AS timestamp)"
            offset = f"try_cast(substr({text}, -6) AS interval hour to minute)"
            cases = {
                sql.matches(text, _DATETIME + "Z?"): utc_timestamp,
                sql.matches(
                    text, f"{_DATETIME}[+-]{_HOUR_MINUTE}"
                ): f"{local_timestamp} - {offset}",
            }
        case _:
            is_scalar = f"{text} IS NULL OR substr({text}, 1, 1) NOT IN ('{{', '[') OR {is_quoted}"
            cases = {
                json_text.has_unexpanded_exponent(text): "NULL",
                is_scalar: untagged,
            }
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN {value}" for condition, value in cases.items()
        )
        + " END"
    )


class _FieldExpressions:
    """Conversion and validation expressions for one field, using the variables bound by ``convert_objects``."""

    def __init__(self, field: Field, path: str):
        self.field = field
        self.path = path
        self.scalar = not (field.fields or field.repeated)
        self.member = f"_members.{sql.name(field.name)}"
        self.converted = f"_values.{sql.name(field.name)}"
        self.value = f"{self.converted}.record" if field.fields else self.converted
        self.absent = (
            f"{self.member} IS NULL"
            if self.scalar
            else json_text.is_absent(self.member)
        )
        self.mismatched = f"{self.value} IS NULL"
        if field.repeated:
            self.mismatched += f" OR exists({self.value}, _item -> _item IS NULL)"

    def convert(self) -> str:
        """Convert the member to its declared type. A nested object yields a struct with its record and violations."""
        field = self.field
        if field.fields and field.repeated:
            return convert_objects(
                f"try_cast({self.member} AS array<variant>)",
                field.fields,
                prefix=f"{self.path}.",
            )
        if field.fields:
            return (
                convert_objects(
                    f"array({self.member})", field.fields, prefix=f"{self.path}."
                )
                + "[0]"
            )
        # Only JSON strings can be cast to binary, so the cast detects quoted values.
        if field.repeated:
            element = convert_scalar(
                field.type, "_text", "_bytes IS NOT NULL", field.stored_as
            )
            as_text, as_binary = (
                f"try_cast({self.member} AS array<{type_}>)"
                for type_ in ("string", "binary")
            )
            return f"zip_with({as_text}, {as_binary}, (_text, _bytes) -> {element})"
        name = sql.name(field.name)
        is_quoted = f"try_cast(_object AS struct<{name}: binary>).{name} IS NOT NULL"
        return convert_scalar(field.type, self.member, is_quoted, field.stored_as)

    def typed(self) -> str:
        if self.field.repeated:
            return f"CASE WHEN {self.absent} THEN array() WHEN NOT ({self.mismatched}) THEN {self.value} END"
        return self.value

    def own_violation(self) -> str:
        missing = sql.text(
            f"{MISSING_REQUIRED}:{self.path}" if self.field.required else None
        )
        mismatch = sql.text(f"{TYPE_MISMATCH}:{self.path}")
        return f"CASE WHEN {self.absent} THEN {missing} WHEN {self.mismatched} THEN {mismatch} END"

    def inner_violations(self) -> str:
        violations = f"{self.converted}.violations"
        return f"coalesce({f'flatten({violations})' if self.field.repeated else violations}, array())"
