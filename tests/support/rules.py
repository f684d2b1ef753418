"""Pure-Python reference implementation of payload parsing and schema validation, used to verify Spark results."""

import base64
import json
import math
import re
from datetime import date, datetime, timezone
from decimal import MAX_PREC, ROUND_HALF_UP, Context, Decimal
from typing import NamedTuple

JSON_WHITESPACE = " \t\r\n"
VIOLATION_REASONS = ("unknown_field", "missing_required", "type_mismatch")
PARSE_ERROR_PREFIX = "Failed to serialize json to table row: "
NOT_JSON = object()

_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_TIMEZONE_PATTERN = r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?"


def _reject_constant(name):
    raise ValueError(name)


# Exact, except that an exponent beyond Python's range gives zero or infinity.
_decimal = Context(prec=MAX_PREC, traps=[]).create_decimal
_DECODER = json.JSONDecoder(
    parse_float=_decimal, parse_int=_decimal, parse_constant=_reject_constant
)


class ValidationResult(NamedTuple):
    outcome: str
    violations: list[str]
    record: dict | None

    @property
    def ok(self):
        return self.outcome == "ok"


def decode_payload(payload):
    return None if payload is None else payload.decode(errors="replace")


def parse(text):
    """Parse the leading JSON object, ignoring trailing text. Return None if there is no such object."""
    try:
        value = _DECODER.raw_decode((text or "").lstrip(JSON_WHITESPACE))[0]
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_single_value(text):
    """Parse the entire text as a single JSON value, returning NOT_JSON on failure."""
    try:
        return _DECODER.decode(text or "")
    except ValueError:
        return NOT_JSON


def repair_json(text):
    """Return the name and result of the first repair that makes malformed JSON parse, or (None, None)."""
    attempts = {
        "bom": text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"),
        "comma": text[:-2] + "}" if text.endswith(",}") else None,
        "brace": None if text.endswith(tuple("0123456789")) else text + "}",
    }
    return next(
        (attempt for attempt in attempts.items() if parse(attempt[1]) is not None),
        (None, None),
    )


def unwrap_json_strings(text):
    """Decode nested JSON string encoding and return the layer count and innermost text."""
    layers = 0
    while isinstance(inner := parse_single_value(text), str):
        text, layers = inner, layers + 1
    return layers, text


def get_json_type(value):
    json_types = {
        type(None): "null",
        bool: "boolean",
        Decimal: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    return json_types[type(value)]


def validate_text(text, fields):
    return validate_value(parse(text), fields)


def validate_value(value, fields):
    if not isinstance(value, dict):
        return ValidationResult("parse_error", [], None)
    violations = set()
    record = _record(value, fields, "", violations)
    outcome = next(
        (
            reason
            for reason in VIOLATION_REASONS
            if any(item.startswith(reason) for item in violations)
        ),
        "ok",
    )
    return ValidationResult(outcome, sorted(violations), record)


def _record(obj, fields, prefix, violations):
    violations.update(
        f"unknown_field:{prefix}{key}"
        for key in obj.keys() - {field["name"] for field in fields}
    )
    return {
        field["name"]: _convert_field(
            obj.get(field["name"]), field, prefix + field["name"], violations
        )
        for field in fields
    }


def _convert_field(value, field, path, violations):
    mode = field.get("mode", "NULLABLE")
    if value is None:
        if mode == "REQUIRED":
            violations.add(f"missing_required:{path}")
        return [] if mode == "REPEATED" else None
    if mode == "REPEATED":
        items = (
            [_item(item, field, path, violations) for item in value]
            if isinstance(value, list)
            else [None]
        )
        converted = None if any(item is None for item in items) else items
    else:
        converted = _item(value, field, path, violations)
    if converted is None:
        violations.add(f"type_mismatch:{path}")
    return converted


def _item(value, field, path, violations):
    if field["type"] == "RECORD":
        return (
            _record(value, field["fields"], path + ".", violations)
            if isinstance(value, dict)
            else None
        )
    try:
        return (
            None
            if isinstance(value, dict | list | None)
            else _convert_scalar(value, field["type"])
        )
    except (ValueError, ArithmeticError):
        return None


def _convert_scalar(value, type_name):
    def require_match(pattern):
        if not (isinstance(value, str) and re.fullmatch(pattern, value)):
            raise ValueError(value)
        return value

    def to_decimal(pattern=_NUMBER_PATTERN):
        return value if isinstance(value, Decimal) else _decimal(require_match(pattern))

    match type_name:
        case "INTEGER":
            number = to_decimal("-?[0-9]+")
            return (
                int(number)
                if -(2**63) <= number < 2**63 and number == int(number)
                else None
            )
        case "FLOAT":
            return float(to_decimal()) if math.isfinite(float(to_decimal())) else None
        case "NUMERIC":
            return to_decimal().quantize(
                Decimal("1e-9"), ROUND_HALF_UP, Context(prec=38)
            )
        case "BOOLEAN":
            return (
                value
                if isinstance(value, bool)
                else require_match("true|false") == "true"
            )
        case "BYTES":
            return base64.b64decode(
                require_match(
                    "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
                )
            )
        case "DATE":
            return date.fromisoformat(require_match(_DATE_PATTERN))
        case "TIME":
            return require_match(_TIME_PATTERN)
        case "DATETIME":
            return datetime.fromisoformat(
                require_match(f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}")
            )
        case "TIMESTAMP":
            timestamp = datetime.fromisoformat(
                require_match(f"{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_TIMEZONE_PATTERN}")
            )
            return (
                timestamp.astimezone(timezone.utc)
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=timezone.utc)
            )
    if isinstance(value, Decimal):
        fixed_point = format(value, "f")
        return (
            fixed_point.rstrip("0").rstrip(".") if "." in fixed_point else fixed_point
        )
    return json.dumps(value) if isinstance(value, bool) else value
