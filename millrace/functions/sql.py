"""Helpers for quoting and composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping


def name(identifier: str) -> str:
    """Quote a column or field name."""
    return "`" + identifier.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Build a string literal, escaping ``${`` to prevent Spark's variable substitution."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "\\u0024{")
        + "'"
    )


def string_literals(values: Iterable[str]) -> str:
    """Build a comma-separated list of string literals for use in ``IN`` or ``array``."""
    return ", ".join(text(value) for value in values)


def struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return (
        "named_struct("
        + ", ".join(f"{text(key)}, {value}" for key, value in fields.items())
        + ")"
    )


def bind(variable: str, value: str, body: str) -> str:
    """Bind ``variable`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {variable} -> {body})[0]"


def bind_if(variable: str, value: str, condition: str, body: str) -> str:
    """Like ``bind``, but return null unless ``condition`` is true.

    For a large body, query planning is much faster than with ``if``, whose branches the optimizer repeatedly compares.
    """
    return f"get(transform(filter(array({value}), {variable} -> {condition}), {variable} -> {body}), 0)"


def matches(expr: str, pattern: str) -> str:
    """Check whether ``expr`` fully matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({expr} RLIKE {text(anchored_pattern)})"


def evaluate_once(value: str) -> str:
    """Wrap ``value`` in a select expression that is evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into the filter, duplicating it. Spark cannot
    inline a generator, but filters on the other columns are still pushed down to the scan.
    """
    return f"explode(array({value}))"


def decode_utf8(payload: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"make_valid_utf8(cast({payload} AS string))"
