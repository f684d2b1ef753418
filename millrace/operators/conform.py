"""Validate JSON strings against declared schemas before anything is written.

The result adds the following columns to the input; Spark prunes any that are unused.

* ``outcome``: ``ok``, ``parse_error``, or the first of ``coercion.REASONS`` among the violations.
* ``violations``: the sorted, distinct ``reason:path`` pairs.
* ``record``: the typed row, with nulls for values that do not match the schema; null for a parse error.
* ``row_json``: the parsed object as a JSON string, without trailing content.

Validation is stateless and needs no shuffle, so it works the same for batch and streaming input.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from millrace.functions import coercion, json_text, plain_json, sql
from millrace.schema import Schema
from millrace.session import allow_duplicate_keys, allow_nesting

OK = "ok"
PARSE_ERROR = "parse_error"


def conform(df: DataFrame, schema: Schema, json_col: str = "payload") -> DataFrame:
    """Validate a JSON string column against one schema and convert it to typed records."""
    json_col = sql.name(json_col)
    record_expr = f"if(_found IS NULL, {plain_json.read(json_col, schema)}, _found.record) AS record"
    row_json_expr = f"if(_found IS NULL, {json_col}, {json_text.render('_found.source')}) AS row_json"
    return _with_validation_results(
        df,
        [schema],
        _full_validation_expr(json_col, schema),
        record_expr,
        row_json_expr,
    )


def validate(
    df: DataFrame, schema: Schema, json_col: str = "payload", only_where: str = "true"
) -> DataFrame:
    """Like ``conform``, but add only ``outcome`` and ``violations``. Rows outside ``only_where`` pass unchecked."""
    return _with_validation_results(
        df,
        [schema],
        _full_validation_expr(
            sql.name(json_col), schema, _field_selector(None), only_where
        ),
    )


def validate_by_topic(
    df: DataFrame,
    schemas: Mapping[str, Schema],
    json_col: str = "payload",
    values: Mapping[str, str] | None = None,
) -> DataFrame:
    """Validate each row against its topic's schema in one pass, dropping topics that have no schema.

    Record types differ between topics, so there is no ``record`` column. Instead, ``values`` may
    name one field per topic to return in the ``value`` column.
    """
    json_col = sql.name(json_col)
    values = values or {}
    topic_groups: dict[tuple[Schema, str | None], list[str]] = {}
    for topic, schema in schemas.items():
        topic_groups.setdefault((schema, values.get(topic)), []).append(topic)
    validation_exprs, fast_path_cases = [], []
    for (schema, field), topics in topic_groups.items():
        condition = f"topic IN ({sql.string_literals(topics)})"
        selector = _field_selector(field)
        validation_exprs.append(
            _full_validation_expr(json_col, schema, selector, condition)
        )
        if field:
            fast_path_cases.append(
                f"WHEN {condition} THEN {selector(plain_json.read(json_col, Schema.of(schema.get(field))))}"
            )
    value_exprs = (
        [
            f"CASE WHEN _found IS NOT NULL THEN _found.record {' '.join(fast_path_cases)} END AS value"
        ]
        if values
        else []
    )
    filtered_df = df.filter(f"topic IN ({sql.string_literals(schemas)})")
    return _with_validation_results(
        filtered_df,
        schemas.values(),
        f"coalesce({', '.join(validation_exprs)})",
        *value_exprs,
    )


def accepted(validated_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return the typed records of valid rows, preceded by the SQL expressions in ``extra_exprs``."""
    return validated_df.filter(f"outcome = '{OK}'").selectExpr(*extra_exprs, "record.*")


def refused(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their outcome and violations."""
    return validated_df.filter(f"outcome != '{OK}'").drop("record")


def outcome_from_reasons(reasons_expr: str, default_expr: str) -> str:
    """Build a SQL expression that maps an array of violation reasons to an outcome."""
    cases = " ".join(
        f"WHEN array_contains({reasons_expr}, '{reason}') THEN '{reason}'"
        for reason in coercion.REASONS
    )
    return f"CASE {cases} ELSE {default_expr} END"


def _field_selector(field: str | None) -> Callable[[str], str]:
    return lambda record: f"{record}.{sql.name(field)}" if field else "NULL"


def _full_validation_expr(
    json_col: str,
    schema: Schema,
    selector: Callable[[str], str] = str,
    condition: str = "true",
) -> str:
    """Build the full validation expression, which is null if the fast-path check passes or ``condition`` is unmet."""
    needs_validation = (
        f"_text IS NULL OR NOT {plain_json.matches_schema('_text', schema)}"
    )
    candidates = (
        f"filter(array({json_col}), _text -> {condition} AND ({needs_validation}))"
    )
    parsed = f"transform({candidates}, _text -> {json_text.parse_object('_text')})"
    return f"get({coercion.convert_objects(parsed, schema, selector)}, 0)"


def _with_validation_results(
    df: DataFrame, schemas: Iterable[Schema], validation_expr: str, *extra_exprs: str
) -> DataFrame:
    allow_duplicate_keys(df.sparkSession)
    allow_nesting(df.sparkSession, max(schema.depth for schema in schemas))
    reasons_expr = "transform(_found.violations, _violation -> substring_index(_violation, ':', 1))"
    outcome_expr = f"""CASE WHEN _found IS NULL THEN '{OK}' WHEN _found.source IS NULL THEN '{PARSE_ERROR}'
        ELSE {outcome_from_reasons(reasons_expr, sql.text(OK))} END"""
    return df.selectExpr(
        "*", f"{sql.evaluate_once(validation_expr)} AS _found"
    ).selectExpr(
        "* EXCEPT (_found)",
        f"{outcome_expr} AS outcome",
        "coalesce(sort_array(array_distinct(_found.violations)), array()) AS violations",
        *extra_exprs,
    )
