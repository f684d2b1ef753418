"""Validate typed rows against a sink's schema and convert them to schemaless rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, FloatType, StructType

from millrace.functions import rendering, sql
from millrace.functions.coercion import MISSING_REQUIRED, TYPE_MISMATCH, convert_scalar
from millrace.operators.envelopes import mark_failures, wrap_in_envelopes
from millrace.schema import Field, Schema


def split_typed_rows(
    df: DataFrame, schema: Schema, strict: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Validate rows against ``schema``; return the valid rows and the rejected rows with sorted ``violations``.

    REQUIRED fields must be non-null and numbers must fit their column types. ``strict`` also rejects values
    that Spark's types allow but the declared types do not: null array elements and invalid TIME values.
    """
    violations = _violations_expr("", df.schema, schema, strict)
    rejected_df = df.filter(f"size({violations}) > 0").selectExpr(
        "*", f"{_sorted_distinct(violations)} AS violations"
    )
    return df.filter(f"size({violations}) = 0"), rejected_df


def wrap_rows(df: DataFrame) -> DataFrame:
    """Build envelopes with the typed row as both the original and the payload."""
    return wrap_in_envelopes(
        df.selectExpr("struct(*) AS original"), "original", "original"
    )


def convert_typed_envelopes(envelopes: DataFrame, schema: Schema) -> DataFrame:
    """Convert each typed payload to a schemaless ``row`` and add its ``missing_fields``.

    An envelope is marked as failed if its payload is null or lacks a value required by the sink's schema.
    """
    payload_type = envelopes.schema["payload"].dataType
    violation_pairs = f"transform({_violations_expr('payload.', payload_type, schema, strict=False)}, _found -> split(_found, ':', 2))"
    missing_paths = f"transform(filter({violation_pairs}, _pair -> _pair[0] = '{MISSING_REQUIRED}'), _pair -> _pair[1])"
    validated_df = envelopes.withColumn(
        "missing_fields", expr(_sorted_distinct(missing_paths))
    )
    message = "if(payload IS NULL, 'there is no row', concat('no value for ', array_join(missing_fields, ', ')))"
    flagged_df = mark_failures(
        validated_df,
        "payload IS NULL OR size(missing_fields) > 0",
        message,
        f"concat('convert_row: ', {message})",
    )
    return flagged_df.selectExpr(
        "*",
        f"if(error_message IS NULL, {rendering.to_schemaless('payload', payload_type)}, NULL) AS row",
    )


def flatten_to_leaves(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Flatten each row's schemaless form to one row per leaf: ``path``, ``position`` and a string or double value."""
    schemaless_expr = sql.evaluate_once(rendering.to_schemaless("_typed", df.schema))
    schemaless_df = df.selectExpr(*keep_cols, "struct(*) AS _typed").selectExpr(
        *keep_cols, f"{schemaless_expr} AS _row"
    )
    leaves_df = schemaless_df.selectExpr(
        *keep_cols, f"inline({rendering.flatten_schemaless('_row', df.schema)})"
    )
    return leaves_df.filter("value_text IS NOT NULL OR value_number IS NOT NULL")


def _violations_expr(
    qualifier: str,
    source_schema: StructType,
    target_schema: Schema,
    strict: bool,
    path_prefix: str = "",
) -> str:
    """Build SQL for an array of ``reason:path`` violations. Columns missing from the source are treated as null."""
    source_types = {column.name.lower(): column.dataType for column in source_schema}
    violations = ["cast(array() AS array<string>)"]
    for field in target_schema:
        data_type = source_types.get(field.name.lower())
        value, path = (
            qualifier + sql.name(field.name) if data_type else "NULL"
        ), path_prefix + field.name
        item_type = (
            data_type.elementType if isinstance(data_type, ArrayType) else data_type
        )
        items = f"array({value})" if item_type is data_type else value
        checks = [(MISSING_REQUIRED, f"{value} IS NULL")] if field.required else []
        if strict and item_type is not data_type:
            checks.append((TYPE_MISMATCH, f"exists({items}, _item -> _item IS NULL)"))
        if data_type and (checked_item := _checked_item_expr(field, strict)):
            checks.append(
                (
                    TYPE_MISMATCH,
                    f"exists({items}, _item -> _item IS NOT NULL AND {checked_item} IS NULL)",
                )
            )
        violations += [
            f"if({condition}, array({sql.text(f'{reason}:{path}')}), array())"
            for reason, condition in checks
        ]
        if field.fields and isinstance(item_type, StructType):
            nested_violations = _violations_expr(
                "_record.", item_type, field.fields, strict, f"{path}."
            )
            violations.append(
                f"coalesce(flatten(transform(array_compact({items}), _record -> {nested_violations})), array())"
            )
    return f"concat({', '.join(violations)})"


def _checked_item_expr(field: Field, strict: bool) -> str | None:
    """Build SQL that is null if ``_item`` is invalid for the field. Return None if no check is needed."""
    if isinstance(field.stored_as, FloatType):
        return "if(abs(float(_item)) = double('infinity') AND abs(double(_item)) < double('infinity'), NULL, _item)"
    if field.stored_as:
        return f"try_cast(_item AS {field.stored_as.simpleString()})"
    return (
        convert_scalar("TIME", "_item", "true")
        if strict and field.type == "TIME"
        else None
    )


def _sorted_distinct(array_expr: str) -> str:
    return f"sort_array(array_distinct({array_expr}))"
