"""Schema inference for payloads without a declared schema.

Keys can be dynamic, so the number of fields may grow with the data. No step collects them in one place.

Keys can also contain dots, so each field is identified by an encoded path, the ``trail`` column: a dot
and the hex-encoded key for each nesting level. Sorting by ``trail`` places a record's fields directly
after the record itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from millrace.functions import json_tree, sql
from millrace.functions.coercion import convert_scalar
from millrace.operators.envelopes import wrap_messages
from millrace.operators.parsing import parse_texts
from millrace.operators.skew import join_lookup
from millrace.schema import RECORD
from millrace.session import create_literal_df, materialize

CONFLICT = "CONFLICT"

_PARENT_TRAIL_EXPR = "regexp_replace(trail, '[.][^.]*$', '')"


def infer_fields(messages_df: DataFrame) -> DataFrame:
    """Infer a ``field_type`` and ``field_mode`` covering all values at each dotted ``path``, and list its ``trails``."""
    kind_counts_df = materialize(_count_value_kinds(messages_df))
    object_counts_df = (
        kind_counts_df.filter("kind = 'object'")
        .groupBy(expr("trail AS parent"))
        .agg(F.sum("count").alias("objects"))
    )
    members_df = kind_counts_df.filter("trail != ''").withColumn(
        "parent", expr(_PARENT_TRAIL_EXPR)
    )
    path_expr = "array_join(transform(split(substr(trail, 2), '[.]'), key -> string(unhex(key))), '.') AS path"
    path_stats_df = (
        join_lookup(members_df, object_counts_df, ["parent"])
        .groupBy(expr(path_expr))
        .agg(
            expr("collect_set(trail) AS trails"),
            expr(
                "collect_set(kind) FILTER (WHERE kind != 'null' AND (is_element OR kind != 'array')) AS items"
            ),
            expr("bool_or(NOT is_element AND kind = 'array') AS has_lists"),
            expr(
                "sum(if(is_element OR kind IN ('null', 'array'), 0, count)) AS singles"
            ),
            expr(
                "aggregate(collect_set(struct(parent, objects)).objects, 0L, (a, b) -> a + b) AS objects"
            ),
        )
    )

    def has_only_kinds(*kinds: str) -> str:
        return f"forall(items, item -> item IN ({sql.string_literals(kinds)}))"

    field_type = f"""CASE
        WHEN size(items) = 0 THEN 'STRING'
        WHEN {has_only_kinds("boolean")} THEN 'BOOLEAN'
        WHEN {has_only_kinds("whole")} THEN 'INTEGER'
        WHEN {has_only_kinds("whole", "number")} THEN 'FLOAT'
        WHEN {has_only_kinds("object")} THEN '{RECORD}'
        WHEN {has_only_kinds("boolean", "whole", "number", "string")} THEN 'STRING'
        ELSE '{CONFLICT}' END"""
    field_mode = f"""CASE
        WHEN has_lists THEN if(singles > 0, '{CONFLICT}', 'REPEATED')
        WHEN singles = objects THEN 'REQUIRED'
        ELSE 'NULLABLE' END"""
    return path_stats_df.selectExpr(
        "path", f"{field_type} AS field_type", f"{field_mode} AS field_mode", "trails"
    )


def render_schema_lines(fields_df: DataFrame) -> DataFrame:
    """Render the inferred fields as the ordered lines of a JSON schema definition, ready to write as text.

    Conflicting and unnamed fields are omitted along with their descendants, as are any records
    left without fields.
    """
    valid_fields_df = materialize(
        _filter_declarable_fields(
            fields_df.selectExpr("explode(trails) AS trail", "field_type", "field_mode")
        )
    )
    first_children_df = valid_fields_df.groupBy(expr(_PARENT_TRAIL_EXPR)).agg(
        F.min("trail").alias("trail"), lit(True).alias("is_first")
    )
    field_name = "string(unhex(substring_index(trail, '.', -1)))"
    field_json = f"to_json({sql.struct({'name': field_name, 'type': 'field_type', 'mode': 'field_mode'})})"
    suffix = f"""if(field_type = '{RECORD}', ',"fields":[', '}}')"""
    field_lines_df = valid_fields_df.join(
        first_children_df, "trail", "left"
    ).selectExpr(
        "trail",
        f"concat(if(is_first, ' ', ','), trim(TRAILING '}}' FROM {field_json}), {suffix}) AS line",
    )
    # A slash sorts after a dot and before any hex digit, so a record closes directly after its fields.
    closing_lines_df = valid_fields_df.filter(f"field_type = '{RECORD}'").selectExpr(
        "concat(trail, '/')", "']}'"
    )
    outer_brackets_df = create_literal_df(
        fields_df.sparkSession, [("", "["), ("/", "]")], "trail string, line string"
    )
    return (
        field_lines_df.union(closing_lines_df)
        .union(outer_brackets_df)
        .orderBy("trail")
        .select("line")
    )


def _count_value_kinds(messages_df: DataFrame) -> DataFrame:
    """Count values by ``trail`` and JSON kind, counting array elements separately."""
    integer_expr = convert_scalar("INTEGER", "string(_node.value)", "false")
    node_fields = {
        "trail": "coalesce(_node.path, '')",
        "is_element": "_node.position IS NOT NULL",
        "kind": f"if(_node.kind = 'number' AND {integer_expr} IS NOT NULL, 'whole', _node.kind)",
    }
    nodes = json_tree.walk(
        "row",
        "payload",
        describe=sql.struct(node_fields),
        member_path="concat_ws('', _node.path, '.', hex(_member.key))",
        element_path="_node.path",
        enter_nested_arrays=False,
    )
    parsed_df = parse_texts(wrap_messages(messages_df)).filter("row IS NOT NULL")
    return parsed_df.selectExpr(f"inline({nodes})").groupBy(*node_fields).count()


def _filter_declarable_fields(fields_df: DataFrame) -> DataFrame:
    """Keep the scalar fields with no conflicting or unnamed field in their path, plus their ancestor records."""
    path_prefixes = "transform(sequence(2, size(split(trail, '[.]'))), levels -> substring_index(trail, '.', levels))"
    leaf_paths_df = fields_df.filter(f"field_type != '{RECORD}'").selectExpr(
        "trail AS leaf", f"explode({path_prefixes}) AS trail"
    )
    invalid_fields_df = fields_df.filter(
        f"'{CONFLICT}' IN (field_type, field_mode) OR endswith(trail, '.')"
    )
    excluded_leaves_df = join_lookup(
        leaf_paths_df, invalid_fields_df, ["trail"], "left_semi"
    )
    return fields_df.join(
        leaf_paths_df.join(excluded_leaves_df, "leaf", "left_anti")
        .select("trail")
        .distinct(),
        "trail",
    )
