"""Data profiling for schemaless payloads: field frequency and cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from millrace.functions import json_text, json_tree, sql
from millrace.operators.envelopes import wrap_messages
from millrace.operators.parsing import parse_texts
from millrace.operators.skew import aggregate_sketches

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def profile_fields(messages_df: DataFrame) -> DataFrame:
    """Count values, and the deliveries that contain them, per topic, field path and JSON kind."""
    nodes = json_tree.walk(
        "row",
        "payload",
        describe="concat(_node.kind, ':', _node.path)",
        member_path="concat_ws('.', _node.path, _member.key)",
        element_path="concat(_node.path, '[]')",
    )
    # Flag the first occurrence of each kind and path within a row to avoid a distinct count over all values.
    flagged_node = sql.struct(
        {"found": "_found", "is_first": "NOT _found <=> get(_sorted, _place - 1)"}
    )
    flagged_nodes = sql.bind(
        "_sorted",
        f"sort_array({nodes})",
        f"transform(_sorted, (_found, _place) -> {flagged_node})",
    )
    parsed_df = parse_texts(wrap_messages(messages_df)).filter("row IS NOT NULL")
    values_df = parsed_df.selectExpr("topic", f"inline({flagged_nodes})").filter(
        "found IS NOT NULL"
    )
    counts_df = values_df.groupBy("topic", "found").agg(
        expr("count(1) AS occurrences"), expr("count_if(is_first) AS deliveries")
    )
    return counts_df.selectExpr(
        "topic",
        "split(found, ':', 2)[1] AS field_path",
        "split(found, ':', 2)[0] AS kind",
        "occurrences",
        "deliveries",
    )


def estimate_field_cardinality(messages_df: DataFrame) -> DataFrame:
    """Return value counts and approximate distinct counts per topic for attributes and top-level string fields."""
    is_string = f"{json_text.kind('_value')} = 'string'"
    payload_fields = "try_cast(row AS map<string, variant>)"
    string_fields = f"transform_values({payload_fields}, (_key, _value) -> if({is_string}, string(_value), NULL))"
    field_maps_df = parse_texts(wrap_messages(messages_df)).selectExpr(
        "topic",
        f"explode(map('attribute', original.attributes, 'payload', {string_fields})) AS (origin, members)",
    )
    values_df = field_maps_df.selectExpr(
        "topic", "origin", "explode(members) AS (field_name, value)"
    ).filter("value IS NOT NULL")
    # Hash the values first because the sketch ignores empty strings.
    group_keys = ["topic", "origin", "field_name"]
    sketch_expr = f"hll_sketch_agg(xxhash64(value), {_SKETCH_BITS})"
    return aggregate_sketches(
        values_df, group_keys, sketch_expr, merge="hll_union_agg(sketch)"
    ).selectExpr(
        *group_keys,
        "row_count AS value_count",
        "least(hll_sketch_estimate(sketch), row_count) AS distinct_values",
    )
