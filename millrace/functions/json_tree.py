"""Traverse every value of a parsed JSON document within its row, without a shuffle."""

from millrace.functions import json_text, sql


def walk(
    root: str,
    text: str,
    describe: str,
    member_path: str,
    element_path: str,
    enter_nested_arrays: bool = True,
) -> str:
    """Return an array with one entry for the ``root`` object and one for each of its descendants.

    ``describe`` is the SQL expression for each entry. It can reference ``_node``, a struct of:

    * ``path``: null for the root. For a child, the result of ``member_path`` or ``element_path``,
      in which ``_node`` is the parent and ``_member.key`` is the child's key.
    * ``position``: the array index, or null for an object member.
    * ``kind``: the JSON type returned by ``json_text.kind``.
    * ``value``: the VARIANT itself.

    Traversal is breadth-first. ``text``, the source JSON, is used to bound the number of levels.
    """
    member = _node(member_path, "int(NULL)", "_member.value")
    element = _node(element_path, "_position", "_element")
    children = f"""if(_node.kind = 'object',
        transform(map_entries(try_cast(_container AS map<string, variant>)), _member -> {member}),
        transform(try_cast(_container AS array<variant>), (_element, _position) -> {element}))"""
    children = sql.bind(
        "_container", json_text.expand_container("_node.value"), children
    )
    should_descend = "_node.kind = 'object' OR _node.kind = 'array'"
    if not enter_nested_arrays:
        should_descend += " AND _node.position IS NULL"
    root_level = (
        f"array({_node('string(NULL)', 'int(NULL)', root, sql.text('object'))})"
    )
    initial_state = sql.struct(
        {"open": root_level, "seen": f"transform({root_level}, _node -> {describe})"}
    )
    next_state = sql.struct(
        {
            "open": f"filter(_level, _node -> {should_descend})",
            "seen": f"concat(_walk.seen, transform(_level, _node -> {describe}))",
        }
    )
    step = sql.bind(
        "_level", f"flatten(transform(_walk.open, _node -> {children}))", next_state
    )
    return f"""aggregate(sequence(1, {json_text.depth_upper_bound(text)}), {initial_state},
        (_walk, _depth) -> if(size(_walk.open) = 0, _walk, {step}), _walk -> _walk.seen)"""


def _node(path: str, position: str, value: str, kind: str | None = None) -> str:
    return sql.struct(
        {
            "path": path,
            "position": position,
            "kind": kind or json_text.kind(value),
            "value": value,
        }
    )
