"""Recover records from payloads that producers or relays corrupted, re-encoded or batched."""

from pyspark.sql import DataFrame

from millrace.functions import json_text, sql
from millrace.operators.parsing import parse_texts
from millrace.session import allow_duplicate_keys

# Repair expressions for common producer errors, in the order they are tried.
# A trailing digit may be part of a truncated number, so no closing brace is appended after one.
_REPAIRS = {
    "bom": f"if(startswith(payload, '{json_text.BYTE_ORDER_MARK}'), substr(payload, 2), NULL)",
    "comma": "if(endswith(payload, ',}'), concat(left(payload, length(payload) - 2), '}'), NULL)",
    "brace": "if(right(payload, 1) BETWEEN '0' AND '9', NULL, concat(payload, '}'))",
}


def repair_payloads(df: DataFrame) -> DataFrame:
    """Flag ``unparseable`` payloads and, for each, add the first ``repair`` whose ``repaired_text`` parses."""
    attempts = (
        sql.struct({"repair": sql.text(name), "repaired_text": expr})
        for name, expr in _REPAIRS.items()
    )
    is_parseable = f"{json_text.parse_object('_attempt.repaired_text')} IS NOT NULL"
    first_repair = (
        f"get(filter(array({', '.join(attempts)}), _attempt -> {is_parseable}), 0)"
    )
    flagged_df = parse_texts(df).selectExpr(
        "* EXCEPT (row)", "payload IS NOT NULL AND row IS NULL AS unparseable"
    )
    return flagged_df.selectExpr(
        "*", f"inline(array(if(unparseable, {first_repair}, NULL)))"
    )


def unwrap_payloads(df: DataFrame) -> DataFrame:
    """Decode nested JSON string encoding, adding the number of ``layers`` and the decoded ``inner_text``.

    Each layer must escape the quotes of all inner layers, so n layers require at least n squared
    characters. The square root of the payload length is therefore a safe upper bound on iterations.
    """

    def build_state(layers: str, text: str) -> str:
        return sql.struct(
            {
                "layers": layers,
                "inner_text": text,
                "next": json_text.parse_whole_string(text),
            }
        )

    max_steps = "if(_start.next IS NULL, 0, int(sqrt(length(payload))))"
    unwrap_expr = f"""aggregate(sequence(0, {max_steps}), _start,
        (_state, _step) -> if(_state.next IS NULL, _state, {build_state("_state.layers + 1", "_state.next")}))"""
    return df.selectExpr(
        "*",
        f"inline(array({sql.bind('_start', build_state('0', 'payload'), unwrap_expr)}))",
    ).drop("next")


def unbatch_payloads(envelopes: DataFrame) -> DataFrame:
    """Explode batched payloads into one message envelope per record, with its ``position`` in the batch.

    If a payload is exactly one JSON array, each element becomes the original of its own envelope. Any
    other payload passes through unchanged, with a null position.
    """
    allow_duplicate_keys(envelopes.sparkSession)
    element_texts = f"transform({json_text.parse_whole_array('payload')}, _element -> {json_text.render('_element')})"
    batch_records = f"transform({element_texts}, (_text, _place) -> {_record('_place', 'cast(_text AS binary)', '_text')})"
    single_record = f"array({_record('int(NULL)', 'original.payload', 'payload')})"
    exploded_df = envelopes.selectExpr(
        "* EXCEPT (original, payload)",
        f"explode(coalesce({batch_records}, {single_record})) AS _record",
    )
    return exploded_df.selectExpr("* EXCEPT (_record)", "_record.*")


def _record(position: str, payload_bytes: str, payload_text: str) -> str:
    original = sql.struct(
        {"payload": payload_bytes, "attributes": "original.attributes"}
    )
    return sql.struct(
        {"position": position, "original": original, "payload": payload_text}
    )
