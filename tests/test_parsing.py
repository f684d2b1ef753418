"""Tests for JSON syntax validation and lossless parsing. All malformed inputs are synthetic."""

import json
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions import json_text, sql
from millrace.operators.conform import conform
from millrace.operators.envelopes import failed, filter_successful, wrap_messages
from millrace.operators.error_log import decode_entries
from millrace.operators.parsing import parse_messages, parse_texts
from millrace.operators.salvage import unbatch_payloads, unwrap_payloads
from millrace.reports.profiling import profile_fields
from millrace.schema import Schema
from tests.support import rules
from tests.support.awkward import (
    BOM,
    FORGED_MARKER_TEXTS,
    SPECIAL_CHARS_TEXT,
    build_nested_json,
)
from tests.support.frames import (
    assert_same_rows,
    column,
    message,
    messages,
    create_payload_df,
)

JSON_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,45})(\.[0-9]{1,45})?([eE][+-]?[0-9]{1,4})?", fullmatch=True
)


def _round_trip_json(spark, payloads):
    rendered_df = parse_texts(create_payload_df(spark, payloads)).selectExpr(
        "place", f"{json_text.render('row')} AS json"
    )
    return [rules.parse(text) for text in column(rendered_df, "json")]


def test_parses_only_text_starting_with_valid_json_object(spark):
    valid = [
        "{}",
        ' \t\r\n{"a":null}',
        '{"a":1,"a":2}',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":"b\\":1e3,"}',
    ]
    invalid = [
        None,
        "",
        " ",
        BOM + "{}",
        "\f{}",
        "[{}]",
        "42",
        '"x"',
        "null",
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
    ]
    invalid_numbers = [
        '{"a":%s}' % number
        for number in ("NaN", "01", "01e3", "1e", "+1e3", ".5e3", "1.e3", '"1e3')
    ]
    cases = [
        *valid,
        *invalid,
        *invalid_numbers,
        '{"a":1e3,1e50:2}',
        '{"a":1e3,1e50 :2}',
    ]
    assert _round_trip_json(spark, cases) == [
        *map(rules.parse, valid),
        *[None] * (len(cases) - len(valid)),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(JSON_NUMBERS, min_size=20, max_size=40))
def test_preserves_numeric_precision(spark, numbers):
    actual = _round_trip_json(
        spark, [f'{{"a":[{number}],"b":"{number}"}}' for number in numbers]
    )
    assert actual == [{"a": [Decimal(number)], "b": number} for number in numbers]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.binary(max_size=9)
        | st.binary(max_size=9).map(b'{"a":"%s"}'.__mod__),
        min_size=50,
    )
)
def test_each_message_succeeds_or_fails_with_original_bytes_preserved(spark, payloads):
    parsed_df = parse_messages(
        messages(
            spark,
            [
                message(message_id, payload)
                for message_id, payload in enumerate(payloads)
            ],
        )
    )
    invalid = {
        message_id: raw
        for message_id, raw in enumerate(payloads)
        if rules.parse(rules.decode_payload(raw)) is None
    }
    failed_df = failed(parsed_df).selectExpr(
        "message_id", "original.payload AS raw", "payload", "length(stacktrace) > 0"
    )
    assert_same_rows(
        failed_df,
        [
            (message_id, raw, rules.decode_payload(raw), True)
            for message_id, raw in invalid.items()
        ],
    )
    assert_same_rows(
        filter_successful(parsed_df).select("message_id"),
        [(n,) for n in range(len(payloads)) if n not in invalid],
    )


def test_large_payloads_do_not_cause_stack_overflow(spark):
    text = json.dumps({"a": '"\\' * 200_000, "b": [1e-7] * 20_000})
    assert _round_trip_json(spark, [text]) == [rules.parse(text)]


def test_deeply_nested_objects_round_trip(spark):
    slice_depth = json_text.SLICE_DEPTH
    inner = f'{{"k":1,\n"k":[1e50, {",".join(FORGED_MARKER_TEXTS)}], "é\\"":"\\\\"}}'
    valid = [
        build_nested_json(depth)
        for depth in (
            slice_depth,
            slice_depth + 1,
            slice_depth + 2,
            2 * slice_depth,
            501,
            990,
            3001,
        )
    ]
    valid += [
        f' {{"x":{build_nested_json(700, inner)},"y":{build_nested_json(300)}}} trailing ]][',
        "{}" + "[" * 2000,
    ]
    valid.append(json.dumps({"a": '"[' * 2000, "b": [[]] * 2000}))
    assert _round_trip_json(spark, valid) == [*map(rules.parse, valid)]


def test_rejects_syntax_errors_at_any_depth(spark):
    slice_depth = json_text.SLICE_DEPTH
    fragments = ("1,", "01", "[1}", "[] []", "1[]", "[]1", "{[]:1}", '"\t"')
    invalid = [
        build_nested_json(depth, inner)
        for depth in (
            slice_depth - 1,
            slice_depth,
            slice_depth + 1,
            2 * slice_depth,
            990,
        )
        for inner in fragments
    ]
    invalid += [
        build_nested_json(990)[:-1],
        build_nested_json(990)[:-1] + ",}",
        build_nested_json(990)[:-1] + "]",
    ]
    assert (
        _round_trip_json(spark, invalid)
        == [*map(rules.parse, invalid)]
        == [None] * len(invalid)
    )


def test_profile_includes_deepest_nested_field(spark):
    profile_df = profile_fields(messages(spark, [message(1, build_nested_json(990))]))
    assert profile_df.count() == 990 + 495
    assert profile_df.filter("kind = 'number'").first().field_path == ".".join(
        ["a[]"] * 495
    )


def test_log_decoding_preserves_nested_data_and_marker_like_strings(spark):
    lines = [
        f'{{"message":{text},"stacktrace":{text},"data":{text}}}'
        for text in FORGED_MARKER_TEXTS
    ]
    lines.append(f'{{"message":"","data":{build_nested_json(990)}}}')
    entries_df = decode_entries(
        create_payload_df(spark, lines).withColumnRenamed("payload", "line_text")
    )
    for name in ("message", "stacktrace", "data_text"):
        assert column(entries_df, name)[:-1] == [*map(json.loads, FORGED_MARKER_TEXTS)]
    assert rules.parse(column(entries_df, "data_json")[-1]) == rules.parse(
        build_nested_json(990)
    )


def test_string_conversion_expands_scientific_notation_or_fails(spark):
    numbers = ["1e400", "1e401", "1e-5000", "1e999999999"]
    validated_df = conform(
        create_payload_df(spark, [f'{{"s":{number}}}' for number in numbers]),
        Schema.from_ddl("s string"),
    )
    expected = [str(10**400), str(10**401), "0." + "0" * 4999 + "1", None]
    assert column(validated_df.select("place", "record.s"), "s") == expected
    assert column(validated_df, "outcome")[-1] == "type_mismatch"


def test_stacktrace_reports_key_length_limit(spark):
    keys = [
        "k" * json_text.MAX_KEY_CHARACTERS,
        "k" * (json_text.MAX_KEY_CHARACTERS + 1),
    ]
    parsed_df = parse_messages(
        messages(spark, [message(1, json.dumps({key: 1})) for key in keys])
    )
    (failure,) = failed(parsed_df).collect()
    assert "no key of over 50,000 characters" in failure.stacktrace


def test_unwrapping_has_no_depth_limit(spark):
    text = "{}"
    for _ in range(120):
        text = '"' + text.replace("\\", "\\u005c").replace('"', "\\u0022") + '"'
    unwrapped_df = unwrap_payloads(create_payload_df(spark, [text, "{}", None]))
    assert_same_rows(
        unwrapped_df.select("layers", "inner_text"), [(120, "{}"), (0, "{}"), (0, None)]
    )


def test_unbatches_only_single_json_array_payloads(spark):
    payloads = [
        ' [1, {"a":1e50}] ',
        "[]",
        "[1]]",
        "[1],[2]",
        '[1],"k":[2]',
        "[1]}",
        "[1,]",
    ]
    records_df = unbatch_payloads(
        wrap_messages(messages(spark, [message(*args) for args in enumerate(payloads)]))
    )
    expected = [
        (0, 0, "1"),
        (0, 1, '{"a":%d}' % 10**50),
        *((n, None, payloads[n]) for n in range(2, len(payloads))),
    ]
    assert_same_rows(records_df.select("message_id", "position", "payload"), expected)


def test_sql_quoting_preserves_special_characters(spark):
    assert spark.sql(
        f"SELECT {sql.text(SPECIAL_CHARS_TEXT)} AS {sql.name('a`.b')}"
    ).first().asDict() == {"a`.b": SPECIAL_CHARS_TEXT}
