"""Tests for schema validation. All payloads, including the corrupted ones, are synthetic."""

import base64
import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from millrace.functions import plain_json
from millrace.operators.conform import accepted, conform
from millrace.schema import SCALAR_TYPES, Schema
from tests.support import rules
from tests.support.awkward import SPECIAL_CHARS_TEXT
from tests.support.frames import assert_same_rows, column, create_payload_df

# JSON literals and their expected values, by type. None indicates a type mismatch.
LITERAL_CASES = {
    "BOOLEAN": {
        "true": True,
        '"false"': False,
        '"yes"': None,
        '"TRUE"': None,
        "1": None,
    },
    "BYTES": {
        '"AQI="': b"\1\2",
        '""': b"",
        **dict.fromkeys(['"AQI"', '"AQ\\nI="', '"-_-_"', "1234", "true"]),
    },
    "DATE": {
        '"2024-02-29"': date(2024, 2, 29),
        '"2025-01-31"': date(2025, 1, 31),
        '"2025-04-31"': None,
        '"2024"': None,
    },
    "DATETIME": {
        '"2025-03-09 02:30:00.5"': datetime(2025, 3, 9, 2, 30, 0, 500_000),
        '"2025-03-09T02:30:00Z"': None,
        '"2025-03-09T02:30:00.1234567"': None,
    },
    "FLOAT": {
        "0.1": 0.1,
        '"1e-3"': 0.001,
        "7": 7,
        "-0": 0,
        "1e-999": 0,
        "1e999": None,
        '"NaN"': None,
        '"1d"': None,
    },
    "INTEGER": {
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "3": 3,
        "3.0": 3,
        "25e-1": None,
        "1.5e3": 1500,
        '"-007"': -7,
        '"12"': 12,
        '"3.0"': None,
        '"7\\n"': None,
        '"+7"': None,
    },
    "NUMERIC": {
        "-0.0000000005": Decimal("-1e-9"),
        '"12345678901234567890.123456789"': Decimal("12345678901234567890.123456789"),
        '"2.50"': Decimal("2.5"),
        "0e999": Decimal(0),
        "99999999999999999999999999999.9999999995": None,
        '" 1"': None,
    },
    "STRING": {
        '"[x"': "[x",
        '"\\u0041\\/"': "A/",
        "409": "409",
        "1.50": "1.5",
        "15e2": "1500",
        "[]": None,
        "{}": None,
    },
    "TIME": {
        '"23:59:59.10"': "23:59:59.10",
        '"24:00:00"': None,
        '"1:00:00"': None,
        '"12:00:60"': None,
    },
    "TIMESTAMP": {
        '"2025-03-09 02:30:00"': datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc),
        '"2025-03-09T02:30:00.000001Z"': datetime(
            2025, 3, 9, 2, 30, 0, 1, timezone.utc
        ),
        '"2025-03-09T02:30:00-00:30"': datetime(2025, 3, 9, 3, tzinfo=timezone.utc),
        '"2025-03-10T00:00:00+23:00"': datetime(2025, 3, 9, 1, tzinfo=timezone.utc),
        '"2025-03-09T02:30:00+0100"': None,
        "1741487400": None,
    },
}
SCALAR_FIELDS = [{"name": name.lower(), "type": name} for name in SCALAR_TYPES]
NESTED_FIELDS = [
    {"name": "id", "type": "INTEGER", "mode": "REQUIRED"},
    *(field | {"mode": "REPEATED"} for field in SCALAR_FIELDS),
]
ALL_FIELDS = [
    *SCALAR_FIELDS,
    {"name": "one", "type": "RECORD", "fields": NESTED_FIELDS[:3]},
    {"name": "many", "type": "RECORD", "mode": "REPEATED", "fields": NESTED_FIELDS},
    NESTED_FIELDS[0],
]


def _assert_matches_reference(spark, fields, payloads):
    validated_df = conform(
        create_payload_df(spark, payloads), Schema.from_json(json.dumps(fields))
    ).drop("place", "row_json")
    assert_same_rows(
        validated_df, [(text, *rules.validate_text(text, fields)) for text in payloads]
    )


def test_each_type_accepts_only_valid_literals(spark):
    cases = [
        (name.lower(), *case)
        for name, literals in LITERAL_CASES.items()
        for case in literals.items()
    ]
    # Trailing text bypasses the fast path, so both validation paths are covered.
    payloads = [
        f'{{"{name}":{literal}}}{suffix}'
        for suffix in ("", "!")
        for name, literal, _ in cases
    ]
    validated_df = conform(
        create_payload_df(spark, payloads), Schema.from_json(json.dumps(SCALAR_FIELDS))
    )
    results = zip(
        cases * 2,
        column(validated_df, "record"),
        column(validated_df, "violations"),
        strict=True,
    )
    for (name, literal, expected), record, violations in results:
        assert (record[name], violations) == (
            expected,
            [f"type_mismatch:{name}"] * (expected is None),
        ), literal


def _random_typical_literal(rng, type_name):
    timestamp = datetime(1900, 1, 1) + timedelta(days=200 * 365) * rng.random()
    number = f"{rng.uniform(-2, 2) * 10 ** rng.randrange(19):.{rng.randrange(21)}f}"
    literals = {
        "BOOLEAN": "false",
        "BYTES": f'"{base64.b64encode(rng.randbytes(rng.randrange(6))).decode()}"',
        "DATE": f'"{timestamp.date()}"',
        "DATETIME": f'"{timestamp}"',
        "INTEGER": number.partition(".")[0],
        "STRING": json.dumps(
            "".join(rng.sample(SPECIAL_CHARS_TEXT, 3)), ensure_ascii=False
        ),
        "TIME": f'"{timestamp.time()}"',
        "TIMESTAMP": f'"{timestamp.isoformat()}{rng.choice(["", "Z", "+14:59", "-00:01"])}"',
    }
    return literals.get(type_name, number)


def _random_object(rng, fields):
    def generate_value(field):
        if rng.random() < 0.03:
            return rng.choice(
                ["null", "[]", "{}", '"[1]"', *rng.choice(list(LITERAL_CASES.values()))]
            )
        if field.get("mode") == "REPEATED":
            return (
                "["
                + ",".join(
                    generate_value(field | {"mode": None})
                    for _ in range(rng.randrange(3))
                )
                + "]"
            )
        if field["type"] == "RECORD":
            return _random_object(rng, field["fields"])
        valid_literals = [
            text
            for text, expected in LITERAL_CASES[field["type"]].items()
            if expected is not None
        ]
        return (
            rng.choice(valid_literals)
            if rng.random() < 0.2
            else _random_typical_literal(rng, field["type"])
        )

    sampled_fields = rng.choices(fields, k=3) + [
        field for field in fields if field["name"] == "id" and rng.random() < 0.95
    ]
    rng.shuffle(sampled_fields)
    whitespace = rng.choice(["", "", " ", "\n"])
    return (
        "{"
        + f",{whitespace}".join(
            f'"{field["name"]}":{whitespace}{generate_value(field)}'
            for field in sampled_fields
        )
        + whitespace
        + "}"
    )


def _corrupt_text(rng, text):
    index = rng.randrange(len(text))
    return (
        text[:index]
        + rng.choice(["", *'{}[]",:\\ 0-.ex\t'])
        + text[index + rng.randrange(2) :]
    )


def test_fast_path_and_full_validation_match_python_reference(spark):
    rng = random.Random(7)
    payloads = [_random_object(rng, ALL_FIELDS) for _ in range(6000)]
    payloads += [_corrupt_text(rng, text) for text in payloads * 3]
    fast_path_condition = plain_json.matches_schema(
        "payload", Schema.from_json(json.dumps(ALL_FIELDS))
    )
    assert (
        1000
        < create_payload_df(spark, payloads).filter(fast_path_condition).count()
        < len(payloads) / 2
    )
    _assert_matches_reference(spark, ALL_FIELDS, payloads)


def test_outcome_precedence_is_unknown_field_then_missing_required_then_type_mismatch(
    spark,
):
    payloads = [
        '{"x":null,"boolean":1}',
        '{"boolean":1}',
        '{"id":1,"boolean":1}',
        '{"id":1}',
        '{"ID":1}',
        None,
    ]
    validated_df = conform(
        create_payload_df(spark, payloads),
        Schema.from_json(json.dumps(NESTED_FIELDS[:2])),
    )
    expected = [
        "unknown_field",
        "missing_required",
        "type_mismatch",
        "ok",
        "unknown_field",
        "parse_error",
    ]
    assert column(validated_df, "outcome") == expected
    assert_same_rows(accepted(validated_df), [(1, [])])


def test_supports_special_characters_in_field_names(spark):
    names = [
        "a.b",
        "a`b",
        "it's",
        'q"\\',
        "(x|y)*",
        "_corrupt_record",
        "record",
        "_members",
        "caf\xe9 #",
    ]
    fields = [{"name": name, "type": "STRING", "mode": "REQUIRED"} for name in names]
    valid_payload = json.dumps(dict.fromkeys(names, "v"), ensure_ascii=False)
    _assert_matches_reference(
        spark, fields, [valid_payload, valid_payload + "!", '{"a":{"b":1}}']
    )


def test_supports_deeply_nested_records(spark):
    fields = [{"name": "leaf", "type": "INTEGER"}]
    text = '{"leaf":7}'
    for _ in range(14):
        fields = [{"name": "down", "type": "RECORD", "fields": fields}]
        text = f'{{"down":{text}}}'
    _assert_matches_reference(
        spark, fields, [text, text.replace("7", "7.0"), text.replace("7", "true")]
    )


def test_long_arrays_and_strings_are_not_truncated(spark):
    text = json.dumps({"id": 1, "string": ["\n" * 100_000, *["[x"] * 50_000]})
    _assert_matches_reference(spark, NESTED_FIELDS, [text, text + "!"])
