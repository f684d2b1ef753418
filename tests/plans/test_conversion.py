import base64
import json
import re
from datetime import date, datetime
from decimal import Decimal

from millrace.plans import conversion
from tests.support import rules
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.inputs import TOPIC_SCHEMAS, to_attribute_records, is_finite


def _with_parsed_json(df):
    return [
        row | {"row_json": rules.parse(row["row_json"])} for row in collect_rows(df)
    ]


def test_envelopes_preserve_original_message(data):
    expected = [
        (
            msg.message_id,
            msg.topic,
            msg.payload,
            to_attribute_records(msg.attributes),
            msg.text,
        )
        for msg in data.deliveries()
    ]
    assert_same_rows(data.run(conversion.wrap_messages), expected)


def test_converts_each_message_to_row_or_failure(data):
    def build_expected_row(msg):
        row = rules.parse(msg.text)
        if row is None:
            return (
                msg.message_id,
                msg.topic,
                False,
                None,
                None,
                msg.text,
                rules.PARSE_ERROR_PREFIX + (msg.text or ""),
            )
        return msg.message_id, msg.topic, True, row, sorted(row), None, None

    assert_same_rows(
        _with_parsed_json(data.run(conversion.messages_to_rows)),
        map(build_expected_row, data.deliveries()),
    )


def test_success_and_failure_outputs_cover_all_input_rows(data):
    expected = [
        (line_id, "success" if result.record else "failure")
        for line_id, result in data.lines.items()
    ]
    assert_same_rows(data.run(conversion.split_outcomes), expected)


def test_parses_only_current_envelope_payload(data):
    def build_expected_row(envelope):
        row = rules.parse(envelope["payload"])
        if row is None:
            error = rules.PARSE_ERROR_PREFIX + (envelope["payload"] or "")
            return (
                envelope["failure_id"],
                False,
                None,
                None,
                envelope["original"],
                envelope["payload"],
                error,
                True,
            )
        return envelope["failure_id"], True, row, sorted(row), None, None, None, False

    actual = _with_parsed_json(data.run(conversion.failsafe_json_to_rows))
    assert_same_rows(
        [row | {"stacktrace": bool(row["stacktrace"])} for row in actual],
        map(build_expected_row, data.table("string_failures")),
    )


def test_udf_errors_are_isolated_per_message(data):
    def parse_legacy(text):
        fields = [field or None for field in (text or "").split("|")]
        return (
            dict(zip(("id", "name", "description"), fields, strict=True))
            if len(fields) == 3
            else None
        )

    actual = [
        row
        | {
            "payload": rules.parse(row["payload"]),
            "error_message": bool(row["error_message"]),
        }
        for row in collect_rows(data.run(conversion.failsafe_transform))
    ]
    expected = [
        (
            msg.message_id,
            msg.payload,
            parse_legacy(msg.text),
            not parse_legacy(msg.text),
        )
        for msg in data.deliveries("legacy")
    ]
    assert_same_rows(actual, expected)


def test_parsed_lines_are_converted_even_when_rejected(data):
    expected = [
        {"line_id": line_id, "outcome": result.outcome, "violations": result.violations}
        | result.record
        for line_id, result in data.lines.items()
        if result.record
    ]
    assert_same_rows(data.run(conversion.conform_to_schema), expected)


def test_captures_every_violation_with_error_message(data):
    actual = [
        row | {"message": bool(row["message"])}
        for row in collect_rows(data.run(conversion.capture_rejected_rows))
    ]
    expected = [
        (msg.message_id, msg.topic, msg.outcome, *violation.split(":", 1), True)
        for msg in data.deliveries(*TOPIC_SCHEMAS)
        for violation in msg.verdict.violations
    ]
    assert_same_rows(actual, expected)


def test_json_output_is_compact_and_html_safe(data):
    def build_expected_json(entry):
        non_null_fields = {
            key: value for key, value in entry.items() if value is not None
        }
        compact_json = json.dumps(
            non_null_fields, ensure_ascii=False, separators=(",", ":")
        )
        return re.sub(
            "[<>&='\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]",
            lambda match: rf"\u{ord(match[0]):04x}",
            compact_json,
        )

    assert_same_rows(
        data.run(conversion.rows_to_json),
        [
            (entry["id"], build_expected_json(entry))
            for entry in data.table("catalog_entries")
        ],
    )


def test_only_rows_with_non_finite_numbers_fail_serialization(data):
    serialized_df = data.run(conversion.failsafe_rows_to_json)
    usage_records = data.table("usage_records")
    actual = serialized_df.selectExpr(
        "record_id", "isnull(error_message)", "isnull(stacktrace)"
    )
    assert_same_rows(
        actual,
        [(row["record_id"], is_finite(row), is_finite(row)) for row in usage_records],
    )
    successful_rows = serialized_df.filter("error_message IS NULL").collect()
    parsed_rows = [rules.parse(row.payload) for row in successful_rows]
    # Stored rows with a null tag or an invalid clock value still serialize, although they would be rejected on load.
    round_trip_rows = [
        rules.validate_value(row, data.schemas["usage_v1"]).record
        | {"tags": row["tags"], "clock": row.get("clock")}
        for row in parsed_rows
    ]
    assert_same_rows(round_trip_rows, filter(is_finite, usage_records))
    for row in serialized_df.filter("error_message IS NOT NULL").collect():
        assert str(row.record_id) in row.payload and re.search(
            "NaN|Infinity", row.payload
        )


def test_string_envelopes_serialize_row_and_clear_error(data):
    actual = [
        row
        | {
            name: rules.parse(row[name])["record_id"]
            for name in ("original", "payload")
        }
        for row in collect_rows(data.run(conversion.envelopes_to_strings))
    ]
    failed_ids = [
        row["record_id"] for row in data.table("usage_records") if not is_finite(row)
    ]
    assert_same_rows(
        actual, [(record_id, record_id, None, None) for record_id in failed_ids]
    )


def _encode_leaf_value(value):
    match value:
        case float():
            return None, value
        case bool():
            return json.dumps(value), None
        case bytes():
            return base64.b64encode(value).decode(), None
        case Decimal():
            return f"{value:.9f}", None
        case datetime():
            return value.isoformat(timespec="microseconds").replace("+00:00", "Z"), None
        case date() | int() | str():
            return str(value), None


def test_flattens_non_null_values_to_leaf_rows(data):
    expected = []
    for row in data.table("usage_records"):
        leaves = [
            (name, None, value)
            for name, value in row.items()
            if name not in ("tags", "props")
        ]
        leaves += [("tags", position, tag) for position, tag in enumerate(row["tags"])]
        leaves += [
            (f"props.{name}", None, value)
            for name, value in (row["props"] or {}).items()
        ]
        expected += [
            (row["record_id"], path, position, *_encode_leaf_value(value))
            for path, position, value in leaves
            if value is not None
        ]
    assert_same_rows(data.run(conversion.typed_to_table_rows), expected)


def test_strict_sink_schema_rejects_rows_missing_required_fields(data):
    required_fields = sorted(
        field["name"]
        for field in data.schemas["usage_strict"]
        if field["mode"] == "REQUIRED"
    )

    def build_expected_row(row):
        missing_fields = [name for name in required_fields if row[name] is None]
        non_null_fields = sorted(
            name for name, value in row.items() if value is not None
        )
        if missing_fields:
            return (
                row["record_id"],
                False,
                missing_fields,
                None,
                "no value for " + ", ".join(missing_fields),
            )
        return row["record_id"], True, [], non_null_fields, None

    assert_same_rows(
        data.run(conversion.failsafe_typed_to_table_rows),
        map(build_expected_row, data.table("usage_records")),
    )
