import json

from millrace.plans import error_sinks
from tests.support import rules
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.inputs import (
    to_attribute_records,
    parse_log_entry,
    format_timestamp,
    truncate_to_millis,
)


def _expected_message_dead_letters(data, convert_timestamp=truncate_to_millis):
    for failure in data.table("message_failures"):
        original = failure["original"] or {}
        payload_bytes = original.get("payload")
        attributes = to_attribute_records(original.get("attributes"))
        error = failure["error_message"], failure["stacktrace"]
        yield convert_timestamp(failure["event_time"]), rules.decode_payload(
            payload_bytes
        ), payload_bytes, attributes, *error


def _expected_text_dead_letters(data, convert_timestamp=truncate_to_millis):
    for failure in data.table("string_failures"):
        text = failure["original"]
        payload_bytes = None if text is None else text.encode()
        yield convert_timestamp(
            failure["event_time"]
        ), text, payload_bytes, [], failure["error_message"], failure["stacktrace"]


def _expected_log_entries(data):
    return [
        {
            "message": failure["error_message"],
            "stacktrace": failure["stacktrace"],
            "data": failure["original"],
        }
        for failure in data.table("string_failures")
        if failure["error_message"] is not None and failure["original"] is not None
    ]


def test_dead_letter_rows_use_original_payload(data):
    assert_same_rows(
        data.run(error_sinks.message_error_rows),
        _expected_message_dead_letters(data, format_timestamp),
    )
    assert_same_rows(
        data.run(error_sinks.string_error_rows),
        _expected_text_dead_letters(data, format_timestamp),
    )


def test_failed_messages_preserve_payload_bytes_and_attributes(data):
    assert_same_rows(
        data.run(error_sinks.write_message_errors), _expected_message_dead_letters(data)
    )


def test_unions_message_and_string_failures(data):
    assert_same_rows(
        data.run(error_sinks.union_failures),
        [*_expected_message_dead_letters(data), *_expected_text_dead_letters(data)],
    )


def test_log_entries_always_include_message_stacktrace_and_data(data):
    assert_same_rows(
        [
            json.loads(row["line_text"])
            for row in collect_rows(data.run(error_sinks.error_log_encode))
        ],
        _expected_log_entries(data),
    )


def test_error_log_round_trip_preserves_failures(data):
    actual = [
        row | {"line_text": json.loads(row["line_text"])}
        for row in collect_rows(data.run(error_sinks.write_error_log))
    ]
    assert_same_rows(
        actual,
        [
            entry | {"line_text": entry, "key_count": 3}
            for entry in _expected_log_entries(data)
        ],
    )


def test_invalid_log_lines_are_flagged(data):
    def build_expected_row(line):
        entry = parse_log_entry(line["line_text"])
        if entry is None:
            return line["line_id"], False, None, None, None, None, None
        json_type = rules.get_json_type(entry["data"])
        data_fields = (
            (entry["data"], None) if json_type == "string" else (None, entry["data"])
        )
        return (
            line["line_id"],
            True,
            entry["message"],
            entry.get("stacktrace"),
            json_type,
            *data_fields,
        )

    actual = [
        row
        | {"data_json": row["data_json"] and rules.parse_single_value(row["data_json"])}
        for row in collect_rows(data.run(error_sinks.error_log_decode))
    ]
    assert_same_rows(actual, map(build_expected_row, data.table("error_log_lines")))


def test_wraps_failed_inserts_in_string_envelopes(data):
    def build_expected_envelope(failed_insert):
        errors = [error for error in failed_insert["errors"] or [] if error is not None]
        message = {
            "errors": [
                {key: value for key, value in error.items() if value is not None}
                for error in errors
            ]
        }
        row_json = failed_insert["row_json"]
        return (
            failed_insert["insert_id"],
            failed_insert["event_time"],
            row_json,
            row_json,
            message,
            None,
            errors,
        )

    envelopes = collect_rows(data.run(error_sinks.wrap_insert_errors))
    actual = [
        row | {"error_message": json.loads(row["error_message"])} for row in envelopes
    ]
    assert_same_rows(actual, map(build_expected_envelope, data.table("insert_errors")))
