import re

from millrace.plans import replays
from tests.support import rules
from tests.support.frames import assert_same_rows
from tests.support.inputs import (
    TOPIC_SCHEMAS,
    parse_log_entry,
    format_timestamp,
    get_payload_text,
)


def _get_field_values(result, *field_names):
    return [result.record[name] if result.ok else None for name in field_names]


def test_dead_letters_are_replayed_with_widened_schema(data):
    schema = data.schemas["usage_v2"]

    def to_expected_row(dead_letter):
        result = rules.validate_text(get_payload_text(dead_letter), schema)
        return (
            dead_letter["error_id"],
            result.outcome,
            *_get_field_values(result, *(field["name"] for field in schema)),
        )

    expected = [
        to_expected_row(dead_letter)
        for dead_letter in data.table("error_records")
        if dead_letter["topic"] == "usage"
    ]
    assert_same_rows(data.run(replays.replay_dead_letters), expected)


def test_first_repair_that_yields_valid_json_is_applied(data):
    expected = []
    for dead_letter in data.table("error_records"):
        text = dead_letter["payload_string"]
        if (
            dead_letter["topic"] not in TOPIC_SCHEMAS
            or text is None
            or rules.parse(text) is not None
        ):
            continue
        repair_name, repaired_text = rules.repair_json(text)
        outcome = rules.validate_text(
            repaired_text, data.schemas[TOPIC_SCHEMAS[dead_letter["topic"]]]
        ).outcome
        expected.append((dead_letter["error_id"], repair_name, repaired_text, outcome))
    assert_same_rows(data.run(replays.repair_dead_letters), expected)


def test_logged_records_are_unwrapped_once_and_validated(data):
    def to_expected_row(line):
        entry = parse_log_entry(line["line_text"])
        payload = entry and entry["data"]
        result = rules.validate_value(
            rules.parse(payload) if isinstance(payload, str) else payload,
            data.schemas["usage_v2"],
        )
        field_values = _get_field_values(
            result, "record_id", "usage_type", "amount", "seen_at", "coupon"
        )
        return line["line_id"], result.outcome if entry else "bad_entry", *field_values

    assert_same_rows(
        data.run(replays.replay_error_log),
        map(to_expected_row, data.table("error_log_lines")),
    )


def test_error_topic_redrive_reprocesses_every_failure(data):
    def to_expected_row(d):
        result = rules.validate_text(d.text, data.schemas["usage_v2"])
        *field_values, props = _get_field_values(
            result, "record_id", "usage_type", "coupon", "props"
        )
        return (
            format_timestamp(d.event_time),
            result.outcome,
            *field_values,
            props and props["unit"],
        )

    assert_same_rows(
        data.run(replays.redrive_error_topic),
        [to_expected_row(d) for d in data.deliveries("usage") if not d.ok],
    )


def test_encoded_payloads_are_fully_unwrapped(data):
    expected = []
    for d in data.messages():
        layer_count, text = rules.unwrap_json_strings(d.text)
        if layer_count:
            expected.append(
                (
                    d.topic,
                    d.message_id,
                    layer_count,
                    text,
                    rules.parse(text) is not None,
                )
            )
    assert_same_rows(data.run(replays.unwrap_encoded_payloads), expected)


def test_dormant_accounts_are_erased_from_table_and_dead_letters(data):
    usage_rows = data.table("usage_records")
    active_ids = {
        row["account_id"]
        for row in usage_rows
        if row["seen_at"] and row["seen_at"] >= replays.DORMANT_SINCE
    }
    erased_ids = {
        str(row["account_id"])
        for row in usage_rows
        if row["account_id"] not in {*active_ids, None}
    }

    def extract_account_ids(dead_letter):
        texts = (
            dead_letter["payload_string"],
            dead_letter["error_message"],
            rules.decode_payload(dead_letter["payload_bytes"]),
        )
        return {
            account_id
            for text in texts
            for account_id in re.findall(
                r"""account_id[: \\'"]+(-?[0-9]+)""", text or ""
            )
        }

    retained_rows = [
        row for row in usage_rows if str(row["account_id"]) not in erased_ids
    ]
    retained_dead_letters = [
        row
        for row in data.table("error_records")
        if not extract_account_ids(row) & erased_ids
    ]
    expected = [
        ("usage", row["record_id"], row["account_id"], row["amount"], None)
        for row in retained_rows
    ]
    expected += [
        ("dead_letter", row["error_id"], None, None, row["payload_bytes"])
        for row in retained_dead_letters
    ]
    assert_same_rows(data.run(replays.erase_accounts), expected)
