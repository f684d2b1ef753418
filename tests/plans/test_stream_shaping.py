import re

from millrace.plans import stream_shaping
from tests.support import rules
from tests.support.frames import assert_same_rows


def test_redelivered_messages_are_deduplicated(data):
    expected = [
        {"message_id": d.message_id} | d.record for d in data.messages("usage") if d.ok
    ]
    assert_same_rows(data.run(stream_shaping.stream_dedup_redeliveries), expected)


def test_upsert_keeps_latest_update_per_id(data):
    updates = [d for d in data.deliveries("catalog", "reseller") if d.ok]
    updates.sort(key=lambda d: (d.event_time, d.topic == "catalog", d.message_id))
    latest_by_id = {
        d.record["id"]: (*d.record.values(), d.event_time, d.topic, d.message_id)
        for d in updates
    }
    assert_same_rows(
        data.run(stream_shaping.stream_upsert_latest), latest_by_id.values()
    )


def test_array_elements_are_validated_individually(data):
    expected = []
    for d in data.deliveries("usage"):
        payload = rules.parse_single_value(d.text)
        for position, value in (
            enumerate(payload)
            if isinstance(payload, list)
            else [(None, rules.parse(d.text))]
        ):
            result = rules.validate_value(value, d.schema)
            field_values = (
                result.record[name] if result.ok else None
                for name in ("record_id", "amount", "seen_at")
            )
            expected.append((d.message_id, position, result.outcome, *field_values))
    assert_same_rows(data.run(stream_shaping.stream_unbatch_arrays), expected)


def test_parcel_pieces_are_exploded_into_child_rows(data):
    expected = [
        (d.message_id, d.record["parcel_id"], position, *piece.values())
        for d in data.deliveries("parcels")
        if d.ok
        for position, piece in enumerate(d.record["pieces"])
    ]
    assert_same_rows(data.run(stream_shaping.stream_child_table), expected)


def test_rows_are_routed_to_tables_by_field_values(data):
    def to_expected_row(row):
        site, usage_type = row["site"], row["usage_type"]
        is_routable = all(
            re.fullmatch("[a-z0-9_]{1,40}", value or "") for value in (site, usage_type)
        )
        destination = f"demo-co:site_{site}.usage_{usage_type}" if is_routable else None
        return destination, row["record_id"], site, usage_type, row["amount"]

    assert_same_rows(
        data.run(stream_shaping.route_by_template),
        map(to_expected_row, data.loaded("usage")),
    )
