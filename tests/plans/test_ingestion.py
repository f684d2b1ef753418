import json
import re
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np

from millrace.plans import ingestion
from tests.support import rules
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.inputs import (
    to_attribute_records,
    group_by,
    format_timestamp,
    find_strict_violations,
    truncate_to_millis,
)


def test_ingest_appends_valid_messages_to_existing_rows(data):
    assert_same_rows(
        data.run(ingestion.ingest), data.table("usage_records") + data.loaded("usage")
    )


def test_new_consumer_skips_messages_published_before_it_attached(data):
    received_records = [
        d.record
        for d in data.deliveries("catalog")
        if d.ok and d.event_time >= ingestion.ATTACHED_AT
    ]
    assert_same_rows(
        data.run(ingestion.ingest_from_topic),
        data.table("catalog_entries") + received_records,
    )


def test_dead_letters_include_parse_and_validation_failures(data):
    def to_dead_letter_row(d):
        if d.outcome == "parse_error":
            error = rules.PARSE_ERROR_PREFIX + (d.text or "")
            return (
                truncate_to_millis(d.event_time),
                d.payload,
                to_attribute_records(d.attributes),
                error,
                None,
                None,
                True,
            )
        return (
            truncate_to_millis(d.event_time),
            None,
            [],
            None,
            d.verdict.violations,
            rules.parse(d.text),
            False,
        )

    actual = [
        row
        | {
            "row_json": rules.parse(row["row_json"]),
            "stacktrace": bool(row["stacktrace"]),
        }
        for row in collect_rows(data.run(ingestion.ingest_with_dead_letter))
    ]
    assert_same_rows(
        actual, [to_dead_letter_row(d) for d in data.deliveries("usage") if not d.ok]
    )


def test_restarts_do_not_lose_or_duplicate_rows(data):
    expected = [
        (
            ("target", *d.record.values(), None)
            if d.ok
            else ("dead_letter", None, None, None, truncate_to_millis(d.event_time))
        )
        for d in data.deliveries("catalog")
    ]
    assert_same_rows(data.run(ingestion.ingest_restart_recovery), expected)


def test_user_function_failures_go_to_a_separate_output(data):
    def to_expected_row(d):
        fields = [field or None for field in (d.text or "").split("|")]
        if len(fields) != 3:
            return (
                "function",
                None,
                None,
                None,
                truncate_to_millis(d.event_time),
                d.payload,
            )
        if fields[0] is None:
            return "rejected", None, None, None, truncate_to_millis(d.event_time), None
        return "loaded", *fields, None, None

    assert_same_rows(
        data.run(ingestion.ingest_with_user_function),
        map(to_expected_row, data.deliveries("legacy")),
    )


def test_nested_records_are_validated_at_every_level(data):
    assert_same_rows(data.run(ingestion.ingest_nested_records), data.loaded("parcels"))


def test_two_consumers_share_a_table(data):
    expected = data.table("catalog_entries") + data.loaded("catalog", "reseller")
    assert_same_rows(data.run(ingestion.ingest_shared_table), expected)


def test_user_tables_accept_only_rows_that_fit_their_column_types(data):
    schema_json = json.dumps(data.schemas["usage_v1"])
    fields = json.loads(
        schema_json.replace('"REQUIRED"', '"NULLABLE"').replace('"TIME"', '"STRING"')
    )

    def to_target_row(delivery):
        result = rules.validate_text(delivery.text, fields)
        if not result.ok:
            return None
        row = result.record
        payload = rules.parse(delivery.text)
        amount = row["amount"] and Decimal(payload["amount"]).quantize(
            Decimal("0.01"), ROUND_HALF_UP, Context(prec=40)
        )
        k = (row["props"] or {}).get("k")
        if (
            abs(amount or 0) >= 10**16
            or not -(2**31) <= (k or 0) < 2**31
            or abs(row["score"] or 0) >= 2**128 - 2**103
        ):
            return None
        score = row["score"] and float(np.float32(row["score"]))
        return "target", row["record_id"], score, amount, row["clock"], k, None

    def to_dead_letter_row(error_time):
        return "dead_letter", *[None] * 5, error_time

    expected = [
        to_target_row(delivery)
        or to_dead_letter_row(truncate_to_millis(delivery.event_time))
        for delivery in data.deliveries("usage")
    ]
    expected += [
        to_dead_letter_row(row["error_time"]) for row in data.table("error_records")
    ]
    assert_same_rows(data.run(ingestion.ingest_into_user_tables), expected)


def test_failures_are_published_to_error_topic_with_error_details(data):
    def to_expected_row(delivery):
        if delivery.ok:
            return "target", delivery.record["parcel_id"], *[None] * 5
        text = delivery.text
        violations = delivery.verdict.violations
        parse_message = None if violations else rules.PARSE_ERROR_PREFIX + (text or "")
        published = (
            None if text is None else text.encode(),
            ["errorMessage", "timestamp"],
            format_timestamp(delivery.event_time),
        )
        return "error_topic", None, *published, parse_message, violations or None

    assert_same_rows(
        data.run(ingestion.launch_with_error_topic),
        map(to_expected_row, data.deliveries("parcels")),
    )


def test_each_delivery_is_loaded_by_first_stage_with_compatible_schema(data):
    pre_upgrade_stages = [
        ("ingest", "usage_strict"),
        ("replay_1", "usage_v1"),
        ("replay_2", "usage_v2"),
    ]
    post_upgrade_stages = [("ingest", "usage_v1"), ("replay_2", "usage_v2")]

    def to_expected_row(delivery):
        for stage, schema_id in (
            pre_upgrade_stages
            if delivery.event_time < ingestion.UPGRADED_AT
            else post_upgrade_stages
        ):
            if (
                result := rules.validate_text(delivery.text, data.schemas[schema_id])
            ).ok:
                return (
                    stage,
                    *map(
                        result.record.get,
                        ("record_id", "usage_type", "amount", "seen_at", "coupon"),
                    ),
                    None,
                )
        return "dead_letter", *[None] * 5, truncate_to_millis(delivery.event_time)

    assert_same_rows(
        data.run(ingestion.ingest_and_replay),
        map(to_expected_row, data.deliveries("usage")),
    )


def test_typed_stream_dead_letters_rows_that_violate_table_schema(data):
    def to_expected_row(row):
        if violations := find_strict_violations(row):
            id_only_row = dict.fromkeys(row) | {"record_id": row["record_id"]}
            return {
                "destination": "dead_letter",
                "violations": violations,
                **id_only_row,
            }
        return {"destination": "target", "violations": [], **row}

    assert_same_rows(
        data.run(ingestion.stream_typed_with_rejects),
        map(to_expected_row, data.table("usage_records")),
    )


def test_configured_ingests_start_only_with_valid_parameters(data):
    def to_expected_row(job):
        table = job["table_spec"]
        schema = data.schemas.get(job["schema_id"])
        dead_letter_table = job["deadletter_spec"]
        if dead_letter_table is None and table is not None:
            dead_letter_table = table + "_error_records"
        resolved_options = (
            job["job_name"],
            "subscription" if job["use_subscription"] else "topic",
            dead_letter_table,
        )
        has_valid_specs = all(
            re.fullmatch(r"[\w-]+:[\w-]+\.[\w-]+", name or "", re.ASCII)
            for name in (table, dead_letter_table)
        )
        if not (schema and has_valid_specs):
            return *resolved_options, False, None, None
        received = [
            d
            for d in data.deliveries(job["topic"])
            if job["use_subscription"] or d.event_time >= job["start_time"]
        ]
        loaded_count = sum(rules.validate_text(d.text, schema).ok for d in received)
        return *resolved_options, True, loaded_count, len(received) - loaded_count

    assert_same_rows(
        data.run(ingestion.launch_configured_ingests),
        map(to_expected_row, data.table("launch_options")),
    )


def test_ingestion_time_partitioning_uses_publish_date(data):
    expected = [
        {"partition_day": d.event_time.date()} | d.record
        for d in data.deliveries("catalog")
        if d.ok
    ]
    assert_same_rows(data.run(ingestion.write_time_partitioned), expected)


def test_audit_accounts_for_every_delivery(data):
    expected = []
    for day, group in group_by(
        data.deliveries("parcels"), lambda d: d.event_time.date()
    ).items():
        loaded_count = sum(d.ok for d in group)
        expected.append((day, len(group), loaded_count, len(group) - loaded_count, 0))
    assert_same_rows(data.run(ingestion.ingest_audit), expected)


def test_mid_stream_compaction_preserves_rows(data):
    assert_same_rows(data.run(ingestion.compact_ingested_table), data.loaded("catalog"))


def test_each_upgrade_phase_is_validated_against_its_own_schema(data):
    v2_results = [
        (d, rules.validate_text(d.text, data.schemas["usage_v2"]))
        for d in data.deliveries("usage")
    ]
    expected = [
        result.record
        for d, result in v2_results
        if (d.ok if d.event_time < ingestion.UPGRADED_AT else result.ok)
    ]
    assert_same_rows(data.run(ingestion.stream_schema_upgrade), expected)


def _to_received_row(d):
    return (
        d.message_id,
        d.topic,
        d.ordering_key,
        d.event_time,
        d.payload,
        to_attribute_records(d.attributes),
    )


def test_resumed_subscription_receives_every_delivery_exactly_once(data):
    assert_same_rows(
        data.run(ingestion.read_subscription),
        map(_to_received_row, data.deliveries("catalog")),
    )


def test_topic_reader_skips_deliveries_published_before_it_attached(data):
    new_deliveries = [
        d for d in data.deliveries("catalog") if d.event_time >= ingestion.ATTACHED_AT
    ]
    assert_same_rows(
        data.run(ingestion.read_topic), map(_to_received_row, new_deliveries)
    )


def test_typed_stream_is_appended_unchanged(data):
    assert_same_rows(data.run(ingestion.stream_append), data.table("usage_records"))
