from datetime import datetime, time, timezone

from millrace.plans import table_writes
from tests.support import rules
from tests.support.frames import assert_same_rows
from tests.support.inputs import group_by, find_strict_violations


def test_file_loads_use_same_validation_as_streaming(data):
    assert_same_rows(data.run(table_writes.load_json_files), data.sound_lines)


def test_one_malformed_line_fails_the_whole_file(data):
    expected = []
    sorted_lines = sorted(
        data.table("json_file_lines"), key=lambda line: line["line_id"]
    )
    for file_name, lines in group_by(
        sorted_lines, lambda line: line["file_name"]
    ).items():
        texts = [line["line_text"] for line in lines]
        parse_failures = (
            (0, line_number, rules.PARSE_ERROR_PREFIX + text)
            for line_number, text in enumerate(texts, 1)
            if rules.parse(text) is None
        )
        expected.append(
            (file_name, len(lines), *next(parse_failures, (len(lines), None, None)))
        )
    assert_same_rows(data.run(table_writes.json_to_rows), expected)


def test_default_writes_create_and_then_append(data):
    assert_same_rows(
        data.run(table_writes.write_table),
        data.table("catalog_entries") + data.loaded("reseller"),
    )


def test_truncate_write_replaces_existing_rows(data):
    assert_same_rows(data.run(table_writes.write_table_truncate), data.sound_lines)


def test_write_if_empty_rejects_non_empty_table(data):
    row_count = len(data.table("catalog_entries"))
    third_outcome = "not_empty" if row_count else "written"
    expected = [
        (1, "missing_table", None),
        (2, "written", row_count),
        (3, third_outcome, row_count),
        (4, "written", row_count),
    ]
    assert_same_rows(data.run(table_writes.write_table_if_empty), expected)


def test_upsert_replaces_all_rows_with_matching_id(data):
    updates = sorted(
        (d for d in data.deliveries("catalog") if d.ok),
        key=lambda d: (d.event_time, d.message_id),
    )
    latest_by_id = {d.record["id"]: d.record for d in updates}
    unchanged_rows = [
        entry
        for entry in data.table("catalog_entries")
        if entry["id"] not in latest_by_id
    ]
    assert_same_rows(
        data.run(table_writes.upsert_latest_rows),
        [*unchanged_rows, *latest_by_id.values()],
    )


def test_merge_inserts_only_first_row_per_new_record_id(data):
    existing_ids = {row["record_id"] for row in data.table("usage_records")}
    first_by_id = {
        row["record_id"]: row
        for row in reversed(data.sound_lines)
        if row["record_id"] not in existing_ids
    }
    assert_same_rows(
        data.run(table_writes.merge_new_rows),
        [*data.table("usage_records"), *first_by_id.values()],
    )


def test_backfill_overwrites_only_partitions_in_date_range(data):
    start_date, end_date = table_writes.BACKFILL_DAYS

    def is_in_range(row):
        return (
            row["seen_at"] is not None
            and start_date <= row["seen_at"].date() <= end_date
        )

    rows = [row for row in data.table("usage_records") if not is_in_range(row)] + list(
        filter(is_in_range, data.sound_lines)
    )
    expected = [
        {"partition_day": row["seen_at"] and row["seen_at"].date()} | row
        for row in rows
    ]
    assert_same_rows(data.run(table_writes.backfill_partitions), expected)


def test_repair_fills_missing_timestamps_and_quarantines_remaining_invalid_rows(data):
    def to_expected_row(row):
        midnight = row["billing_day"] and datetime.combine(
            row["billing_day"], time(), timezone.utc
        )
        repaired_row = row | {"seen_at": row["seen_at"] or midnight}
        violations = find_strict_violations(repaired_row)
        return repaired_row | {
            "place": "quarantine" if violations else "table",
            "violations": violations,
        }

    assert_same_rows(
        data.run(table_writes.repair_table_in_place),
        map(to_expected_row, data.table("usage_records")),
    )
