import base64
import json

from millrace.plans import exports
from tests.support import rules
from tests.support.frames import assert_same_rows, collect_rows
from tests.support.inputs import is_finite


def test_exports_each_row_as_json_or_dead_letter(data):
    def build_expected_row(row):
        if not is_finite(row):
            return row["record_id"], False, None, None, None, None, None
        non_null_fields = sorted(
            name for name, value in row.items() if value is not None
        )
        seen_at = row["seen_at"] and f"{row['seen_at']:%Y-%m-%dT%H:%M:%S.%f}Z"
        digest = (
            None if row["digest"] is None else base64.b64encode(row["digest"]).decode()
        )
        return (
            row["record_id"],
            True,
            row["tags"],
            non_null_fields,
            row["amount"],
            seen_at,
            digest,
        )

    actual = [
        row
        | {
            "document": row["document"]
            and rules.parse_single_value(row["document"])["tags"]
        }
        for row in collect_rows(data.run(exports.export_table_json))
    ]
    assert_same_rows(actual, map(build_expected_row, data.table("usage_records")))


def test_json_round_trip_preserves_valid_rows(data):
    def is_valid_row(row):
        clock_validation = rules.validate_text(
            json.dumps({"clock": row["clock"]}), [{"name": "clock", "type": "TIME"}]
        )
        return is_finite(row) and None not in row["tags"] and clock_validation.ok

    assert_same_rows(
        data.run(exports.json_round_trip),
        filter(is_valid_row, data.table("usage_records")),
    )
