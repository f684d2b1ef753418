"""Load a folder of input tables into plain Python to compute expected test results."""

import json
import math
from dataclasses import dataclass
from datetime import datetime
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.support import rules

TOPIC_SCHEMAS = {
    "usage": "usage_v1",
    "catalog": "catalog_v1",
    "reseller": "catalog_v1",
    "parcels": "parcels_v1",
}


def truncate_to_millis(moment):
    return moment.replace(microsecond=moment.microsecond // 1000 * 1000)


def truncate_to_hour(moment):
    return moment.replace(minute=0, second=0, microsecond=0)


def format_timestamp(moment):
    return f"{truncate_to_millis(moment):%Y-%m-%d %H:%M:%S.%f}"


def to_attribute_records(entries):
    return [{"key": key, "value": value} for key, value in sorted(entries or [])]


def is_finite(usage):
    return all(
        math.isfinite(value or 0)
        for value in (usage["score"], (usage["props"] or {}).get("ratio"))
    )


def find_strict_violations(usage):
    """Return a typed usage row's violations of the ``usage_strict`` schema."""
    required = ("account_id", "amount", "record_id", "seen_at", "usage_type")
    clock_result = rules.validate_value(
        {"clock": usage["clock"]}, [{"name": "clock", "type": "TIME"}]
    )
    missing = [f"missing_required:{name}" for name in required if usage[name] is None]
    return (
        missing
        + clock_result.violations
        + ["type_mismatch:tags"] * (None in usage["tags"])
    )


def get_payload_text(record):
    return (
        record["payload_string"]
        if record["payload_bytes"] is None
        else rules.decode_payload(record["payload_bytes"])
    )


def parse_log_entry(text):
    """Parse a log line, returning None if it is not a valid entry."""
    entry = rules.parse(text) or {}
    has_text_fields = isinstance(entry.get("message"), str) and isinstance(
        entry.get("stacktrace"), str | None
    )
    is_valid = (
        has_text_fields
        and entry.get("data") is not None
        and entry.keys() <= {"message", "stacktrace", "data"}
    )
    return entry if is_valid else None


def group_by(items, key):
    groups = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


@dataclass
class Delivery:
    message_id: int
    topic: str
    ordering_key: str | None
    event_time: datetime
    payload: bytes | None
    attributes: list | None
    schema: list | None

    @cached_property
    def text(self):
        return rules.decode_payload(self.payload)

    @cached_property
    def verdict(self):
        return rules.validate_text(self.text, self.schema)

    @property
    def ok(self):
        return self.verdict.ok

    @property
    def outcome(self):
        return self.verdict.outcome

    @property
    def record(self):
        return self.verdict.record

    @property
    def retry_of(self):
        return dict(self.attributes or []).get("retry_of")


class Inputs:
    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)

    def run(self, plan):
        return plan(self.spark, self.folder)

    @cache
    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def schemas(self):
        return {
            row["schema_id"]: json.loads(row["schema_json"])
            for row in self.table("table_schemas")
        }

    @cached_property
    def _deliveries(self):
        return [
            Delivery(**row, schema=self.schemas.get(TOPIC_SCHEMAS.get(row["topic"])))
            for row in self.table("topic_messages")
        ]

    def deliveries(self, *topics):
        return [
            delivery
            for delivery in self._deliveries
            if not topics or delivery.topic in topics
        ]

    def messages(self, *topics):
        """Return deliveries deduplicated by topic and message ID."""
        return list(
            {
                (delivery.topic, delivery.message_id): delivery
                for delivery in self.deliveries(*topics)
            }.values()
        )

    def loaded(self, *topics):
        return [delivery.record for delivery in self.deliveries(*topics) if delivery.ok]

    @cached_property
    def lines(self):
        """Validation results for the file lines, keyed and ordered by line ID."""
        sorted_lines = sorted(
            self.table("json_file_lines"), key=lambda line: line["line_id"]
        )
        return {
            line["line_id"]: rules.validate_text(
                line["line_text"], self.schemas["usage_v1"]
            )
            for line in sorted_lines
        }

    @cached_property
    def sound_lines(self):
        return [result.record for result in self.lines.values() if result.ok]
