"""Helpers for building small DataFrames and comparing results as multisets of rows."""

import math
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from millrace.session import create_literal_df
from millrace.sources.topics import MESSAGE_COLUMNS

BASE_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)


def at(**offset):
    """Return ``BASE_TIME`` plus an offset given as ``timedelta`` keyword arguments."""
    return BASE_TIME + timedelta(**offset)


def message(
    message_id, payload, event_time=BASE_TIME, sender="s", topic="t", **attributes
):
    return (
        message_id,
        topic,
        sender,
        event_time,
        payload.encode() if isinstance(payload, str) else payload,
        attributes,
    )


def messages(spark, rows):
    return create_literal_df(spark, rows, MESSAGE_COLUMNS)


def create_payload_df(spark, payloads):
    """Create a DataFrame with columns ``place`` (the input index) and ``payload``."""
    return create_literal_df(
        spark, list(enumerate(payloads)), "place int, payload string"
    ).repartition(2)


def collect_rows(df):
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return df.toArrow().to_pylist()


def column(df, name):
    """Collect one column of a DataFrame derived from ``create_payload_df``, in input order."""
    return [
        row[name]
        for row in sorted(
            collect_rows(df.select("place", name)), key=lambda row: row["place"]
        )
    ]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates.

    Rows are dicts, or tuples in column order.
    """
    actual, expected = (
        actual if isinstance(actual, list) else collect_rows(actual)
    ), list(expected)
    if expected and not isinstance(expected[0], dict):
        actual = [tuple(row.values()) for row in actual]
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if extra or missing:
        pytest.fail(
            f"{len(extra)} extra: {extra[:2]!s:.1500}\n{len(missing)} missing: {missing[:2]!s:.1500}"
        )


def _to_hashable(value):
    match value:
        case dict():
            return (
                "object",
                *((key, _to_hashable(value[key])) for key in sorted(value)),
            )
        case list() | tuple():
            return tuple(map(_to_hashable, value))
        case bool():
            return ("boolean", value)
        case float() if math.isnan(value):
            return ("not a number",)
        case datetime() if value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df):
    """Run the query and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def count_files_read(df):
    """Run a simple read query and return the number of files scanned."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()
