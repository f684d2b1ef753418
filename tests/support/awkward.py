"""Edge-case, skewed and empty variants of the sample tables.

All rows are synthetic test data, including the deliberately corrupted payloads.
"""

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.operators.skew import HOT_KEY_ROWS
from millrace.plans.workspace import INPUT_COLUMNS
from tests.support.frames import at

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
SPECIAL_CHARS_TEXT = "a\0\x0b\x1f\x7f\r\n\t\"'\\u001F\\<&=>/\N{LINE SEPARATOR}\N{GRINNING FACE}\N{FULLWIDTH TILDE}${x}"
# Strings that mimic the parser's internal markers, in both raw and escaped form.
FORGED_MARKER_TEXTS = [
    '"\ufdd0number\ufdd112"',
    '"\\uFDD0deep\\ufdd15B5D"',
    '"\\ufdd0string\ufdd1x"',
    '"x\\"\ufdd0number\ufdd11"',
]


def build_nested_json(depth, leaf_json="1e2"):
    """Return JSON text with ``leaf_json`` nested inside ``depth`` levels of objects and arrays."""
    pair_count, remainder = divmod(depth, 2)
    return (
        '{"a":[' * pair_count
        + '{"a":' * remainder
        + leaf_json
        + "}" * remainder
        + ',"]"]}' * pair_count
    )


def _build_usage_json(extra_fields):
    return '{"record_id":7,"usage_type":"call",' + extra_fields + "}"


USAGE_TEXTS = [
    *(
        "",
        " \t",
        "null",
        "42",
        '"x"',
        "{}",
        "[]",
        "[{}] x",
        "{'record_id':1}",
        '{"record_id":1,}',
        '{"record_id":12',
    ),
    BOM + _build_usage_json('"site":"north"'),
    " \r" + _build_usage_json('"site":\r"north"') + " trailing {",
    _build_usage_json('"record_id":"-0008","site":"a b"'),
    _build_usage_json('"site":"' + "x" * 41 + '"'),
    _build_usage_json('"site":"_x__y_"'),
    _build_usage_json('"site":"x_y"'),
    _build_usage_json('"usage_type":null'),
    _build_usage_json(
        '"amount":1.00000000049999999999999999999999999999999999,"score":1e-7,"build":1.5E3,"account_id":12e2'
    ),
    _build_usage_json(
        '"amount":"1e-2000000000","score":-0.0,"tags":[1,true,"[x]","{"]'
    ),
    _build_usage_json(
        '"amount":1e29,"score":1e400,"extra:key":123456789012345678901234567890123456789012345'
    ),
    _build_usage_json(
        '"seen_at":"1601-03-09 02:30:00.000001+19:00","local_at":"2025-03-09T02:30:00","billing_day":"0001-01-01"'
    ),
    _build_usage_json('"seen_at":"2025-02-22T00:00:00Z","digest":"","props":{}'),
    _build_usage_json(
        '"seen_at":"2025-03-04T00:59:59.999999+01:00","digest":"AQI=","props":{"k":9223372036854775807}'
    ),
    _build_usage_json(
        '"digest":1234,"billing_day":"2025-02-29","clock":"24:00:00","tags":["a",null],"props":"{}"'
    ),
    _build_usage_json('"coupon":"c","props":{"unit":"s"}'),
    _build_usage_json('"entry_id":' + json.dumps(SPECIAL_CHARS_TEXT)),
    " ["
    + _build_usage_json('"amount":1.5e-3')
    + ',null,[{}],"{}",'
    + _build_usage_json('"a":1')
    + "]\t",
    "[" + _build_usage_json('"site":"x"') + "],[1]",
    json.dumps(json.dumps(" " + json.dumps(_build_usage_json('"site":"x"')))),
    '"\\u0022\\u005cu0022deep\\u005cu0022\\u0022" ',
    '"a" "b"',
    '""',
    _build_usage_json(
        f'"site" :{FORGED_MARKER_TEXTS[0]},"tags":[{",".join(FORGED_MARKER_TEXTS)}]'
    ),
    _build_usage_json(
        f'"account_id":{FORGED_MARKER_TEXTS[0]},{FORGED_MARKER_TEXTS[0]}:1,{FORGED_MARKER_TEXTS[1]}:2,{FORGED_MARKER_TEXTS[2]}:{FORGED_MARKER_TEXTS[1]}'
    ),
    _build_usage_json(f'"site":{build_nested_json(501)}'),
    f"[{_build_usage_json('"site":' + build_nested_json(501))},{_build_usage_json('"site":"beside"')}]",
]
PARCEL_TEXTS = [
    '{"parcel_id":1,"receiver":{"town":"","geo":{}},"pieces":null}',
    '{"parcel_id":2,"receiver":{"town":"a"},"receiver":{}}',
    '{"parcel_id":3,"pieces":[{"entry_id":"a"},{"quantity":1}]}',
    '{"parcel_id":4,"pieces":[{"entry_id":"a","marks":null},{"entry_id":"a","marks":["m","m"],"price":"2.5"}]}',
    '{"pieces":[{"entry_id":"a","parcel_id":5},null]}',
]
SANDBOX_TEXTS = [
    '{"":{"":1},"grid":[[1,{"hidden":1}],[]],"mixed":[1,2.0,1e2],"wide":1e40,"Probe":[]}',
    '{"":{"":null},"grid":[],"mixed":null,"wide":1,"list":[{"a":1},{"a":2,"b":true},null]}',
    '{"down":' * 60 + "1" + "}" * 60,
    f'{{"forged":[{",".join(FORGED_MARKER_TEXTS)}]}}',
]
CATALOG_TEXTS = [
    '{"id":""}',
    '{"id":"tie","name":"a"}',
    '{"id":"tie"}',
    '{"id":"TIE","description":""}',
    '{"id":1.50}',
]
LEGACY_TEXTS = ["||", "a||", "a|b", "a|b|c|d", f"{SPECIAL_CHARS_TEXT}| |\n"]
LOG_TEXTS = [
    BOM + '{"message":"m","data":1}',
    '{"message":"","data":""}',
    '{"message":"m","data":null}',
    '{"message":1e50,"data":1}',
    '{"message":"m","stacktrace":1,"data":1}',
    '{"message":"m","Data":1,"data":1}',
    '{"message":"m","stacktrace":null,"data":1.234567890123456789012e3}',
    '{"message":"m","data":'
    + _build_usage_json('"amount":12345678901234567890.1234567895e0')
    + "}",
    *(json.dumps({"message": "m", "data": text}) for text in USAGE_TEXTS),
]
STACK_TRACES = [
    None,
    "",
    "\n",
    ": x",
    "Caused by: A: x",
    "A\r\nCaused by: B\r\r\n at\n Caused by: C",
]
STACK_TRACES += ["A\nCaused by: Caused by: B"]


def write_edge_case_dataset(sample_folder, folder):
    _write_with_extra_rows(_build_edge_case_rows(), sample_folder, folder)


def write_skewed_dataset(sample_folder, folder):
    _write_with_extra_rows(
        _build_hot_key_rows(range(HOT_KEY_ROWS + 2000)), sample_folder, folder
    )


def write_empty_dataset(sample_folder, folder):
    for name in INPUT_COLUMNS:
        table = pq.read_table(f"{sample_folder}/{name}.parquet")
        is_config_table = name in ("table_schemas", "launch_options")
        pq.write_table(
            table if is_config_table else table.slice(0, 0), folder / f"{name}.parquet"
        )


def _write_with_extra_rows(extra_rows_by_table, sample_folder, folder):
    for name in INPUT_COLUMNS:
        sample_table = pq.read_table(f"{sample_folder}/{name}.parquet")
        extra_table = pa.Table.from_pylist(
            extra_rows_by_table.get(name, []), sample_table.schema
        )
        (folder / f"{name}.parquet").mkdir()
        for part_index, table in enumerate((extra_table, sample_table)):
            pq.write_table(
                table, folder / f"{name}.parquet" / f"part-{part_index}.parquet"
            )


def _build_hot_key_rows(row_ids):
    """Return skewed rows, keyed by table name.

    Includes one failure that most messages retry, one heavily duplicated delivery, and hot keys
    for catalog IDs, files, inserts and errors.
    """
    failure = {
        "message_id": -1,
        "topic": "catalog",
        "ordering_key": "hot",
        "event_time": at(hours=23),
        "payload": b"{",
    }
    retry = failure | {"payload": b'{"id":"hot"}', "attributes": [("retry_of", "-1")]}
    line = {"file_name": "big", "line_text": _build_usage_json('"site":"x"')}
    insert_error = {
        "insert_id": 1,
        "table_spec": "a:b.c",
        "errors": [{"reason": "timeout"}],
    }
    dead_letter = {"topic": "usage", "error_time": at(), "attributes": []}
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return {
        "topic_messages": [
            failure,
            *(
                retry | {"message_id": n, "event_time": at(hours=22, seconds=n)}
                for n in row_ids
            ),
            *(failure | {"topic": "usage"} for _ in row_ids),
        ],
        "catalog_entries": [{"id": key} for key in ("hot", "kept") for _ in row_ids],
        "json_file_lines": [line | {"line_id": n} for n in row_ids]
        + [line | {"line_id": len(row_ids), "line_text": "{"}],
        "insert_errors": [
            insert_error | {"row_json": str(n), "event_time": at(seconds=n // 2)}
            for n in row_ids
        ],
        "error_records": [
            dead_letter
            | {"error_id": n, "error_message": f"lost {n}".translate(digits_to_letters)}
            for n in row_ids
        ],
    }


def _build_edge_case_rows():
    ids = count(-1000)
    texts = [None, SPECIAL_CHARS_TEXT, *USAGE_TEXTS]
    timestamp = at(microseconds=999_999)
    error = {"reason": "invalid", "location": None, "message": SPECIAL_CHARS_TEXT}
    dead_letter = {
        "topic": "usage",
        "error_time": datetime(2025, 2, 1, tzinfo=timezone.utc),
        "attributes": [],
    }
    launch_options = {
        "topic": "usage",
        "start_time": timestamp,
        "schema_id": "usage_v1",
    }
    usage_row = {"record_id": 7, "usage_type": "call", "tags": []}
    return {
        "topic_messages": _deliveries(),
        "launch_options": [
            launch_options | {"job_name": "bare", "schema_id": None},
            launch_options
            | {"job_name": "cased", "topic": "it's", "table_spec": "A-:_.9"},
            launch_options | {"job_name": "broken", "table_spec": "a:b.c\n"},
        ],
        "usage_records": [
            usage_row,
            usage_row | {"tags": ["a", None], "score": 5e-324},
            usage_row | {"clock": "25:00", "props": {}},
            usage_row | {"props": {"ratio": float("-inf")}, "amount": Decimal(0)},
            usage_row
            | {
                "site": SPECIAL_CHARS_TEXT,
                "score": -0.0,
                "amount": Decimal("1e-9"),
                "digest": bytes(range(99)),
            },
            usage_row | {"score": 1.7976931348623157e308, "props": {}},
            usage_row
            | {
                "local_at": datetime(2025, 3, 9, 2, 30),
                "billing_day": date(1999, 1, 1),
            },
            usage_row
            | {
                "seen_at": datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc),
                "props": {"k": -(2**63)},
            },
        ],
        "catalog_entries": [
            {"id": "tie", "name": " \t "},
            {"id": "tie", "name": "  "},
            {"id": "", "name": SPECIAL_CHARS_TEXT},
        ],
        "json_file_lines": [
            {
                "line_id": next(ids),
                "file_name": f"odd/{len(text) % 5}",
                "line_text": text,
            }
            for text in (
                BOM + _build_usage_json('"site":"x"'),
                _build_usage_json('\n"site":"x"'),
                *USAGE_TEXTS,
            )
        ],
        "error_log_lines": [
            {"line_id": next(ids), "file_name": "odd", "line_text": text}
            for text in LOG_TEXTS
        ],
        "string_failures": [
            {
                "failure_id": next(ids),
                "event_time": timestamp,
                "original": text,
                "payload": text,
                "error_message": text,
            }
            for text in texts
        ],
        "message_failures": [
            {"failure_id": next(ids), "event_time": timestamp, "original": original}
            for original in (
                None,
                {},
                {
                    "payload": b"a\xed\xa0\x80\xf0\x9f",
                    "attributes": [("b", None), ("B", "")],
                },
            )
        ],
        "insert_errors": [
            {
                "insert_id": len(errors or []),
                "table_spec": spec,
                "event_time": timestamp,
            }
            | {"row_json": str(errors), "errors": errors}
            for spec in ("", "a/b=c")
            for errors in (
                None,
                [],
                [None],
                [{}],
                [None, error],
                [error | {"reason": "Invalid"}] * 3,
            )
        ],
        "error_records": [
            *(
                dead_letter | {"error_id": next(ids), "payload_string": text}
                for text in texts
            ),
            *(
                dead_letter
                | {
                    "error_id": next(ids),
                    "payload_bytes": text.encode(),
                    "error_message": text,
                }
                for text in USAGE_TEXTS
            ),
            *(
                dead_letter | {"error_id": next(ids), "stacktrace": trace}
                for trace in STACK_TRACES * 2
            ),
        ],
        "triage_labels": [{"error_id": -5, "cause": "outage"}],
    }


def _deliveries():
    ids, rows = count(-500), []

    def add_delivery(topic, payload, event_time=at(days=8), sender=None, retry_of=None):
        attributes = (
            None if retry_of is None else [("retry_of", str(retry_of)), ("", "")]
        )
        payload_bytes = payload.encode() if isinstance(payload, str) else payload
        row = {
            "message_id": next(ids),
            "topic": topic,
            "ordering_key": sender,
            "event_time": event_time,
        }
        rows.append(row | {"payload": payload_bytes, "attributes": attributes})
        return row["message_id"]

    for topic, payloads in {
        "usage": [
            *USAGE_TEXTS,
            _build_usage_json('"site":"v?"').encode().replace(b"?", b"\xff"),
        ],
        "parcels": PARCEL_TEXTS,
        "sandbox": SANDBOX_TEXTS,
        "catalog": CATALOG_TEXTS,
        "reseller": CATALOG_TEXTS,
        "legacy": LEGACY_TEXTS,
    }.items():
        for payload in (None, b"\xff\xfe", *payloads):
            add_delivery(topic, payload)
    for offset in (
        {"minutes": -30},
        {"minutes": 30},
        {"minutes": 60, "microseconds": 1},
        {},
    ):
        failure_id = add_delivery("catalog", "{", at(days=3, **offset), "bursty")
    for offset in (
        {"microseconds": -1},
        {"hours": 6},
        {"hours": 6},
        {"hours": 6, "microseconds": 1},
    ):
        add_delivery("catalog", '{"id":"r"}', at(days=3, **offset), retry_of=failure_id)
    add_delivery("reseller", '{"id":"r"}', at(days=3), retry_of=failure_id)
    add_delivery("catalog", '{"id":"r"}', at(days=3), retry_of=f" {failure_id}")
    cycle_start_id = add_delivery("legacy", "", retry_of=rows[-1]["message_id"] + 1)
    add_delivery("legacy", "", retry_of=cycle_start_id)
    return rows + rows[::3]
