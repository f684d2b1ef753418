"""Tests for WARC reading and writing. All records and corruption cases are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import warc
from millrace.llm.warc_format import Gap, Record, scan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

INPUT_SCHEMA = "page_id long, url string, html string"
PAYLOADS = [generate_text(i, 40 * i).encode() for i in range(6)]


def record(payload, length=None, extra=""):
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
        f"{extra}WARC-Block-Digest: sha1:{digest}\r\ncontent-length: {length or len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def scan_archive(archive, **limits):
    items = list(scan(io.BytesIO(archive), **limits))
    spans = list(dict.fromkeys(item[:2] for item in items))
    assert [0, *(end for _, end in spans)] == [
        *(start for start, _ in spans),
        len(archive),
    ]
    return items


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"junk \x1f\x8b\x08 and WARC/1.0\r\n more junk", "no_version_line"),
        (random.Random(0).randbytes(8_190), "no_version_line"),
        (random.Random(0).randbytes(3_000_000), "no_version_line"),
        (record(b"content", length=3), "bad_length"),
        (record(b"content", length=30), "bad_length"),
        (record(b"content", length="seven"), "bad_length"),
        (record(b"content", length=999_999), "truncated_record"),
        (record(b"content", length=10**12), "too_large"),
        (record(b"content")[:50], "bad_header"),
        (record(b"content").replace(b"WARC-Date", b"WARC-Dote"), "bad_header"),
        (record(b"content").replace(b"\ncontent\r", b"\ncontest\r"), "digest_mismatch"),
        (gzip.compress(record(b"content"))[:-8] + bytes(8), "corrupt_member"),
        (gzip.compress(b"no record"), "no_version_line"),
    ],
    ids=lambda value: value if isinstance(value, str) else len(value),
)
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_quarantines_exact_corrupt_range_and_recovers_later_records(
    damaged, reason, pack
):
    before = pack(record(b"before"))
    after = pack(record(b"after"))
    first, gap, last = scan_archive(before + damaged + after)
    assert (first.payload, last.payload) == (b"before", b"after")
    assert gap == Gap(len(before), len(before) + len(damaged), reason)


@settings(max_examples=400, deadline=None, database=None)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 600), st.binary(max_size=30))
def test_recovers_all_records_outside_spliced_range(
    compressed, relative_offset, n_removed, inserted_bytes
):
    records = [
        gzip.compress(record(payload)) if compressed else record(payload)
        for payload in PAYLOADS
    ]
    archive = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    offset = int(relative_offset * len(archive))
    items = scan_archive(
        archive[:offset] + inserted_bytes + archive[offset + n_removed :]
    )
    spans = zip(PAYLOADS, [0, *end_offsets], end_offsets, strict=False)
    intact_payloads = {
        payload
        for payload, start, end in spans
        if end <= offset or start >= offset + n_removed
    }
    assert (
        intact_payloads
        <= {item.payload for item in items if isinstance(item, Record)}
        <= set(PAYLOADS)
    )


def test_valid_archives_have_no_gaps_regardless_of_payload():
    payloads = [
        record(b"an archived archive"),
        gzip.compress(record(b"inner")),
        b"\r\n\r\n",
        b"",
    ]
    uncompressed = b"".join(
        record(payload, extra="X-Note: folded\r\n line\r\n") for payload in payloads
    )
    for archive in (uncompressed, gzip.compress(uncompressed)):
        assert [
            (item.payload, item.fields["x-note"]) for item in scan_archive(archive)
        ] == [(payload, "folded line") for payload in payloads]


def test_reports_truncated_gzip_member_and_decompression_bomb():
    member = gzip.compress(record(bytes(100_000)))
    assert scan_archive(member[:-3]) == [Gap(0, len(member) - 3, "truncated_member")]
    assert scan_archive(member, max_record_bytes=1_000) == [
        Gap(0, len(member), "too_large")
    ]
    assert scan_archive(b"") == []


@pytest.mark.parametrize("gzip_level", [None, 3])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, gzip_level):
    html_bodies = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        generate_text(1, 50) * 40_000,
        *["hot " * 30] * 300,
    ]
    rows = [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(html_bodies, -20)
    ]
    rows += [
        rows[11],
        rows[12],
        (None, None, "é" * 50),
        (900, "a b\r\nWARC-Type: é" + "u" * 50_000, ""),
    ]
    output_dir = str(tmp_path / "odd 100% folder")
    pages_df = with_conflicting_columns(
        table(spark, rows, INPUT_SCHEMA), "payload", "digest", "original"
    )
    assert warc.write_pages(pages_df, output_dir, gzip_level=gzip_level) == len(rows)
    scanned_df = warc.scan_archives(spark, output_dir)
    assert warc.get_quarantine_log(scanned_df).count() == 0
    records_df = warc.resolve_revisits(warc.get_valid_records(scanned_df))
    original_ids = {-8: -9} | dict.fromkeys(range(-5, 294), -6)
    expected = (
        (page_id, original_ids.get(page_id), (html or "").encode())
        for page_id, _, html in rows
    )
    assert collect_sorted_tuples(
        records_df,
        warc.extract_page_id("record_id"),
        warc.extract_page_id("refers_to"),
        "payload",
    ) == sort_rows(expected)


def test_corrupt_file_yields_intact_records_and_quarantine_log(spark, tmp_path):
    rows = [
        (1, "u", generate_text(1, 50)),
        (2, "u", generate_text(2, 50)),
        (3, "u", generate_text(2, 50)),
        (4, "u", generate_text(4, 50)),
    ]
    warc.write_pages(table(spark, rows, INPUT_SCHEMA).coalesce(1), str(tmp_path))
    [path] = tmp_path.glob("*.warc.gz")
    content = bytearray(path.read_bytes())
    [target_record] = [
        item for item in scan_archive(content) if item.payload == rows[1][2].encode()
    ]
    content[target_record.start + 100] ^= 0xFF
    path.write_bytes(content)
    scanned_df = warc.scan_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        warc.get_quarantine_log(scanned_df), "start", "end"
    ) == [(target_record.start, target_record.end)]
    recovered = collect_sorted_tuples(
        warc.resolve_revisits(warc.get_valid_records(scanned_df)),
        warc.extract_page_id("record_id"),
        "payload",
    )
    assert recovered == [(1, rows[0][2].encode()), (3, None), (4, rows[3][2].encode())]
    with pytest.raises(FileExistsError):
        warc.write_pages(table(spark, rows, INPUT_SCHEMA), str(tmp_path))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_pages(table(spark, [], INPUT_SCHEMA), str(tmp_path)) == 0
    assert (
        warc.resolve_revisits(
            warc.get_valid_records(warc.scan_archives(spark, str(tmp_path)))
        ).count()
        == 0
    )
