"""Write pages as WARC archives, and read archives with recovery from corruption.

Tasks stream files through PyArrow's file systems, which support shared mounts, HDFS and object stores.
"""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from millrace import files
from millrace.llm.frames import digest, salted_join, evaluate_once
from millrace.llm.text import text_or_empty
from millrace.llm.warc_format import MAX_RECORD_BYTES, Gap, Record, scan
from millrace.session import materialize

MIN_REVISIT_BYTES = 100

# The standard WARC profile for a revisit record that refers to a payload with an identical digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_RECORD_ID = r"^<urn:page:(-?\d+):[0-9a-f]+>$"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 2 << 10
_SCAN_COLUMNS = (
    "file string, start long, end long, gap_reason string, record_type string, record_id string, refers_to string, "
    "target_uri string, fields map<string, string>, http_head binary, payload binary"
)


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int | None = 3,
) -> int:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to an empty directory; return the count.

    The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest id is written as the response and the others as
    revisits of it. Each record is a separate gzip member, or uncompressed if ``gzip_level`` is None.

    Duplicate rows produce duplicate records. A page without an id is always a response, and a null URL is
    written as ``about:blank``. Spaces and control characters in a URL are percent-encoded. Other columns
    are ignored, and empty input produces an empty directory. Each task writes a hidden temporary file and
    renames it after its partition id, so task retries are idempotent.
    """
    spark = pages.sparkSession
    if files.children(spark, output_dir):
        raise FileExistsError(output_dir)
    files.make_folder(spark, output_dir)
    payloads_df = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(coalesce("url", lit("about:blank"))).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", evaluate_once(unhex(sha2("payload", 256))))
    records = payloads_df.join(
        _revisits(payloads_df, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = quote(files.qualify_path(spark, output_dir), safe="/:@")
    counts_df = records.mapInArrow(
        partial(_write_archive, uri, date, gzip_level), "records long"
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Scan the archives at a file, directory or glob, returning one row per valid record or quarantined gap.

    All rows have ``file`` and the byte range ``start`` to ``end``. A gap has a ``gap_reason``. A record has
    ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, all ``fields``, ``http_head`` and ``payload``.
    See ``warc_format.scan`` for validation and recovery. A task decompresses one gzip member at a time; a
    member over ``max_record_bytes`` is reported as a gap. Empty files and directories produce no rows.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schema = StructType.fromDDL(_SCAN_COLUMNS)
    scanner = partial(_scan_files, to_arrow_schema(schema), max_record_bytes)
    return files_df.select("_metadata.file_path").mapInArrow(scanner, schema)


def get_valid_records(scan_df: DataFrame) -> DataFrame:
    return scan_df.where("gap_reason IS NULL").drop("gap_reason")


def get_quarantine_log(scan_df: DataFrame) -> DataFrame:
    """Return the skipped byte ranges and the reason for each.

    Persist the scan first, or this and ``get_valid_records`` will each re-read the files.
    """
    return scan_df.where("gap_reason IS NOT NULL").select(
        "file", "start", "end", "gap_reason"
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from the record it refers to, or with nulls if that record is missing."""
    is_revisit = col("record_type") == "revisit"
    revisits_df = (
        records.where(is_revisit)
        .drop(*columns)
        .withColumn("_original", digest(col("refers_to")))
    )
    revisit_counts_df = revisits_df.groupBy("_original").agg(
        count("*").alias("_revisits")
    )
    candidates_df = records.where(~is_revisit).select(
        digest(col("record_id")).alias("_original"), *columns
    )
    originals_df = materialize(
        candidates_df.join(revisit_counts_df, "_original").dropDuplicates(["_original"])
    )
    resolved_df = salted_join(
        revisits_df, originals_df, "_original", "_revisits", col("record_id"), "left"
    )
    return records.where(~is_revisit).unionByName(resolved_df.select(*records.columns))


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from record ids generated by ``write_pages``; null for any other id."""
    return regexp_extract(record_id_col, _PAGE_RECORD_ID, 1).try_cast("long")


def _revisits(payloads_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``page_id``, ``digest`` and ``original`` page id, without shuffling payloads by digest."""
    eligible_df = payloads_df.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests = materialize(eligible_df.select("page_id", "digest"))
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = salted_join(
        digests,
        materialize(groups.where("copies > 1")),
        "digest",
        "copies",
        col("page_id"),
    )
    return materialize(
        duplicates.where("page_id != original")
        .select("page_id", "digest", "original")
        .distinct()
    )


def _write_archive(
    folder_uri: str,
    date: str,
    gzip_level: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = (page.as_py() for batch in batches for page in batch.to_struct_array())
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, output_dir = FileSystem.from_uri(folder_uri)
    temp_path = f"{output_dir}/_draft-{uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        for page in chain([first_page], pages):
            record = _serialize_record(date, **page)
            archive.write(
                record
                if gzip_level is None
                else zlib.compress(record, gzip_level, wbits=31)
            )
            record_count += 1
    suffix = "warc" if gzip_level is None else "warc.gz"
    file_system.move(
        temp_path, f"{output_dir}/pages-{TaskContext.get().partitionId():06d}.{suffix}"
    )
    yield pa.record_batch({"records": [record_count]})


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: bytes,
    original: int | None,
) -> bytes:
    def format_record_id(page: int | None) -> str:
        return f"<urn:page:{'unknown' if page is None else page}:{digest[:8].hex()}>"

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_head.encode() + (payload if original is None else b"")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": format_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_FIELD.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": format_record_id(original),
        }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _scan_files(
    schema: pa.Schema, max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_stream(path, compression=None) as archive:
            for item in scan(archive, max_record_bytes):
                rows.append({"file": uri, **_to_scan_row(item)})
                buffered_bytes += _ROW_OVERHEAD_BYTES + len(
                    rows[-1].get("payload", b"")
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _to_scan_row(item: Record | Gap) -> dict:
    if isinstance(item, Gap):
        return {"start": item.start, "end": item.end, "gap_reason": item.reason}
    return item._asdict() | {
        "record_type": item.fields["warc-type"],
        "record_id": item.fields["warc-record-id"],
        "refers_to": item.fields.get("warc-refers-to"),
        "target_uri": item.fields.get("warc-target-uri"),
    }
