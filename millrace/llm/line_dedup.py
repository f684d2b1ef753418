"""Cross-document line deduplication, run incrementally in batches against ``LineRuns``.

Texts are split on line feeds. A line's deduplication key is the line trimmed of ASCII whitespace and
ASCII-lowercased. Keys are compared by 128-bit hash; lines with keys under ``min_length`` code points are always kept.

Both operators return every row of ``docs`` (``doc_id``, ``text``) with the retained lines as ``text``, plus
``n_lines`` and ``n_dropped``, which replace existing columns of the same name. Other columns pass through.
Texts of any length are read in full. Null or empty text counts as one empty line and is left unchanged. Rows
with the same id count as one document, and rows with a null id are excluded from deduplication. A
document that keeps a line keeps every occurrence of it. Empty input produces an empty result.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.errors import OptionError
from millrace.llm.frames import (
    digest,
    salted_join,
    evaluate_once,
    pack_rows,
    unpack_rows,
)
from millrace.llm.line_runs import LineRuns
from millrace.llm.text import WHITESPACE, ascii_lower, text_or_empty
from millrace.session import materialize, new_scratch_path

MIN_KEY_LENGTH = 20


def drop_seen_lines(
    docs: DataFrame, runs: LineRuns, batch: int, min_length: int = MIN_KEY_LENGTH
) -> DataFrame:
    """Add a batch to ``runs`` and drop lines seen in earlier batches.

    Each new line is kept only in the document with the largest id that contains it.
    """
    lines = materialize(_hash_lines(docs, min_length))
    return _remove_lines(
        docs, lines.join(runs.add(batch, lines), ["line_hash", "doc_id"], "left_anti")
    )


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = MIN_KEY_LENGTH,
    batches: int = 6,
) -> DataFrame:
    """Deduplicate lines found in at least ``min_documents`` documents, keeping each in the one with the largest id.

    The corpus is added to a new ``LineRuns`` in ``batches`` descending id ranges, so the first batch containing
    a line also has its largest id. Whether other documents drop the line depends on later batches, so
    lines are removed once, at the end. The result does not depend on the number of batches.
    """
    if min_documents < 2 or batches < 1:
        raise OptionError("min_documents must be at least 2, and batches at least 1")
    spark = docs.sparkSession
    lines = materialize(_hash_lines(docs, min_length))
    runs = LineRuns(spark, new_scratch_path(spark))
    for batch, id_filter in enumerate(_descending_id_ranges(lines, batches)):
        runs.add(batch, lines.filter(id_filter))
    dupes = materialize(lines.join(runs.owners(), ["line_hash", "doc_id"], "left_anti"))
    counts = dupes.groupBy("line_hash").agg(
        count("*").alias("repeats"), count_distinct("doc_id").alias("others")
    )
    common_lines = materialize(counts.filter(col("others") + 1 >= min_documents))
    return _remove_lines(
        docs,
        salted_join(
            dupes, common_lines, "line_hash", "repeats", struct("doc_id", "line")
        ),
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash and position of each line whose key has at least ``min_length`` code points.

    ``text_hash`` distinguishes different texts with the same id.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "text", evaluate_once(xxhash64("text")).alias("text_hash")
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        posexplode(F.split("text", "\n")).alias("line", "content"),
    )
    keys = lines.withColumn(
        "key", evaluate_once(btrim("content", lit(WHITESPACE)))
    ).filter(length("key") >= min_length)
    return keys.select(
        digest(ascii_lower(col("key"))).alias("line_hash"),
        "doc_id",
        "text_hash",
        "line",
    )


def _descending_id_ranges(lines: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split the ids into ranges with roughly equal line counts, in descending id order."""
    probs = [i / num_ranges for i in range(1, num_ranges + 1)]
    min_id, max_id, splits = lines.agg(
        F.min("doc_id"), F.max("doc_id"), percentile_approx("doc_id", probs)
    ).first()
    if splits is None:
        return []
    bounds = sorted(
        {min_id - 1, max_id, *(split for split in splits if min_id <= split < max_id)},
        reverse=True,
    )
    return [
        col("doc_id").between(lower + 1, upper) for upper, lower in pairwise(bounds)
    ]


def _remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove the given lines from their texts. Each collected set of line numbers is bounded by its document's size."""
    lines_to_drop = materialize(
        lines.groupBy("doc_id", "text_hash").agg(collect_set("line").alias("dropped"))
    )
    rows = pack_rows(docs, doc_id=col("doc_id"), text_hash=xxhash64("text"))
    rows = rows.join(lines_to_drop, ["doc_id", "text_hash"], "left")
    rows = rows.withColumn(
        "lines", evaluate_once(F.split(text_or_empty("row.text"), "\n"))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    deduplicated_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return unpack_rows(
        rows,
        text=when(col("dropped").isNull(), col("row.text")).otherwise(
            deduplicated_text
        ),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
    )
