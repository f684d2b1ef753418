"""Plans that run each corpus operator on a full table with production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``. The plans return digests
instead of full text, so that two runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    xxhash64,
)

from millrace import files
from millrace.errors import OptionError
from millrace.llm import bpe, warc
from millrace.llm.licenses import scan_licenses
from millrace.llm.line_dedup import drop_common_lines
from millrace.llm.mixing import cyclic_weights, plan_mix
from millrace.llm.near_dedup import find_near_duplicates
from millrace.llm.neighbours import nearest_neighbours
from millrace.llm.quality import evaluate_documents
from millrace.llm.sharding import assign_shards
from millrace.llm.text import text_or_empty
from millrace.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from millrace.session import materialize, new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

# Size range, in bytes per core, in which a table with fewer files than cores is worth repartitioning.
_SPREAD_BYTES_PER_CORE = (512 << 10, 16 << 20)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read back the recoverable records."""
    archive_dir = new_scratch_path(spark)
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = warc.get_valid_records(
        warc.scan_archives(spark, archive_dir)
    ).withColumns(payload_cols)
    metadata = materialize(
        records.select("record_id", "record_type", "refers_to", *payload_cols)
    )
    return warc.resolve_revisits(metadata, list(payload_cols)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        *payload_cols,
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL as allowed or blocked by rule, falling back to the character models."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines that appear in three or more documents, keeping them only in the last document."""
    deduped = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as byte-level BPE ids and decode them again."""
    return token_digests(read_table(spark, data_dir, "documents")).drop("token_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    plan = plan_weighted_mix(read_table(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules. Documents have no URL, so ``source`` is used as the host."""
    results = evaluate_documents(
        read_table(spark, data_dir, "documents"), col("source")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_blocked",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings,
        embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0),
        NUM_NEIGHBOURS,
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, sorting by text hash to co-locate identical texts."""
    size = octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, NUM_SHARDS, xxhash64(text_or_empty()), size).select(
        "doc_id",
        size.alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license phrases and notices in every document."""
    labelled = scan_licenses(read_table(spark, data_dir, "documents")).documents
    return labelled.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table. Small tables with few files are repartitioned, as per-row work far outweighs the scan."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    min_bytes, max_bytes = _SPREAD_BYTES_PER_CORE
    if (
        min_bytes <= files.size(spark, path) / n_cores <= max_bytes
        and len(df.inputFiles()) < n_cores
    ):
        return df.repartition(n_cores)
    return df


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a weighted mix 1.5 times the size of ``docs``, with at most two copies of each document."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_COPIES)


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token count, SHA-256 digests of its token ids and decoded bytes, and ``token_ids``."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise OptionError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    vocabulary = bpe.Vocabulary.from_file(Path(vocabulary_dir, VOCABULARY_FILE))
    token_ids = col("token_ids")
    return bpe.encode(docs, vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
        token_ids,
    )
