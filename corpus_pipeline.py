"""Pipeline from raw documents to training tokens: filtering, line and near deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. Every stage except the last preserves the
input columns, including extra columns of any name, and empty input produces empty output. Text is never
truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from millrace.llm.frames import pack_rows, unpack_rows
from millrace.llm.line_dedup import drop_common_lines
from millrace.llm.mixing import apply_mix_plan
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.plans import read_table, token_digests, plan_weighted_mix
from millrace.llm.quality import filter_documents
from millrace.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents, and all documents from low-quality sources.

    Rows with a null source are evaluated individually. Duplicate rows are either all kept or all dropped.
    """
    return filter_documents(docs, col("source"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents from all but the largest id, and update ``n_chars``.

    No rows are dropped. Rows with no lines removed, such as those with a null text or id, are unchanged.
    """
    packed_df = pack_rows(docs, doc_id=col("doc_id"), text=col("text"))
    deduped_df = drop_common_lines(
        packed_df.withColumn("row", col("row").withField("text", lit("")))
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col("n_dropped") > 0, length).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(deduped_df, **updates)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, matches its target weight."""
    return apply_mix_plan(docs, plan_weighted_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids for every row, including duplicates, with digests of the ids and the decoded text.

    Null text produces no tokens.
    """
    return token_digests(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
