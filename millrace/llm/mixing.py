"""Mixing sources to target weights by systematic sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from millrace.errors import OptionError
from millrace.llm.frames import (
    digest,
    join_without_sort,
    salted_join,
    pack_rows,
    unpack_rows,
    with_running_sum,
)
from millrace.llm.text import text_or_empty, word_count
from millrace.session import materialize

# Expected copies are summed as decimals so that results do not depend on summation order.
_DECIMAL_TYPE = "decimal(16, 12)"
_MAX_COPIES_LIMIT = 9_999
_OFFSETS = 10**12


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct()).withColumn("one", lit(1))
    numbered = with_running_sum(
        sources, "number", "one", "one", [asc_nulls_last("source")]
    )
    weight_index = (col("number") - 1) % len(weights)
    return numbered.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document in ``docs`` (``doc_id``, ``source``, ``text``) to include in the mix.

    ``budget`` times the total word count is allocated to sources by their ``weights`` (``source``, ``weight``). Each
    source is capped at ``max_copies`` times its word count, and any excess is redistributed among the others.

    A document's expected number of copies is its source's target divided by its source's size. The running sum
    of these within each source is shifted by one random offset, and a document is sampled once for each integer
    in its interval. Documents are sorted by size, with ties in seeded random order, so each source deviates from
    its target by less than its largest document. The plan is deterministic for a given input and seed.

    Returns ``doc_id``, ``source``, ``size`` (word count of the full text), ``source_size``, ``target`` and
    ``copies``. Null text has size 0. Null sources and ids are treated as ordinary values. A source with no
    words or no positive weight gets no copies. Rows with the same id and source count as one document of their
    combined size. Other columns are ignored, and empty input produces an empty plan.
    """
    if budget < 0 or not 1 <= max_copies <= _MAX_COPIES_LIMIT:
        raise OptionError(
            f"the budget must not be negative, and max_copies must be 1 to {_MAX_COPIES_LIMIT}"
        )
    sizes = materialize(
        docs.groupBy("doc_id", "source").agg(
            F.sum(word_count(text_or_empty())).alias("size")
        )
    )
    sizes = sizes.withColumn("source_key", digest(col("source")))
    targets = _allocate_budget(_aggregate_sources(sizes, weights), budget, max_copies)
    sample_rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(
        _DECIMAL_TYPE
    )
    rates = salted_join(
        sizes, targets, "source_key", "documents", col("doc_id")
    ).withColumn("expected", sample_rate)
    sort_keys = [col("size"), xxhash64("doc_id", lit(seed)), col("doc_id")]
    cumulative = with_running_sum(rates, "reached", "expected", "source_key", sort_keys)
    offset = (pmod(xxhash64("source_key", lit(seed)), lit(_OFFSETS)) / _OFFSETS).cast(
        _DECIMAL_TYPE
    )
    interval_end = col("reached").cast("decimal(32, 12)") + offset
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("int")
    return cumulative.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times specified by a plan from ``plan_mix``."""
    join_key = struct("doc_id", "source")
    sampled = plan.filter("copies > 0").select(join_key.alias("document"), "copies")
    rows = join_without_sort(pack_rows(docs, document=join_key), sampled, "document")
    return unpack_rows(rows.select("row", explode(sequence(lit(1), "copies"))))


def _aggregate_sources(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    source_weights = weights.groupBy(digest(col("source")).alias("source_key")).agg(
        F.max("weight").alias("weight")
    )
    weight = greatest(col("weight").cast("double"), lit(0.0))
    return materialize(
        totals.join(source_weights, "source_key", "left").withColumn("weight", weight)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by water-filling: raise the words per unit weight until uncapped sources absorb the rest."""
    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = col("weight") * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(col("weight") * level, cap))
        level = next_level
