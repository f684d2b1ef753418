"""Rule-based document quality filtering and host-level blocking.

If most of a host's pages fail the rules, the few that pass are rarely worth keeping. Each host's failure
rate is shrunk towards the mean across hosts, so that a host is not blocked based on a very small sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    expr,
    lit,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
    var_pop,
    xxhash64,
)

from millrace.llm.frames import (
    digest,
    join_without_sort,
    salted_join,
    pack_rows,
    unpack_rows,
)
from millrace.llm.text import (
    WORD,
    TokenizedTexts,
    iter_chunks,
    limit_arrow_batch_size,
    text_or_empty,
    window_hashes,
)
from millrace.session import materialize

SYMBOL = r"[#*$%&|<>]"

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Base rules reject a document; warnings only count towards its host's failure rate."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    host_margin_deviations: float = 2.0

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def warned(self) -> Column:
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return (
            (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_duplicate_line_share * col("n_lines"))
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
        )


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, defined by its mean and effective sample size in documents."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame, domain: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each row of ``docs`` (``doc_id``, ``text``) against the rules; ``domain`` gives the row's host.

    Returns ``doc_id``, ``domain``, the ``compute_metrics`` columns, ``base_failed``, ``warned``, the smoothed
    ``host_failure_rate``, ``host_blocked`` and ``kept``. Texts are read once, in full, and never shuffled.

    Null text is treated as empty and fails. Rows with a null domain skip the host check, and null ids
    pass through. Duplicate rows are each counted and get the same result. A value exactly on a threshold
    passes. Other columns are ignored, and empty input returns an empty result.
    """
    return _compute_verdicts(docs, domain, rules).drop("row_key")


def filter_documents(
    docs: DataFrame, domain: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` keeps, preserving all input columns regardless of their names."""
    rejected = (
        _compute_verdicts(docs, domain, rules).filter("NOT kept").select("row_key")
    )
    return unpack_rows(
        join_without_sort(
            pack_rows(docs, row_key=_row_key(domain)), rejected, "row_key", "left_anti"
        )
    )


def compute_metrics(docs: DataFrame, repeat_window: int) -> DataFrame:
    """Replace ``text``, which must not be null, with the metrics used by the quality rules.

    ``word_chars`` counts the code points in words, ``n_lines`` the lines containing a word, ``n_dup_lines``
    those that duplicate an earlier line, and ``n_repeat_words`` the words covered by any repeated n-gram
    of ``repeat_window`` words. N-grams are compared by 64-bit hash.
    """
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD))
    with_counts = docs.withColumn("lines", lines).withColumns(
        {
            "n_symbols": regexp_count("text", lit(SYMBOL)).cast("long"),
            "n_lines": size("lines").cast("long"),
            "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
        }
    )
    schema = (
        with_counts.drop("text", "lines").schema.toDDL()
        + ", n_words long, word_chars long, n_repeat_words long"
    )
    return limit_arrow_batch_size(with_counts.drop("lines")).mapInArrow(
        partial(_compute_word_metrics, repeat_window), schema
    )


def evaluate_hosts(
    host_stats: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``host_failure_rate`` and ``host_blocked`` to per-host ``documents`` and ``failures`` counts.

    A host is blocked if its posterior rate, minus ``host_margin_deviations`` standard deviations, exceeds both
    ``max_host_failure_rate`` and the prior mean. If all hosts have the same rate, none is blocked.
    """
    prior = fit_prior(host_stats)
    posterior_strength = col("documents") + prior.strength
    rate = (col("failures") + prior.mean * prior.strength) / posterior_strength
    lower_bound = rate - rules.host_margin_deviations * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    threshold = max(rules.max_host_failure_rate, prior.mean)
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_blocked": lower_bound > threshold}
    )


def fit_prior(host_stats: DataFrame) -> BetaPrior:
    """Fit a beta-binomial by the method of moments. Hosts are weighted equally, so a large one cannot dominate."""
    rate = col("failures") / col("documents")
    mean, variance, noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if mean in (None, 0, 1) or noise == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def _compute_verdicts(
    docs: DataFrame, domain: Column, rules: QualityRules
) -> DataFrame:
    texts = docs.select(
        "doc_id",
        domain.cast("string").alias("domain"),
        _row_key(domain).alias("row_key"),
        text_or_empty().alias("text"),
    )
    checks = {
        "base_failed": rules.base_failed(),
        "warned": rules.warned(),
        "host": digest(col("domain")),
    }
    metrics = materialize(
        compute_metrics(texts, rules.repeat_window).withColumns(checks)
    )
    host_stats = (
        metrics.filter("domain IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            expr("count_if(base_failed OR warned) AS failures"),
        )
    )
    hosts = evaluate_hosts(materialize(host_stats), rules)
    return (
        salted_join(metrics, hosts, "host", "documents", col("row_key"), "left")
        .fillna({"host_blocked": False})
        .withColumn("kept", expr("NOT base_failed AND NOT host_blocked"))
        .drop("host", "documents", "failures")
    )


def _row_key(domain: Column) -> Column:
    """Build a join key that distinguishes rows even when their ids are null or duplicated."""
    return struct("doc_id", xxhash64("text", domain).alias("content"))


def _compute_word_metrics(
    repeat_window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = TokenizedTexts(chunk["text"])
        repeat_counts = [
            _count_repeated_words(hashes, repeat_window) for hashes in words.hashes()
        ]
        yield (
            chunk.drop_columns("text")
            .append_column("n_words", pa.array(words.counts(), pa.int64()))
            .append_column("word_chars", pa.array(words.code_points(), pa.int64()))
            .append_column("n_repeat_words", pa.array(repeat_counts, pa.int64()))
        )


def _count_repeated_words(word_hashes: np.ndarray, window_size: int) -> int:
    ngrams = window_hashes(word_hashes, window_size)
    sorted_ngrams = np.sort(ngrams)
    duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, ngrams), mode="clip") == ngrams
    )
    return int(np.minimum(np.diff(starts), window_size).sum()) + window_size
