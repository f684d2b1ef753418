"""Character-level language models of accepted and rejected URLs, using only DataFrame operations.

Each class is a variable-order Markov model with Witten-Bell smoothing. A URL's score is the log-likelihood
ratio of the rejected model to the accepted model, averaged over its characters and end marker.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    pmod,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    var_pop,
    when,
    xxhash64,
)

from millrace.errors import OptionError
from millrace.llm.frames import salted_join
from millrace.llm.text import ascii_lower
from millrace.session import materialize

_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
# Log ratios are summed as fixed-point integers in this unit, so scores do not depend on summation order.
_LOG_UNIT = 1e-9
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ModelSettings:
    """Each character is predicted from the longest context (up to ``order``) seen at least ``min_context`` times.

    One in ``folds`` labelled URLs is held out for calibration. The ``broadcast_grams`` most frequent n-grams
    are scored with a broadcast join and the rest with a regular join; this does not affect the result.
    """

    order: int = 4
    min_context: int = 2
    folds: int = 5
    broadcast_grams: int = 100_000

    def __post_init__(self):
        if self.order < 0 or self.min_context < 1 or self.folds < 2:
            raise OptionError(
                "order must be at least 0, min_context at least 1 and folds at least 2"
            )


def score_urls(urls: DataFrame, settings: ModelSettings = ModelSettings()) -> DataFrame:
    """Add ``score`` and ``block_probability`` to distinct URLs (``url_key``, ``url`` and the label ``rejected``).

    Rows with a null label are scored but not used for training. ``urls`` is read several times. If either
    class has no training examples, the models cannot be compared and the probability is null.
    """
    is_holdout = pmod(xxhash64("url_key"), lit(settings.folds)) == 0
    ngrams = urls.select(
        "url_key",
        when(~is_holdout, col("rejected")).alias("label"),
        _char_ngrams(settings.order),
    )
    counts = ngrams.groupBy("gram").agg(
        count("*").alias("uses"),
        count_if(~col("label")).alias("accepted"),
        count_if("label").alias("rejected"),
    )
    counts = materialize(counts)
    vocab_size, *class_totals = counts.agg(
        count_distinct(right("gram", lit(1))), *map(F.sum, _CLASSES)
    ).first()
    ratios = materialize(_log_ratios(counts, max(vocab_size, 1), settings))
    scored_df = materialize(
        urls.join(
            _mean_ratios(ngrams.drop("label"), ratios, settings.broadcast_grams),
            "url_key",
        )
    )
    if not all(class_totals):
        return scored_df.withColumn("block_probability", lit(None).cast("double"))
    slope, intercept = _calibrate(
        scored_df.filter(is_holdout & col("rejected").isNotNull())
    )
    return scored_df.withColumn(
        "block_probability", 1 / (1 + exp(-(slope * col("score") + intercept)))
    )


def _char_ngrams(order: int) -> Column:
    """Explode the URL into character n-grams of length ``order + 1``. The lookahead keeps this linear in URL length."""
    padded = concat(lit(_START * order), ascii_lower(col("url")), lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)
    ).alias("gram")


def _log_ratios(
    counts: DataFrame, vocab_size: int, settings: ModelSettings
) -> DataFrame:
    """Compute the log-likelihood ratio of each n-gram's last character, including n-grams unseen in training."""
    lengths = explode(sequence(lit(1), lit(settings.order + 1))).alias("length")
    suffixes = counts.select("*", lengths).withColumn("ending", right("gram", "length"))
    totals = suffixes.groupBy("ending").agg(
        count("*").alias("grams"), *(F.sum(label).alias(label) for label in _CLASSES)
    )
    steps = totals.select(
        "ending",
        "grams",
        *(
            _backoff_step(label, settings.min_context).alias(label)
            for label in _CLASSES
        ),
    )
    backoff_chains = (
        salted_join(
            suffixes.drop(*_CLASSES), materialize(steps), "ending", "grams", col("gram")
        )
        .groupBy("gram", "uses")
        .agg(sort_array(collect_list(struct("length", *_CLASSES))).alias("chain"))
    )

    def smoothed_probability(label: str) -> Column:
        uniform = lit(1 / vocab_size)
        return aggregate(
            "chain", uniform, lambda acc, step: step[label].own + step[label].rest * acc
        )

    log_ratio = log(smoothed_probability("rejected") / smoothed_probability("accepted"))
    return backoff_chains.select(
        "gram", "uses", F.round(log_ratio / _LOG_UNIT).cast("long").alias("ratio")
    )


def _backoff_step(label: str, min_context: int) -> Column:
    """Return a character's discounted probability (``own``) and its context's backoff weight (``rest``).

    Each window partition has one row per character that follows the context.
    """
    context_window = Window.partitionBy(left("ending", length("ending") - 1))
    total = F.sum(label).over(context_window)
    distinct = count_if(col(label) > 0).over(context_window)
    step = struct(
        (col(label) / (total + distinct)).alias("own"),
        (distinct / (total + distinct)).alias("rest"),
    )
    return when(total >= min_context, step).otherwise(
        struct(lit(0.0).alias("own"), lit(1.0).alias("rest"))
    )


def _mean_ratios(
    ngrams: DataFrame, ratios: DataFrame, broadcast_grams: int
) -> DataFrame:
    """Average log ratios per URL. Frequent n-grams are broadcast and summed before any shuffle to avoid skew."""
    frequent_df = broadcast(ratios.orderBy(desc("uses"), "gram").limit(broadcast_grams))
    rare_df = ngrams.join(frequent_df, "gram", "left_anti").join(ratios, "gram")
    mean = F.sum("ratio") * _LOG_UNIT / count("*")
    return (
        ngrams.join(frequent_df, "gram")
        .unionByName(rare_df)
        .groupBy("url_key")
        .agg(mean.alias("score"))
    )


def _calibrate(holdout_df: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the log odds of rejection, assuming Gaussian scores with a pooled variance.

    Rejected is the positive class. Falls back to the raw score (slope 1, intercept 0) if the holdout set
    is missing a class or the positive class does not have the higher mean score.
    """
    class_stats = (
        holdout_df.groupBy("rejected")
        .agg(count("*"), avg("score"), var_pop("score"))
        .collect()
    )
    if len(class_stats) < 2:
        return 1.0, 0.0
    (_, num_neg, neg_mean, neg_variance), (_, num_pos, pos_mean, pos_variance) = sorted(
        class_stats
    )
    if pos_mean <= neg_mean:
        return 1.0, 0.0
    pooled_variance = max(
        (num_neg * neg_variance + num_pos * pos_variance) / (num_neg + num_pos),
        _MIN_VARIANCE,
    )
    slope = (pos_mean - neg_mean) / pooled_variance
    return round(slope, 6), round(
        math.log(num_pos / num_neg) - slope * (neg_mean + pos_mean) / 2, 6
    )
