"""Predict the root cause of dead letters from a manually labelled subset.

The model is naive Bayes over hashed tokens. It is trained in a single pass from integer counts, so
the same rows produce the same model regardless of partitioning.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col

from millrace import files
from millrace.functions import sql
from millrace.operators.parsing import parse_texts

MAX_EXAMPLES = 1_000_000

_FEATURE_COUNT = 2**13
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TriageModel:
    causes: list[str]
    classifier: NaiveBayesModel

    @classmethod
    def train(
        cls, labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> TriageModel | None:
        """Train on backlog rows labelled with a ``cause``, or return None if there are no rows.

        Any number of distinct causes is supported. Input larger than ``max_examples`` is downsampled
        to roughly that many rows or fewer by hashing ``error_id``.
        """
        labelled_df = labelled_df.filter(
            f"pmod(xxhash64(error_id), {math.ceil(labelled_df.count() / max_examples) or 1}) = 0"
        )
        causes = sorted(
            cause for (cause,) in labelled_df.select("cause").distinct().collect()
        )
        if not causes:
            return None
        training_df = _with_features(labelled_df).selectExpr(
            "features",
            f"double(array_position(array({sql.string_literals(causes)}), cause) - 1) AS label",
        )
        return cls(causes, NaiveBayes(smoothing=_SMOOTHING).fit(training_df))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TriageModel:
        causes = json.loads(files.read_text(spark, f"{folder}/causes.json"))
        return cls(causes, NaiveBayesModel.load(f"{folder}/classifier"))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.classifier.save(f"{folder}/classifier")
        files.write_text(spark, f"{folder}/causes.json", json.dumps(self.causes))

    def predict(self, backlog_df: DataFrame) -> DataFrame:
        """Add ``predicted_cause`` and its estimated probability, ``confidence``."""
        return self.classifier.transform(_with_features(backlog_df)).select(
            *backlog_df.columns,
            F.expr(
                f"array({sql.string_literals(self.causes)})[int(prediction)] AS predicted_cause"
            ),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or None if no rows are labelled."""
    return predictions.selectExpr("avg(int(predicted_cause = cause))").first()[0]


def _with_features(backlog_df: DataFrame) -> DataFrame:
    """Add hashed features from error message tokens, stack trace exceptions and payload structure."""
    payload_expr = f"coalesce(payload_string, {sql.decode_utf8('payload_bytes')})"
    parsed_df = parse_texts(
        backlog_df.withColumn("_text", F.expr(payload_expr)), "_text"
    )
    # Exclude payload tokens: error messages often quote them, but they do not indicate the cause.
    error_tokens_expr = (
        f"array_except({_tokenize('error_message')}, {_tokenize('_text')})"
    )
    feature_exprs = {
        "word": error_tokens_expr,
        "exception": r"regexp_extract_all(coalesce(stacktrace, ''), '(?m)^(?:Caused by: )?([\\w.$]++)', 1)",
        "shape": """array(
            concat('topic ', topic),
            concat('parses ', string(row IS NOT NULL)),
            concat('traced ', string(stacktrace IS NOT NULL)),
            concat('garbled ', string(contains(_text, '\N{REPLACEMENT CHARACTER}'))),
            concat('opens ', coalesce(left(_text, 2), 'null')),
            concat('closes ', coalesce(regexp_replace(right(_text, 2), '[a-zA-Z0-9]', 'a'), 'null')))""",
    }
    prefixed_exprs = (
        f"transform({expr}, _clue -> concat('{prefix} ', _clue))"
        for prefix, expr in feature_exprs.items()
    )
    tokens_df = parsed_df.withColumn(
        "_clues", F.expr(f"array_compact(concat({', '.join(prefixed_exprs)}))")
    )
    return HashingTF(
        inputCol="_clues", outputCol="features", numFeatures=_FEATURE_COUNT, binary=True
    ).transform(tokens_df)


def _tokenize(text_expr: str) -> str:
    return rf"regexp_extract_all(lower(coalesce({text_expr}, '')), '\\p{{L}}++', 0)"
