"""Whitespace tokenization, as Spark expressions and as vectorized helpers for use inside tasks."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

CHUNK_BYTES = 4 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use Spark's much faster ``lower``."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD)).cast("long")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size to one chunk, unless already configured, and return ``df`` unchanged.

    The JVM and the Python worker each hold several copies of a batch, all outside the executor's heap.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES, CHUNK_BYTES * 9 // 10)
    return df


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into evenly sized chunks whose ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        boundaries = np.linspace(0, end_offsets[-1], end_offsets[-1] // max_bytes + 2)[
            1:-1
        ]
        for start, stop in pairwise(
            sorted(
                {0, *np.searchsorted(end_offsets, boundaries).tolist(), batch.num_rows}
            )
        ):
            yield batch.slice(start, stop - start)


class TokenizedTexts:
    """Non-null texts split into words. Words are dictionary-encoded, so each distinct word is processed once."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        encoded = tokens.values.filter(is_word).dictionary_encode()
        word_offsets = np.concatenate(
            [[0], np.cumsum(is_word.to_numpy(zero_copy_only=False))]
        )
        self._bounds = word_offsets[tokens.offsets.to_numpy()]
        self._distinct = encoded.dictionary
        self._codes = encoded.indices.to_numpy()

    def counts(self) -> np.ndarray:
        return np.diff(self._bounds)

    def code_points(self) -> np.ndarray:
        """Return the total length of each text's words, in code points."""
        lengths = pc.utf8_length(self._distinct).to_numpy()[self._codes]
        return np.diff(
            np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[self._bounds]
        )

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield an array of 64-bit word hashes for each text."""
        vocabulary = self._distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self._codes]
        return (
            word_hashes[start:stop] for start, stop in pairwise(self._bounds.tolist())
        )


def window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``window_size`` words."""
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = word_hashes[:num_windows].copy()
    for offset in range(1, window_size):
        hashes *= _WINDOW_MULTIPLIER
        hashes += word_hashes[offset : offset + num_windows]
    return hashes
