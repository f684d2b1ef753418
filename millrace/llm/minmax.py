"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity")."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from millrace.errors import OptionError
from millrace.llm.text import (
    TokenizedTexts,
    iter_chunks,
    limit_arrow_batch_size,
    text_or_empty,
    window_hashes,
)

_SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and LSH banding scheme for near-duplicate detection.

    Each permutation yields two signature values, the minimum and maximum shingle hash. Each collides between
    two sets with probability equal to their Jaccard similarity. Minima and maxima go in separate bands, so
    the values within a band are independent. With the defaults, 120 permutations fill 48 bands, and the
    false negative rate for a pair exactly at the threshold is about two in a million.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows) < 1 or self.bands % 2:
            raise OptionError(
                "shingles and bands need a positive width, and the number of bands must be even"
            )
        if not 0 < self.min_percent <= 100:
            raise OptionError("min_percent must be 1 to 100")

    def similar(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * overlap >= self.min_percent * (total_size - overlap)

    def sketches(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles``, 128-bit set ``fingerprint`` and ``buckets`` (one per band)."""
        schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
        return _select_texts(docs).mapInArrow(self._sketch_batches, schema)

    def sets(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and its distinct ``shingles`` as 64-bit hashes."""
        return _select_texts(docs).mapInArrow(
            self._set_batches, "doc_id long, shingles array<long>"
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's minima followed by its maxima. Multiplying by an odd number permutes odd 32-bit integers."""
        values = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        minima = np.full(len(self._permutations), np.iinfo(np.uint32).max, np.uint32)
        maxima = np.zeros_like(minima)
        for start in range(0, len(values), _SHINGLES_PER_STEP):
            permuted = self._permutations * values[start : start + _SHINGLES_PER_STEP]
            np.minimum(minima, permuted.min(axis=1), out=minima)
            np.maximum(maxima, permuted.max(axis=1), out=maxima)
        return np.concatenate([minima, maxima])

    @cached_property
    def _permutations(self) -> np.ndarray:
        count = self.bands * self.band_rows // 2
        return np.random.default_rng([self.seed, 0]).integers(
            1 << 32, size=(count, 1), dtype=np.uint32
        ) | np.uint32(1)

    @cached_property
    def _band_weights(self) -> np.ndarray:
        shape = (self.bands, self.band_rows)
        return np.random.default_rng([self.seed, 1]).integers(
            1 << 64, size=shape, dtype=np.uint64
        ) | np.uint64(1)

    def _buckets(self, shingles: np.ndarray) -> np.ndarray:
        return (
            self.signature(shingles).reshape(self.bands, self.band_rows)
            * self._band_weights
        ).sum(axis=1)

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingle_sets = []
        for word_hashes in TokenizedTexts(pc.ascii_lower(texts)).hashes():
            shingles = np.sort(
                window_hashes(word_hashes, min(self.shingle_words, len(word_hashes)))
            )
            shingle_sets.append(
                np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )
            )
        return shingle_sets

    def _sketch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = self._shingle_sets(chunk["text"])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "fingerprint": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": _to_int64_list_array(
                        [self._buckets(shingles) for shingles in shingle_sets]
                    ),
                }
            )

    def _set_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles = _to_int64_list_array(self._shingle_sets(chunk["text"]))
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})


def _select_texts(docs: DataFrame) -> DataFrame:
    return limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def _to_int64_list_array(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))
