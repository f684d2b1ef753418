"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Text is pre-tokenized into words in blocks of a few megabytes. For each distinct word in a block, Spark applies
the merges to the word's bytes in rank order, looking each up in a literal table, and then reassembles
each document's token ids. Document text is never shuffled. Words expected to recur in many blocks are merged
once up front, and every task reads this bounded cache from the shared directory.

Spark interprets the body of ``aggregate``, which adds overhead to every operation. Each word is therefore
represented as a string with one symbol per subword, making a merge a single ``replace``. Merges whose
result does not occur in the word are skipped.

The literals are megabytes in size, and Spark copies their text once per enclosing expression when
rendering a query plan. They are therefore bound at the top of an expression instead of being inlined.
"""

import base64
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    desc,
    flatten,
    get,
    inline,
    length,
    make_valid_utf8,
    replace,
    split,
    struct,
    transform,
)

from millrace.llm.bpe_words import (
    FIRST_SYMBOL,
    Vocabulary,
    WordPreparer,
    distinct_words,
    ids_to_symbols,
)
from millrace.llm.frames import bind, literal
from millrace.llm.text import iter_chunks, limit_arrow_batch_size, text_or_empty
from millrace.session import materialize

BLOCK_BYTES = 4 << 20
FREQUENT_WORDS = 600_000

# Maximum length of a cached frequent word, and caps on the document sample used to find such words.
_FREQUENT_WORD_BYTES = 24
_SAMPLE_DOCUMENTS = 50_000
_SAMPLE_FRACTION = 0.2

_PREPARED_WORD = "struct<parts: string, ranks: array<int>>"
_MERGED_WORDS_SCHEMA = pa.schema({"word": pa.binary(), "parts": pa.string()})

# Maps a prepared word to its token symbols.
_MergeFunction = Callable[[Column], Column]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int = BLOCK_BYTES,
    max_cached_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Tokenize each row of ``docs`` (``doc_id``, ``text``) into ``doc_id`` and ``token_ids``, without special tokens.

    A word in the vocabulary maps directly to its id. Otherwise, the adjacent pair whose concatenated bytes
    rank lowest is merged repeatedly, with ties going to the leftmost. Texts and words are never truncated;
    ``block_bytes`` and ``max_cached_words`` only trade memory for speed.

    Null or empty text yields no ids, and invalid UTF-8 is replaced with U+FFFD. Null document ids and
    duplicate rows are preserved. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = limit_arrow_batch_size(docs).select(
        "doc_id", make_valid_utf8(text_or_empty()).alias("text")
    )
    encoder = _Encoder(vocabulary, block_bytes)

    def to_token_ids(symbols: Column) -> Column:
        return transform(
            split(symbols, ""), lambda symbol: F.ascii(symbol) - FIRST_SYMBOL
        )

    def assemble_documents(encoded_words: Column) -> Column:
        return transform(
            "documents",
            lambda document: struct(
                document.doc_id.alias("doc_id"),
                flatten(
                    transform(
                        document.words, lambda word_index: encoded_words[word_index]
                    )
                ).alias("token_ids"),
            ),
        )

    block = encoder.with_fold(
        lambda merge: bind(
            transform("words", lambda word: to_token_ids(merge(word))),
            assemble_documents,
        )
    )
    return encoder.blocks(texts, encoder.frequent(texts, max_cached_words)).select(
        inline(block)
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null or unknown ids decode to U+FFFD, and a null array returns null."""
    tokens_by_id = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    # Spark can only concatenate strings in linear time. The casts preserve the bytes, even if they are invalid UTF-8.
    lookup_table = literal(
        [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
        "array<binary>",
    ).cast("array<string>")

    def concat_tokens(tokens: Column) -> Column:
        return array_join(
            transform(token_ids, lambda token_id: get(tokens, token_id)), "", "�"
        ).cast("binary")

    return bind(lookup_table, concat_tokens)


class _Encoder:
    """Implements the stages of ``encode`` for a given vocabulary."""

    def __init__(self, vocabulary: Vocabulary, block_bytes: int):
        merges = vocabulary.merges()
        ranks = range(max(vocabulary.ranks.values()) + 1)
        out_of_order = [
            rank
            for rank, pair in merges.items()
            if any(part > rank and part in merges for part in pair)
        ]
        merges_by_rank = {
            "pair": [ids_to_symbols(merges.get(rank, [rank])) for rank in ranks],
            "result": [ids_to_symbols([rank]) for rank in ranks],
        }
        self._merges = literal(
            merges_by_rank, "struct<pair: array<string>, result: array<string>>"
        )
        self._tasks = _ExecutorTasks(vocabulary, out_of_order, block_bytes)

    def with_fold(self, body: Callable[[_MergeFunction], Column]) -> Column:
        """Build an expression by calling ``body`` with a function that applies this vocabulary's merges."""
        return bind(self._merges, lambda merges: body(partial(_apply_merges, merges)))

    def frequent(self, texts: DataFrame, limit: int) -> list[str]:
        """Precompute merges for up to ``limit`` words that occur in the most sampled blocks.

        Returns the paths of the files containing each ``word`` and its merged ``parts``.
        """
        sample = texts.sample(
            min(_SAMPLE_DOCUMENTS / max(texts.count(), 1), _SAMPLE_FRACTION), seed=0
        )
        words = sample.mapInArrow(self._tasks.list_words, "word binary").filter(
            length("word") <= _FREQUENT_WORD_BYTES
        )
        top_words = (
            words.groupBy("word")
            .count()
            .orderBy(desc("count"), "word")
            .limit(limit)
            .repartition("word")
        )
        prepared = top_words.mapInArrow(
            self._tasks.prepare_words, f"word binary, prepared {_PREPARED_WORD}"
        )
        parts = self.with_fold(lambda merge: merge(col("prepared")))
        # AQE re-renders the plan after each shuffle, so materialize first to keep the large literals in a shuffle-free plan.
        merged_words = materialize(prepared).select("word", parts.alias("parts"))
        return materialize(merged_words).inputFiles()

    def blocks(self, texts: DataFrame, cache_files: list[str]) -> DataFrame:
        """Return one row per block, with its distinct prepared words and each document as indices into them."""
        document_type = f"struct<doc_id: {texts.schema['doc_id'].dataType.simpleString()}, words: array<int>>"
        build_blocks = partial(self._tasks.cut_blocks, cache_files)
        return texts.mapInArrow(
            build_blocks,
            f"words array<{_PREPARED_WORD}>, documents array<{document_type}>",
        )


@dataclass(frozen=True)
class _ExecutorTasks:
    """``mapInArrow`` functions that run in the executors' Python workers."""

    vocabulary: Vocabulary
    out_of_order: list[int]
    block_bytes: int

    def list_words(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, self.block_bytes):
            yield pa.record_batch(
                {"word": distinct_words(chunk["text"], self.vocabulary.pattern)[0]}
            )

    def prepare_words(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        preparer = WordPreparer(self.vocabulary.ranks, self.out_of_order)
        for batch in batches:
            yield pa.record_batch(
                {"word": batch["word"], "prepared": preparer.prepare(batch["word"])}
            )

    def cut_blocks(
        self, cache_files: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        word_cache = pa.concat_tables(
            [_MERGED_WORDS_SCHEMA.empty_table(), *map(_read_merged_words, cache_files)]
        )
        preparer = WordPreparer(self.vocabulary.ranks, self.out_of_order)
        for chunk in iter_chunks(batches, self.block_bytes):
            words, doc_word_indices = distinct_words(
                chunk["text"], self.vocabulary.pattern
            )
            match_indices = pc.index_in(word_cache["word"], value_set=words)
            cached_indices = match_indices.drop_null().to_numpy()
            uncached_indices = np.delete(np.arange(len(words)), cached_indices)
            cached_parts = (
                word_cache["parts"].filter(match_indices.is_valid()).combine_chunks()
            )
            empty_ranks = pa.ListArray.from_arrays(
                np.zeros(len(cached_indices) + 1, np.int32), pa.array([], pa.int32())
            )
            cached_words = pa.StructArray.from_arrays(
                [cached_parts, empty_ranks], ["parts", "ranks"]
            )
            prepared = pa.concat_arrays(
                [cached_words, preparer.prepare(words.take(uncached_indices))]
            )
            row = {
                "words": prepared.take(
                    np.argsort(np.concatenate([cached_indices, uncached_indices]))
                ),
                "documents": pa.StructArray.from_arrays(
                    [chunk["doc_id"], doc_word_indices], ["doc_id", "words"]
                ),
            }
            yield pa.record_batch(
                {
                    name: pa.ListArray.from_arrays([0, len(values)], values)
                    for name, values in row.items()
                }
            )


def _apply_merges(merges: Column, word: Column) -> Column:
    def apply_merge(parts: Column, rank: Column) -> Column:
        return replace(parts, merges.pair[rank], merges.result[rank])

    return aggregate(word.ranks, word.parts, apply_merge)


def _read_merged_words(uri: str) -> pa.Table:
    file_system, path = FileSystem.from_uri(uri)
    with pq.ParquetFile(path, filesystem=file_system) as parquet_file:
        return parquet_file.read(use_threads=False).cast(_MERGED_WORDS_SCHEMA)
