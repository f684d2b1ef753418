"""BPE vocabulary, plus the executor-side pre-tokenization and word preparation for the merge fold in ``bpe``."""

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import chain, count
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex

from millrace.errors import OptionError

# Matches contractions; runs of letters, digits or other characters with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LONG_WORD_BYTES = 512

# Each token is encoded as the character at code point FIRST_SYMBOL + id, which avoids the surrogate range.
FIRST_SYMBOL = 0xE000
_MAX_RANK = 0x10FFFF - FIRST_SYMBOL


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to ranks (also used as token ids), and the regex that splits text into words."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise OptionError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not all(0 <= rank <= _MAX_RANK for rank in self.ranks.values()):
            raise OptionError(f"ranks must be from 0 to {_MAX_RANK}")

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merges(self) -> dict[int, list[int]]:
        """Map each merged token's rank to the pair of ids it is built from. The pair does not depend on context."""
        parts = (
            (rank, _merge_by_heap(token, self.ranks, fewest=2))
            for token, rank in self.ranks.items()
        )
        return {rank: pair for rank, pair in parts if len(pair) == 2}


class WordPreparer:
    """Converts words to their initial ``parts`` (one symbol each) and the sorted ``ranks`` of candidate merges.

    A single pass in rank order is equivalent to greedy BPE as long as every token ranks after its two
    parts, which holds for any trained vocabulary. Words containing an ``out_of_order`` token are fully
    merged here instead, as are very long words, for which the fold would be slow.
    """

    def __init__(self, ranks: Mapping[bytes, int], out_of_order: list[int]):
        self._ranks = ranks
        self._out_of_order = out_of_order
        self._byte_symbols = ids_to_symbols(
            ranks[bytes([value])] for value in range(256)
        )
        self._tokens = ahocorasick.Automaton()
        for token, rank in ranks.items():
            if len(token) > 1:
                self._tokens.add_word(token.decode("latin-1"), rank)
        self._tokens.make_automaton()

    def prepare(self, words: pa.BinaryArray) -> pa.StructArray:
        ranks = self._ranks
        word_bytes = words.to_numpy(zero_copy_only=False)
        decoded_words = [
            word.decode("latin-1") if len(word) <= LONG_WORD_BYTES else ""
            for word in word_bytes
        ]
        word_indices, token_ranks = self._tokens_inside(decoded_words)
        skip_fold = np.array(
            [word in ranks or len(word) > LONG_WORD_BYTES for word in word_bytes], bool
        )
        skip_fold[word_indices[np.isin(token_ranks, self._out_of_order)]] = True
        parts = [word.translate(self._byte_symbols) for word in decoded_words]
        for i, word in zip(
            np.flatnonzero(skip_fold), word_bytes[skip_fold], strict=True
        ):
            parts[i] = ids_to_symbols(
                [ranks[word]] if word in ranks else _merge_by_heap(word, ranks)
            )
        word_indices, token_ranks = (
            word_indices[~skip_fold[word_indices]],
            token_ranks[~skip_fold[word_indices]],
        )
        candidates = pa.ListArray.from_arrays(
            np.searchsorted(word_indices, np.arange(len(words) + 1)), token_ranks
        )
        return pa.StructArray.from_arrays(
            [pa.array(parts, pa.string()), candidates], ["parts", "ranks"]
        )

    def _tokens_inside(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (word index, token rank) pairs for the tokens found in each word."""
        matches = self._tokens.iter(chr(256).join(words)) if len(self._tokens) else ()
        end_offsets, token_ranks = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        word_indices = np.repeat(
            np.arange(len(words)), np.fromiter(map(len, words), np.intp) + 1
        )
        pairs = np.sort(word_indices[end_offsets] << 32 | token_ranks)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs.astype(np.int32)


def ids_to_symbols(ids: Iterable[int]) -> str:
    return "".join(chr(FIRST_SYMBOL + token_id) for token_id in ids)


def distinct_words(
    texts: pa.Array, pattern: str
) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Dictionary-encode texts: return the distinct matches of ``pattern`` and each text as indices into them."""
    find_words = regex.compile(pattern).findall
    word_to_index: dict[str, int] = defaultdict(count().__next__)
    codes, offsets = array("i"), [0]
    for text in texts:
        codes.extend(
            map(word_to_index.__getitem__, find_words(text.as_py(), concurrent=False))
        )
        offsets.append(len(codes))
    return pa.array(list(word_to_index), pa.binary()), pa.ListArray.from_arrays(
        offsets, np.frombuffer(codes, np.int32)
    )


def _merge_by_heap(
    word: bytes, ranks: Mapping[bytes, int], fewest: int = 1
) -> list[int]:
    """Encode a word as token ids, applying the lowest-ranked merge until none applies or ``fewest`` parts remain."""
    size = num_parts = len(word)
    # Linked list indexed by a part's start offset: next start, previous start, and rank if merged with the next part.
    next_pos = array("i", range(1, size + 1))
    prev_pos = array("i", range(-1, size))
    pair_rank = array("i", [-1]) * size
    heap: list[int] = []

    def push_candidate(start: int) -> None:
        pair_rank[start] = (
            ranks.get(word[start : next_pos[next_pos[start]]], -1)
            if next_pos[start] < size
            else -1
        )
        if pair_rank[start] >= 0:
            heapq.heappush(heap, pair_rank[start] * size + start)

    for start in range(size):
        push_candidate(start)
    while heap and num_parts > fewest:
        rank, start = divmod(heapq.heappop(heap), size)
        if pair_rank[start] == rank:
            right = next_pos[start]
            next_pos[start], prev_pos[next_pos[right]], pair_rank[right] = (
                next_pos[right],
                start,
                -1,
            )
            num_parts -= 1
            push_candidate(start)
            if start:
                push_candidate(prev_pos[start])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_pos[start]]])
        start = next_pos[start]
    return ids
