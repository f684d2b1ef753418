"""License detection using an exact set-similarity join, implemented with DataFrame operations only.

Tokens are word bigrams. Each text is split into blocks twice as long as the longest template, with 50%
overlap, so every notice falls entirely within some block regardless of line wrapping. A block matches
a template if it contains a given fraction of the template's distinct tokens. Tokens are ordered by
corpus frequency, and prefix, length and positional filters (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection") prune most comparisons with no false negatives.
"""

import re
import string
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    get,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from millrace.errors import OptionError
from millrace.llm.frames import literal, literal_table, evaluate_once
from millrace.llm.license_notices import PHRASES, TEMPLATES
from millrace.llm.text import ascii_lower, text_or_empty
from millrace.session import materialize

# Non-alphanumeric ASCII. Java regexes use one lookup table for listed characters, but test ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"
# Limits the total size of the template texts, because their tokens are broadcast.
MAX_TEMPLATE_BYTES = 8 << 20

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class LicenseScanResult(NamedTuple):
    """The result of a license scan. Word positions are zero-based.

    ``matches`` has one row per matching block and template: ``doc_id``, ``block_start`` and ``block_end``
    (exclusive), ``template`` (the template's index), ``label`` and ``containment``.

    ``documents`` has one row per id: ``doc_id``, ``n_words``, ``n_base`` (number of phrase occurrences),
    ``first_word`` and ``last_word`` (start positions of the first and last occurrence), ``base_labels``
    (sorted phrase labels), ``labels`` (all labels, sorted) and ``score`` (highest containment). A phrase
    match scores 1, and a document with no matches scores 0.
    """

    matches: DataFrame
    documents: DataFrame


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    min_percent: int = 80,
) -> LicenseScanResult:
    """Scan ``docs`` (``doc_id``, ``text``) for templates and phrases, both given as (label, text) pairs.

    Texts of any length are read once, in full, and ASCII-lowercased. Only the positions of phrases and
    template tokens are kept, since no other token contributes to containment. The threshold is
    inclusive, and all tied templates match.

    Null text is treated as empty. Rows with the same id, including null, form one document in which each
    position counts once. Other columns are ignored, and empty input produces empty results.
    """
    template_words = [_tokenize(text) for _, text in templates]
    if (
        not template_words
        or min(map(len, template_words)) < 2
        or not all(_tokenize(text) for _, text in phrases)
    ):
        raise OptionError(
            "there must be templates, each of two words or more, and each phrase needs a word"
        )
    if (
        sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES
        or not 0 < min_percent <= 100
    ):
        raise OptionError(
            f"templates may have {MAX_TEMPLATE_BYTES} bytes in all, and min_percent is 1 to 100"
        )
    bigrams = sorted({bigram for words in template_words for bigram in pairwise(words)})
    token_ids = {bigram: token_id for token_id, bigram in enumerate(bigrams)}
    hits = materialize(
        _find_hit_positions(docs, token_ids, [_tokenize(text) for _, text in phrases])
    )
    token_sets = [
        {token_ids[bigram] for bigram in pairwise(words)} for words in template_words
    ]
    joined = _containment_join(
        hits.filter("token IS NOT NULL"),
        token_sets,
        max(map(len, template_words)),
        min_percent,
    )
    matches = joined.withColumn("label", _label_at(templates, col("template")))
    return LicenseScanResult(matches, _aggregate_by_document(hits, matches, phrases))


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD, text.translate(_LOWER))


def _label_at(labelled_texts: Sequence[tuple[str, str]], position: Column) -> Column:
    return get(
        literal([label for label, _ in labelled_texts], "array<string>"), position
    )


def _find_hit_positions(
    docs: DataFrame, token_ids: dict[tuple[str, str], int], phrases: list[list[str]]
) -> DataFrame:
    """Return positions where a ``token`` or ``phrases`` start, plus each text's first position, with ``n_words``."""
    words = regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD), 0)
    texts = docs.select("doc_id", evaluate_once(words).alias("words")).withColumn(
        "n_words", size("words")
    )
    ngram_size = max([2, *map(len, phrases)])
    shifted = (
        F.slice("words", shift + 1, col("n_words")).alias(f"word_{shift}")
        for shift in range(ngram_size)
    )
    ngrams = texts.select(
        "doc_id",
        "n_words",
        posexplode_outer(arrays_zip(*shifted)).alias("place", "ahead"),
    )
    vocabulary = literal_table(
        docs.sparkSession,
        [
            {"word_0": first, "word_1": second, "token": token_id}
            for (first, second), token_id in token_ids.items()
        ],
        "word_0: string, word_1: string, token: int",
    )
    ngrams = ngrams.select("doc_id", "n_words", "place", "ahead.*")
    ngrams = ngrams.join(broadcast(vocabulary), ["word_0", "word_1"], "left")
    phrase_conds = [
        reduce(and_, (col(f"word_{i}") == word for i, word in enumerate(phrase)))
        for phrase in phrases
    ]
    phrase_ids = array_compact(
        array(*(when(cond, i) for i, cond in enumerate(phrase_conds))).cast(
            "array<int>"
        )
    )
    should_keep = reduce(
        or_, phrase_conds, col("token").isNotNull() | _is_first_position()
    )
    return ngrams.filter(should_keep).select(
        "doc_id", "n_words", "place", "token", phrase_ids.alias("phrases")
    )


def _is_first_position() -> Column:
    return coalesce("place", lit(0)) == 0


def _containment_join(
    hits: DataFrame, token_sets: list[set[int]], stride: int, min_percent: int
) -> DataFrame:
    """Return every (block, template) pair whose overlap is at least ``min_percent`` of the template's tokens."""
    token_counts = dict(hits.groupBy("token").count().collect())
    tokens_by_frequency = sorted(
        set().union(*token_sets), key=lambda token: (token_counts.get(token, 0), token)
    )
    ranks = {token: rank for rank, token in enumerate(tokens_by_frequency)}
    template_ranks = [sorted(ranks[token] for token in tokens) for tokens in token_sets]
    prefixes = literal_table(
        hits.sparkSession,
        [
            entry
            for i, tokens in enumerate(template_ranks)
            for entry in _prefix_filter_tokens(i, tokens, min_percent)
        ],
        "rank: int, template: int, template_at: int, template_size: int, needed: int",
    )

    block_id = floor(col("place") / stride)
    rank = literal([ranks[token] for token in range(len(ranks))], "array<int>")[
        col("token")
    ]
    blocks = hits.select(
        "doc_id",
        rank.alias("rank"),
        explode(array(block_id - 1, block_id)).alias("block"),
    )
    sorted_ranks = sort_array(collect_set("rank"))
    blocks = (
        blocks.filter("block >= 0")
        .groupBy("doc_id", "block")
        .agg(sorted_ranks.alias("ranks"))
    )

    probes = blocks.select("*", posexplode("ranks").alias("block_at", "rank")).join(
        broadcast(prefixes), "rank"
    )
    length_filter = size("ranks") >= col("needed")
    prefix_filter = col("block_at") <= size("ranks") - col("needed")
    remaining_tokens = (
        least(
            size("ranks") - col("block_at"), col("template_size") - col("template_at")
        )
        - 1
    )
    candidates = (
        probes.filter(length_filter & prefix_filter)
        .groupBy("doc_id", "block", "ranks", "template", "template_size", "needed")
        .agg((count("*") + F.min(remaining_tokens)).alias("most_possible"))
        .filter("most_possible >= needed")
    )
    overlap = size(
        array_intersect(
            "ranks", literal(template_ranks, "array<array<int>>")[col("template")]
        )
    )
    verified = candidates.withColumn("overlap", evaluate_once(overlap)).filter(
        "overlap >= needed"
    )
    return verified.select(
        "doc_id",
        (col("block") * stride).alias("block_start"),
        ((col("block") + 2) * stride + 1).alias("block_end"),
        "template",
        (col("overlap") / col("template_size")).alias("containment"),
    )


def _prefix_filter_tokens(
    template: int, ranks: list[int], min_percent: int
) -> list[dict[str, int]]:
    """Return a template's prefix: enough of its rarest tokens that any matching block must contain at least one."""
    min_overlap = -(-len(ranks) * min_percent // 100)
    fields = {"template": template, "template_size": len(ranks), "needed": min_overlap}
    return [
        {"rank": rank, "template_at": i, **fields}
        for i, rank in enumerate(ranks[: len(ranks) - min_overlap + 1])
    ]


def _aggregate_by_document(
    hits: DataFrame, matches: DataFrame, phrases: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = hits.filter(_is_first_position() | (size("phrases") > 0))
    rows = rows.select(
        "doc_id", "n_words", "place", explode_outer("phrases").alias("phrase")
    ).distinct()
    is_phrase = col("phrase").isNotNull()
    rows = rows.withColumns(
        {
            "label": _label_at(phrases, col("phrase")),
            "containment": is_phrase.cast("double"),
        }
    )
    findings = rows.unionByName(
        matches.select("doc_id", "label", "containment"), allowMissingColumns=True
    )
    phrase_start = when(is_phrase, col("place").cast("long"))
    return findings.groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        count("phrase").alias("n_base"),
        F.min(phrase_start).alias("first_word"),
        F.max(phrase_start).alias("last_word"),
        sort_array(collect_set(when(is_phrase, col("label")))).alias("base_labels"),
        sort_array(collect_set("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
