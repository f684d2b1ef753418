import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col

from millrace.errors import OptionError
from millrace.llm import bpe, plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    sample_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BYTES = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"], plans.VOCABULARY_FILE)
    )


def build_reference_encoder(vocabulary):
    ranks = dict(vocabulary.ranks)
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_encode_matches_tiktoken_and_round_trips_on_edge_cases(spark, vocabulary):
    rng = random.Random(0)
    alphabet = (
        "ab e'stld\n\t\r\x0b\x1c\x1f\x85\xa0\u180e\u2028\u3000\ufeff09²Ⅷ٣.,!é漢😀\u0301"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "I'm sure they'LL say it's <|endoftext|>  \n\n   indented 1234567 ",
        "a" * 511 + " " + "a" * 511 + " " + "a" * 20_001,
        " " * 3_000 + "=" * 3_000 + "漢字" * 900,
        generate_text(1, 2_000).replace(" ", ""),
        generate_text(2, 50) * 2_000,
        *("".join(rng.choices(alphabet, k=60)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "words", "token_ids", "ranks", "word"
    )
    encoded_df = bpe.encode(docs_df, vocabulary, block_bytes=5_000)
    result_df = encoded_df.withColumn(
        "decoded", bpe.decode(col("token_ids"), vocabulary)
    )
    reference_encode = build_reference_encoder(vocabulary)
    assert collect_sorted_tuples(result_df) == sort_rows(
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    )


def test_encode_matches_tiktoken_with_random_merge_ranks(spark):
    rng = random.Random(1)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(80)
    )
    random_vocabulary = bpe.Vocabulary(
        BYTES | {token: 256 + rank for rank, token in enumerate(tokens)}
    )
    rows = list(
        enumerate(
            "".join(rng.choices("abc", k=length))
            for length in [*range(40)] * 5 + [512, 513, 900]
        )
    )
    reference_encode = build_reference_encoder(random_vocabulary)
    assert collect_sorted_tuples(
        bpe.encode(documents(spark, rows), random_vocabulary)
    ) == sort_rows((doc_id, reference_encode(text)) for doc_id, text in rows)


def test_decode_preserves_invalid_utf8_and_replaces_unknown_ids(spark):
    token_ids_df = table(
        spark, [([0xC3, 0xFF, 0],), ([65, 999, -1, None],), (None,)], "ids array<int>"
    )
    decoded_df = token_ids_df.select(bpe.decode(col("ids"), bpe.Vocabulary(BYTES)))
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        [(b"\xc3\xff\x00",), ("A\ufffd\ufffd\ufffd".encode(),), (None,)]
    )


def test_encode_handles_empty_input(spark):
    assert bpe.encode(documents(spark, []), bpe.Vocabulary(BYTES)).count() == 0


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(OptionError):
        bpe.Vocabulary({b"a": 0})


def test_token_round_trip_digests_match_tiktoken(spark, samples, vocabulary):
    reference_encode = build_reference_encoder(vocabulary)
    expected = []
    for doc_id, text in sample_rows(samples, "documents", "doc_id", "text"):
        token_ids = reference_encode(text or "")
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, token_ids)), text or "")
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_tuples(
        plans.token_round_trip(spark, samples / "sf0.01")
    ) == sort_rows(expected)
