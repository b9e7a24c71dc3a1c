"""Tests for BPE parity with tiktoken and lossless round trips, using synthetic texts."""

import random
import re
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from formguide.llm import queries
from formguide.llm.byte_pairs import (
    WORD_PATTERN,
    decode_documents,
    encode_documents,
    read_vocabulary,
)
from formguide.llm.merge_replay import Vocabulary, replay_merges
from formguide.llm.tables import read_text_table
from tests.compare import assert_same_rows, get_final_plan, collect_tuples
from tests.llm.samples import documents, make_edge_case_rows

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_each_token_encodes_to_its_own_rank(vocabulary):
    tokens = vocabulary.tokens.to_pylist()
    assert replay_merges(tokens, vocabulary).to_pylist() == [
        [rank] for rank in range(len(tokens))
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("aeinrst", min_size=1, max_size=40)
        | st.text("-=.", min_size=1, max_size=70),
        max_size=30,
    )
)
def test_batched_merges_match_per_word_tiktoken_encoding(vocabulary, library, words):
    token_ids = replay_merges([word.encode() for word in words], vocabulary)
    assert token_ids.to_pylist() == list(map(library.encode_ordinary, words))


def test_tied_pairs_merge_left_to_right_within_word_boundaries():
    vocabulary = Vocabulary(
        BYTE_VOCAB | {b"aa": 256, b"aaaa": 257, b"aaa": 258, b"a ": 259}
    )
    words = [b"a", b"a", b"aaa", b"", b"a" * 7, b"a" * 9]
    assert replay_merges(words, vocabulary).to_pylist() == [
        [97],
        [97],
        [258],
        [],
        [257, 258],
        [257, 257, 97],
    ]


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, BYTE_VOCAB | {b"ab": 300}, BYTE_VOCAB | {b"abc": 256, b"ab": 257}],
)
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)


@pytest.mark.parametrize("shard_bytes", [2**25, 3000])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library, shard_bytes
):
    fragments = [
        *" \t\n\r\x00\x1c\x85\xa0\u2028\u3000'stlS09²½Ⅷéßж中文🌲\u0301\u200d.-",
        "'ll",
        "<|endoftext|>",
        "  ",
    ]
    random_rows = [
        (100 + seed, "".join(random.Random(seed).choices(fragments, k=80)))
        for seed in range(200)
    ]
    unicode_sample = "".join(
        f"{chr(code)}'s" for code in range(0, 0x34000, 7) if not 0xD800 <= code < 0xE000
    )
    rows = [
        *make_edge_case_rows(),
        *random_rows,
        (98, unicode_sample),
        (99, "ka ri, to\n" * 110_000),
    ]
    encoded_df = encode_documents(
        documents(spark, rows), vocabulary, shard_bytes=shard_bytes
    )
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(decode_documents(encoded_df, vocabulary), expected)


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    valid_id = int(vocabulary.byte_ranks[ord("a")])
    id_lists = [
        [valid_id],
        None,
        [],
        [valid_id, None],
        [-1],
        [len(vocabulary.tokens)],
        [valid_id] * 2,
    ]
    encoded_df = spark.createDataFrame(
        [(*row, "x") for row in enumerate(id_lists)],
        "at INT, ids ARRAY<INT>, decoded STRING",
    )
    decoded = collect_tuples(
        decode_documents(encoded_df.coalesce(1), vocabulary), "at", "decoded"
    )
    assert [text for _, text in decoded] == [b"a", None, b"", None, None, None, b"aa"]
    assert decode_documents(
        encode_documents(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_query_hashes_sample_documents_without_shuffle(spark, small_tables, library):
    expected = []
    for doc_id, text in collect_tuples(
        read_text_table(spark, small_tables, "documents"), "doc_id", "text"
    ):
        token_ids = library.encode_ordinary(text)
        digests = (
            sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    result_df = queries.token_round_trips(spark, small_tables)
    assert_same_rows(result_df, expected)
    assert not re.search("Exchange", get_final_plan(result_df))
