"""Tests that sequence packing preserves every token and matches standard first-fit decreasing placement."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formguide.llm import queries
from formguide.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    first_fit,
    pack_documents,
)
from formguide.llm.tables import read_text_table
from formguide.llm.tokens import Encoder, parse_merge_ranks
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import documents, make_edge_case_rows, prose

FRAGMENTS = [
    *" \n\t.,'aZé×жÿ7🌲\xa0\u2003",
    "'s",
    "'ll",
    "  ",
    " the",
    "<|endoftext|>",
    "日本",
]
FRAGMENTS += ["a" * 600, " " * 1100]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def plain_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition, parse_merge_ranks(definition))


def encoded(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])]


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoded(encoder, texts) == [plain_ids(text) for text in texts]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    texts = ["Two  Words, and more.", ""]
    assert parse_merge_ranks(tokenizer_json) is None
    expected = [
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encoded(Encoder(tokenizer_json, None), texts) == expected


def test_first_fit_matches_linear_scan():
    lengths, bin_loads, expected = random.Random(0).choices(range(1, 51), k=500), [], []
    for length in lengths:
        bin_idx = next(
            (i for i, load in enumerate(bin_loads) if load + length <= 50),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_idx == len(bin_loads))
        expected.append((bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += length
    assert first_fit(lengths, 50) == expected


def test_packs_edge_case_documents_without_token_loss_or_gaps(spread_out, plain_ids):
    rows = make_edge_case_rows()
    chunks = pack_documents(
        documents(spread_out, rows), capacity=100, group_bytes=50_000
    ).collect()
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*plain_ids(text), 1]
        expected.update(
            (doc_id, start, len(token_ids), *token_ids[start : start + 100])
            for start in range(0, len(token_ids), 100)
        )
    assert (
        Counter(
            (c.doc_id, c.start, c.doc_tokens, *np.frombuffer(c.ids, "<u4"))
            for c in chunks
        )
        == expected
    )
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[
            chunk.sequence_id
        ] and 4 * chunk.length == len(chunk.ids)
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 100


def test_padding_is_low_regardless_of_partitioning(spark):
    input_df = documents(spark, [(seed, prose(seed % 90, seed)) for seed in range(600)])
    packed_df, repacked_df = (
        pack_documents(df, capacity=256, group_bytes=60_000)
        for df in (input_df, input_df.repartition(3))
    )
    assert_same_rows(packed_df, repacked_df)
    sequence_ids, lengths = zip(*collect_tuples(packed_df, "sequence_id", "length"))
    assert sum(lengths) > 0.98 * 256 * len(set(sequence_ids))
    assert len({sequence_id >> 32 for sequence_id in sequence_ids}) > 1


@pytest.mark.parametrize(("text", "padding"), [("a b c", 0), ("a b", 7)])
def test_pads_sequence_unless_length_is_power_of_two(spark, plain_ids, text, padding):
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, [(1, text)]), capacity=10), 10, 9
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *plain_ids(text),
        1,
        *[9] * padding,
    ]
    assert sequence.offsets == [0]


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_query_reports_checksum_per_chunk(spark, small_tables, plain_ids):
    texts_by_id = dict(
        collect_tuples(
            read_text_table(spark, small_tables, "documents"), "doc_id", "text"
        )
    )
    chunks = queries.packed_pieces(spark, small_tables).collect()
    assert {chunk.doc_id for chunk in chunks} == texts_by_id.keys()
    for chunk in chunks:
        token_ids = np.array([*plain_ids(texts_by_id[chunk.doc_id]), 1], "<u4")
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
