"""Encode and decode a corpus with a byte-level BPE vocabulary.

Each task pre-tokenizes a shard of the corpus and assigns an id to each distinct word. Merges are
applied once to the distinct words, and each text is assembled from its words' tokens. Words are
encoded independently, so no shuffle is needed and the shard size does not affect results.
"""

import os
import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.llm.batches import run_slices, rebatch_by_text_size, utf8_buffers
from formguide.llm.merge_replay import Vocabulary, replay_merges
from formguide.llm.tables import select_id_and_text
from formguide.session import register_pickle_by_value
from formguide.sources import folders

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern of the public byte-level vocabularies: contractions, letters, digits, symbols and whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHARD_BYTES = 32 * 2**20

# Also flush a shard once its distinct words reach this fraction of the size limit, as merging uses memory per byte.
_DISTINCT_SHARE = 1 / 16
_BLOCK_BYTES = 2**20


def read_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a vocabulary from a rank file on any file system, defaulting to ``DEFAULT_RANKS`` in ``TOKENIZER_DIR``."""
    path = (
        path or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANKS}"
    )
    return Vocabulary.parse(folders.read_text(spark, path))


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = WORD_PATTERN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Encode each row of ``doc_id`` and ``text``, returning ``doc_id`` and the token ``ids``.

    Each match of ``pattern`` is encoded independently, and special tokens are treated as ordinary text.
    Null or empty text produces no ids, and invalid UTF-8 is read as replacement characters. Texts and
    words are never truncated. When identical pairs overlap, the leftmost is merged. Duplicate rows
    and null ids are preserved, and empty input returns no rows. Extra columns are ignored regardless
    of their names.
    """
    broadcast_vocabulary = documents.sparkSession.sparkContext.broadcast(vocabulary)
    pre_tokenizer = _PreTokenizer(pattern, _newer_unicode_pattern())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(pre_tokenizer)
        for batch in rebatch_by_text_size(batches, size=min(_BLOCK_BYTES, shard_bytes)):
            shard.add(batch)
            if (
                max(shard.text_bytes, shard.word_characters / _DISTINCT_SHARE)
                >= shard_bytes
            ):
                yield from shard.encoded(broadcast_vocabulary.value)
                shard = _Shard(pre_tokenizer)
        yield from shard.encoded(broadcast_vocabulary.value)

    return select_id_and_text(documents).mapInArrow(
        encode, "doc_id BIGINT, ids ARRAY<INT>"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a binary ``decoded`` column, replacing any existing column of that name.

    The output is binary because a partial token sequence may end mid-character. An empty array decodes to
    empty bytes. The result is null if the array is null or contains a null or out-of-vocabulary id.
    """
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        lengths = id_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        row_slices = run_slices((lengths.cumsum() - lengths) // _BLOCK_BYTES)
        return pa.array(
            [
                text
                for rows in row_slices
                for text in _decode_token_ids(id_lists[rows], broadcast_tokens.value)
            ],
            pa.binary(),
        )

    return encoded_df.withColumn("decoded", decode("ids"))


@cache
def _newer_unicode_pattern() -> str:
    """Build a pattern for letters and digits that ``regex`` supports but that postdate ``tiktoken``'s Unicode version."""
    char_class = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_chars = "".join(
        regex.findall(char_class, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    probe = tiktoken.Encoding(
        "classes", pat_str=char_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    codepoints = np.array(
        sorted(
            map(
                ord,
                set(regex_chars)
                - set(bytes(probe.encode_ordinary(regex_chars)).decode()),
            )
        )
    )
    ranges = (
        f"{chr(codepoints[run][0])}-{chr(codepoints[run][-1])}"
        for run in run_slices(codepoints - np.arange(len(codepoints)))
    )
    # The leading range rejects most characters with a single comparison.
    return (
        f"[{chr(codepoints[0])}-{chr(codepoints[-1])}](?<=[{''.join(ranges)}])"
        if len(codepoints)
        else "(?!)"
    )


class _PreTokenizer:
    """Splits text into words, treating ``newer`` characters as unassigned so that boundaries match ``tiktoken``."""

    def __init__(self, pattern: str, newer: str):
        self._word = regex.compile(pattern)
        self._newer = re.compile(newer)

    def words(self, text: str) -> Iterable[str]:
        masked_text = text if text.isascii() else self._newer.sub("\uffff", text)
        # findall is faster, but its result takes ten times as much memory as the text.
        if len(text) <= _BLOCK_BYTES and masked_text == text and not self._word.groups:
            return self._word.findall(text)
        return (
            text[match.start() : match.end()]
            for match in self._word.finditer(masked_text)
        )


class _Shard:
    """Buffers batches of text as word ids until the BPE merges are applied."""

    def __init__(self, pre_tokenizer: _PreTokenizer):
        self._words = pre_tokenizer.words
        self._numbers = defaultdict(count().__next__)
        self._blocks = []
        self.text_bytes = 0

    @property
    def word_characters(self) -> int:
        return sum(map(len, self._numbers))

    def add(self, batch: pa.RecordBatch) -> None:
        get_word_id = self._numbers.__getitem__
        word_ids_per_doc = [
            np.fromiter(map(get_word_id, self._words(text)), np.int32)
            for text in batch["text"].to_pylist()
        ]
        # take() copies the document ids, so the batch holding the texts can be freed.
        doc_ids = batch["doc_id"].take(np.arange(len(batch)))
        self._blocks.append(
            (
                doc_ids,
                np.concatenate(word_ids_per_doc),
                np.cumsum([0, *map(len, word_ids_per_doc)]),
            )
        )
        self.text_bytes += batch["text"].nbytes

    def encoded(self, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
        token_ids_by_word = replay_merges(
            [word.encode() for word in self._numbers], vocabulary
        )
        for doc_ids, word_ids, word_offsets in self._blocks:
            token_ids = token_ids_by_word.take(word_ids)
            token_offsets = token_ids.offsets.take(word_offsets).cast(pa.int32())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": pa.ListArray.from_arrays(token_offsets, token_ids.values),
                }
            )


def _decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> Iterator[bytes | None]:
    token_ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_mask = (token_ids < 0) | (token_ids >= len(tokens))
    data, token_starts = utf8_buffers(tokens.take(np.where(unknown_mask, 0, token_ids)))
    row_offsets = np.append(
        0, id_lists.value_lengths().fill_null(0).to_numpy().cumsum()
    )
    valid_mask = (
        np.diff(np.flatnonzero(unknown_mask).searchsorted(row_offsets)) == 0
    ) & np.asarray(id_lists.is_valid())
    starts = token_starts[row_offsets].tolist()
    return (
        data[start:end].tobytes() if is_valid else None
        for start, end, is_valid in zip(starts, starts[1:], valid_mask)
    )


register_pickle_by_value(__name__)
