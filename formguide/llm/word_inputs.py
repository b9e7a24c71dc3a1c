"""Encoding a batch of texts as overlapping word windows, with word and character n-gram features for each word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formguide.llm.batches import concat_ranges, utf8_buffers
from formguide.session import register_pickle_by_value

WINDOW_WORDS, STRIDE = 64, 48
# Character n-grams are taken over UTF-8 bytes. Each word is padded with spaces, and its last n-grams are truncated.
GRAM_BYTES = (4, 6, 8)
HASH_BITS = 21
EVIDENCE_SIZE = 1 + len(GRAM_BYTES)
# Index of the empty word, which pads the last window of a text.
PADDING = 0

_IS_WORD_BYTE = np.array([code > 127 or chr(code).isalnum() for code in range(256)])
_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordInputs(NamedTuple):
    """Network inputs for a batch of texts.

    ``windows`` has one column of word indices per window, and ``first_windows`` holds the index of each
    text's first window. Each distinct word has a hash in ``words``, a row in ``evidence``, and a span of
    n-gram hashes in each row of ``grams``, whose size is its entry in ``lengths``.
    """

    windows: np.ndarray
    first_windows: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    lengths: np.ndarray
    evidence: np.ndarray | None = None

    def with_evidence(self, table: np.ndarray) -> "WordInputs":
        """Return a copy with each word's evidence from ``table``: its own value and the maximum per n-gram size."""
        max_ngram_evidence = np.maximum.reduceat(
            table.take(self.grams), self.lengths.cumsum() - self.lengths, axis=1
        )
        return self._replace(
            evidence=np.vstack([table[self.words], max_ngram_evidence]).T
        )


def encode_words(texts: pa.Array) -> WordInputs:
    """Encode non-null texts as windows covering every lowercased word. A text with no words gets one empty window."""
    data, text_offsets = utf8_buffers(
        pc.binary_join_element_wise(pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    in_word = _IS_WORD_BYTE[data]
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_offsets = np.concatenate([[0, 0], (ends - starts).cumsum()])
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data[in_word])]
    dict_encoded = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()

    word_bounds = np.searchsorted(starts, text_offsets) + 1
    window_counts = 1 + np.maximum(
        -(-(np.diff(word_bounds) - WINDOW_WORDS) // STRIDE), 0
    )
    positions = (
        np.repeat(word_bounds[:-1], window_counts)
        + concat_ranges(window_counts) * STRIDE
        + np.arange(WINDOW_WORDS)[:, None]
    )
    windows = dict_encoded.indices.to_numpy()[
        np.where(
            positions < np.repeat(word_bounds[1:], window_counts), positions, PADDING
        )
    ]
    return WordInputs(
        windows,
        window_counts.cumsum() - window_counts,
        *_hash_words_and_ngrams(dict_encoded.dictionary)
    )


def concat_batches(batches: list[WordInputs]) -> WordInputs:
    """Concatenate several input batches into one."""
    word_offsets = np.cumsum([0, *(len(batch.words) for batch in batches)])
    window_offsets = np.cumsum([0, *(batch.windows.shape[1] for batch in batches)])
    return WordInputs(
        np.hstack(
            [
                batch.windows + offset * (batch.windows != PADDING)
                for batch, offset in zip(batches, word_offsets)
            ]
        ),
        np.hstack(
            [
                batch.first_windows + offset
                for batch, offset in zip(batches, window_offsets)
            ]
        ),
        np.hstack([batch.words for batch in batches]),
        np.hstack([batch.grams for batch in batches]),
        np.hstack([batch.lengths for batch in batches]),
        np.vstack([batch.evidence for batch in batches]),
    )


def _hash_words_and_ngrams(
    words: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(space, words, space, empty)
    )
    lengths = np.diff(offsets)
    byte_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    masked_windows = (
        byte_windows
        & _BYTE_MASKS[
            np.minimum(np.repeat(offsets[1:], lengths) - np.arange(len(data)), 8)
        ]
    )
    ngram_hashes = (
        masked_windows & _BYTE_MASKS[list(GRAM_BYTES), None]
    ) * _HASH_MULTIPLIER
    word_hashes = (
        np.add.reduceat(ngram_hashes[-1] ^ ngram_hashes[-1] >> 29, offsets[:-1])
        * _HASH_MULTIPLIER
    )
    return (
        (word_hashes >> 64 - HASH_BITS).astype(np.uint32),
        (ngram_hashes >> 64 - HASH_BITS).astype(np.uint32),
        lengths,
    )


register_pickle_by_value(__name__)
