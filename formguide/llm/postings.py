"""Build the posting lists for one lexical index segment from a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from formguide.llm.batches import run_starts, utf8_buffers
from formguide.session import register_pickle_by_value

# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Maps term bytes to their ASCII-lowercased form and delimiters to 0.
_NORMALISATION_TABLE = bytes(
    bytes([byte]).lower()[0] * (byte > 0x7F or bytes([byte]).isalnum())
    for byte in range(256)
)


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters k1 and b as fixed-point integers, so scores do not depend on summation order."""

    k1_tenths: int = 20
    b_percent: int = 50

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Compute impact scores from term frequencies and length norms, in millionths of the term weight."""
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        ).astype(np.int32)

    def norms(
        self, doc_lengths: np.ndarray, total_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return document lengths as a percentage of the corpus mean, damped by b. Python ints avoid overflow."""
        scaled_lengths = [
            self.b_percent * length * total_docs // total_terms
            for length in doc_lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)


def _scan(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised bytes of ``texts``, a mask of term starts, and the term count of each text."""
    data, text_offsets = utf8_buffers(texts)
    normalised = np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)
    after_boundary = np.append(True, normalised == 0)
    after_boundary[text_offsets] = True
    is_term_start = after_boundary[:-1] & (normalised != 0)
    return (
        normalised,
        is_term_start,
        np.diff(np.flatnonzero(is_term_start).searchsorted(text_offsets)),
    )


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the terms in each text, including duplicates."""
    return _scan(texts)[2]


def _dictionary_encode_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    normalised, is_term_start, doc_lengths = _scan(texts)
    in_term = normalised != 0
    offsets = np.flatnonzero(np.append(is_term_start[in_term], True))
    terms = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(normalised[in_term])
    )
    return terms.dictionary_encode(), doc_lengths


def build_inverted_index(
    texts: pa.Array, bm25: BM25Params, total_docs: int, total_terms: int
) -> dict[str, pa.Array]:
    """Build a posting list per ``term``: ascending indices of the texts containing it (``slots``) and its ``impacts``.

    ``df`` is the document frequency within ``texts`` and ``top`` is the maximum impact.
    ``total_docs`` and ``total_terms`` are corpus-wide counts.
    """
    encoded_terms, doc_lengths = _dictionary_encode_terms(texts)
    occurrences = encoded_terms.indices.to_numpy().astype(np.int64) << 32
    occurrences |= np.repeat(np.arange(len(texts), dtype=np.int32), doc_lengths)
    occurrences.sort()
    posting_starts = run_starts(occurrences)
    postings = occurrences[posting_starts]
    term_freqs = np.diff(posting_starts, append=len(occurrences))
    slots = postings.astype(np.int32)
    term_starts = run_starts(postings >> 32)
    impacts = bm25.impacts(
        term_freqs, bm25.norms(doc_lengths, total_docs, max(total_terms, 1))[slots]
    )
    offsets = np.append(term_starts, len(slots)).astype(np.int32)
    return {
        "term": encoded_terms.dictionary.cast(pa.string()),
        "df": pa.array(np.diff(offsets)),
        "top": pa.array(np.maximum.reduceat(impacts, term_starts)),
        "slots": pa.ListArray.from_arrays(offsets, slots),
        "impacts": pa.ListArray.from_arrays(offsets, impacts),
    }


register_pickle_by_value(__name__)
