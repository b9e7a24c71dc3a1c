"""Vectorised byte-pair encoding (BPE): apply merges to a batch of words in the order they were learnt.

Words are concatenated into one array with a slot per byte. An inverted index maps each pair of
adjacent tokens to its positions. A merge visits only the positions of its own pair, then indexes the
pairs that the new token forms with its left and right neighbours. The cost is therefore linear in the
number of bytes, even for very long words, and no word is rescanned.
"""

from base64 import b64decode
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from formguide.llm.batches import concat_ranges, run_starts
from formguide.session import register_pickle_by_value


class Vocabulary:
    """A byte-level BPE vocabulary: token bytes by rank, and the merge rule for each multi-byte token."""

    def __init__(self, ranks: dict[bytes, int]):
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                "a byte-level vocabulary holds every byte, and has each rank from 0 once"
            )
        self.tokens = pa.array(sorted(ranks, key=ranks.get), pa.large_binary())
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        rules = sorted(
            (*_find_last_merge(token, ranks), rank)
            for token, rank in ranks.items()
            if len(token) > 1
        )
        left_ranks, right_ranks, merged_ranks = (
            np.array(rules, np.int64).reshape(-1, 3).T
        )
        # The last entry is a sentinel for pairs with no merge rule.
        self._pairs = np.append(left_ranks << 32 | right_ranks, np.iinfo(np.int64).max)
        self._merged = np.append(merged_ranks, -1).astype(np.int32)
        self.merges = np.column_stack([merged_ranks, left_ranks, right_ranks])[
            merged_ranks.argsort()
        ].astype(np.int32)
        self.lengths = np.array(
            [len(token) for token in self.tokens.to_pylist()], np.int32
        )

    @classmethod
    def parse(cls, contents: str) -> "Vocabulary":
        """Parse the contents of a rank file, with one Base64-encoded token and its rank per line."""
        return cls(
            {
                b64decode(token): int(rank)
                for token, rank in map(str.split, contents.splitlines())
            }
        )

    def merged(self, left_ranks: np.ndarray, right_ranks: np.ndarray) -> np.ndarray:
        """Return the rank that each token pair merges into, or -1 if it has no merge rule."""
        pair_keys = left_ranks.astype(np.int64) << 32 | right_ranks
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(self._pairs[indices] == pair_keys, self._merged[indices], -1)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Recover the ranks of the two tokens that merge into ``token``, which rank files do not store."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in zip(parts, parts[1:])
        ]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] >= token_rank:
            raise ValueError(f"{token!r} is no merge of two earlier tokens")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class _MergeReplay:
    """BPE state. Each token is stored at its first byte; a sentinel fills its other slots and separates words."""

    def __init__(self, words: Sequence[bytes], vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._vacant = len(vocabulary.tokens)
        self._borders = np.append(
            0, np.cumsum([len(word) + 1 for word in words], dtype=np.int64)
        )
        self._tokens = vocabulary.byte_ranks[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self._tokens[self._borders] = self._vacant
        self._previous = np.arange(-1, len(self._tokens) - 1, dtype=np.int32)
        # Inverted index of pair positions, keyed by the rank of the merged token.
        self._places: dict[int, np.ndarray] = {}
        self._post(self._previous[1:], self._previous[1:] + 1)

    def run(self) -> pa.Array:
        lengths = self._vocabulary.lengths.tolist()
        for rank, left, right in self._vocabulary.merges.tolist():
            if rank in self._places:
                self._merge(
                    self._still_there(
                        self._places.pop(rank), left, right, lengths[left]
                    ),
                    rank,
                    lengths[left],
                )
        token_starts = np.flatnonzero(self._tokens != self._vacant)
        return pa.LargeListArray.from_arrays(
            token_starts.searchsorted(self._borders), self._tokens[token_starts]
        )

    def _post(self, left_positions: np.ndarray, right_positions: np.ndarray) -> None:
        """Index the mergeable pairs at these positions. A pair's occurrences all appear when its newer token does."""
        ranks = self._vocabulary.merged(
            self._tokens[left_positions], self._tokens[right_positions]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        order = mergeable[ranks[mergeable].argsort()]
        ranks = ranks[order]
        left_positions = left_positions[order]
        starts = run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            self._places[rank] = left_positions[start:end]

    def _still_there(
        self, positions: np.ndarray, left: int, right: int, left_length: int
    ) -> np.ndarray:
        """Drop positions invalidated by earlier merges. Runs of identical tokens are paired left to right."""
        positions = positions[
            (self._tokens[positions] == left)
            & (self._tokens[positions + left_length] == right)
        ]
        if left != right:
            return positions
        positions = np.unique(positions)
        starts = run_starts(positions - left_length * np.arange(len(positions)))
        return positions[concat_ranges(np.diff(starts, append=len(positions))) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int, left_length: int) -> None:
        if len(positions):
            successors = positions + self._vocabulary.lengths[rank]
            self._tokens[positions], self._tokens[positions + left_length] = (
                rank,
                self._vacant,
            )
            self._previous[successors] = positions
            self._post(
                np.concatenate([self._previous[positions], positions]),
                np.concatenate([positions, successors]),
            )


def replay_merges(words: Sequence[bytes], vocabulary: Vocabulary) -> pa.Array:
    """Encode each of ``words`` as a list of token ranks."""
    return _MergeReplay(words, vocabulary).run()


register_pickle_by_value(__name__)
