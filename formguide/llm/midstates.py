"""A Merkle subtree whose parent nodes cache the SHA-256 midstate before each child.

Digests are hashed as 64 hex digits, which is exactly one SHA-256 block. The midstate before child k
therefore covers k full blocks, and resuming from it hashes only the replacement and its right
siblings. Hash states cannot be serialised, so each task builds its own subtree from the digests.
"""

from collections.abc import Iterable, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa

from formguide.operators.blocks import group_into_lists
from formguide.session import register_pickle_by_value

PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


class ChildSlot:
    """A child's position in its parent: its left and right siblings, and the midstate after the left siblings."""

    __slots__ = ("left", "right", "state")

    def __init__(self, left: bytes, right: bytes, state):
        self.left = left
        self.right = right
        self.state = state

    def parent_with(self, replacement: bytes) -> bytes:
        """Compute the parent's digest with ``replacement`` substituted for this child."""
        hasher = self.state.copy()
        hasher.update(replacement + self.right)
        return hasher.hexdigest().encode()


def _hash_children(children: Sequence[bytes]) -> tuple[bytes, list[ChildSlot]]:
    hasher, slots = sha256(), []
    for i, child in enumerate(children):
        slots.append(
            ChildSlot(
                b"".join(children[:i]), b"".join(children[i + 1 :]), hasher.copy()
            )
        )
        hasher.update(child)
    return hasher.hexdigest().encode(), slots


class MidstateTree:
    """A subtree of height ``levels`` over consecutive leaf ``digests``, which must reduce to a single root, ``top``.

    ``above`` lists the ``left`` and ``right`` siblings on the path from the subtree root to the global
    root. Their midstates are computed once and shared by every leaf of the subtree.
    """

    def __init__(
        self,
        digests: Iterable[str],
        arity: int,
        levels: int,
        above: Iterable[dict[str, str]] = (),
    ):
        nodes = [digest.encode() for digest in digests]
        self._slots = []
        level_offsets = []
        strides = []
        num_leaves = len(nodes)
        for level in range(levels):
            level_offsets.append(len(self._slots))
            strides.append(arity**level)
            parents = [
                _hash_children(nodes[start : start + arity])
                for start in range(0, len(nodes), arity)
            ]
            nodes = [digest for digest, _ in parents]
            self._slots += (slot for _, slots in parents for slot in slots)
        for step in above:
            level_offsets.append(len(self._slots))
            strides.append(num_leaves)
            left = step["left"].encode()
            self._slots.append(ChildSlot(left, step["right"].encode(), sha256(left)))
        self._starts = np.array(level_offsets, np.int64)
        self._strides = np.array(strides, np.int64)
        (self.top,) = map(bytes.decode, nodes)

    def fold(self, leaf_indices: np.ndarray, replacements: Iterable[str]) -> list[str]:
        """Return, for each of ``leaf_indices``, the root digest after replacing only that leaf."""
        roots = []
        for path, replacement in zip(
            self._routes(leaf_indices).tolist(), replacements, strict=True
        ):
            digest = replacement.encode()
            for slot_index in path:
                digest = self._slots[slot_index].parent_with(digest)
            roots.append(digest.decode())
        return roots

    def proofs(self, leaf_indices: np.ndarray) -> pa.Array:
        """Return the Merkle proof for each of ``leaf_indices``: its siblings at every level up to the root."""
        steps = pa.array(
            [(slot.left, slot.right) for slot in self._slots], PROOF_STEP_TYPE
        )
        paths = self._routes(leaf_indices)
        return group_into_lists(
            steps.take(paths.ravel()), np.full(len(leaf_indices), paths.shape[1])
        )

    def _routes(self, leaf_indices: np.ndarray) -> np.ndarray:
        return self._starts + leaf_indices[:, None] // self._strides


register_pickle_by_value(__name__)
