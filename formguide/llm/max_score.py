"""MaxScore with term-pair upper bounds: exact top-k retrieval that skips most of a query's long posting lists.

Posting lists are processed rarest term first. Once the combined upper bound of the remaining lists
falls below the top-k threshold, they are non-essential: they add no candidates and are only probed for
existing ones (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995).

Summing per-term maximum scores assumes that one document scores highest on every term. A precomputed
intersection gives a tighter bound: a matching document contains either one of the terms or both, so
the pair contributes at most the largest of those three maximum scores, and pruning starts earlier.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formguide.llm.batches import release_memory
from formguide.session import register_pickle_by_value

HIT_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)
PAIR_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "term": pa.string(),
        "other": pa.string(),
        "top": pa.int64(),
        "slots": pa.list_(pa.int32()),
        "scores": pa.list_(pa.int64()),
    }
)


class PostingList(NamedTuple):
    """A term's postings: ascending document slots, their impacts, the term weight and the maximum score."""

    slots: np.ndarray
    impacts: np.ndarray
    weight: int
    top: int

    def scores(self, positions: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the weighted scores of the postings at ``positions``, or of all postings by default."""
        return self.impacts[positions] * np.int64(self.weight)

    def find(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``slots`` found in this list, and their scores. The list must not be empty."""
        positions = np.minimum(self.slots.searchsorted(slots), len(self.slots) - 1)
        matched = self.slots[positions] == slots
        return matched, self.scores(positions[matched])


def iter_posting_lists(rows: pa.Table) -> Iterator[PostingList]:
    """Yield a posting list per row of ``slots``, ``impacts``, ``weight`` and ``top``, without per-row copies."""
    slots, impacts = (
        np.asarray(pc.list_flatten(rows[name])) for name in ("slots", "impacts")
    )
    ends = np.cumsum(
        pc.list_value_length(rows["slots"]).to_numpy(), dtype=np.int64
    ).tolist()
    for start, end, weight, max_impact in zip(
        [0, *ends], ends, rows["weight"].to_pylist(), rows["top"].to_pylist()
    ):
        yield PostingList(
            slots[start:end], impacts[start:end], weight, weight * max_impact
        )


class PairBounds(NamedTuple):
    """The highest and k-th highest combined scores of an intersection. ``kth`` is 0 if it has fewer than k postings."""

    top: int
    kth: int


def intersect_postings(
    rare: PostingList, frequent: PostingList
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and combined scores of the documents in both lists, by descending score."""
    matched, frequent_scores = frequent.find(rare.slots)
    combined_scores = rare.scores(matched) + frequent_scores
    order = np.argsort(-combined_scores)
    return rare.slots[matched][order], combined_scores[order]


def intersect_segment(rows: pa.Table) -> pa.Table:
    """Intersect the posting list of each ``term`` with that of each of its ``others`` present in the segment."""
    release_memory()
    posting_lists = dict(zip(rows["term"].to_pylist(), iter_posting_lists(rows)))
    pairs = []
    for segment, term, others in zip(
        *rows.select(["segment", "term", "others"]).to_pydict().values()
    ):
        for other in filter(posting_lists.__contains__, others or ()):
            slots, scores = intersect_postings(
                posting_lists[term], posting_lists[other]
            )
            pairs.append(
                (segment, term, other, int(scores.max(initial=0)), slots, scores)
            )
    return pa.Table.from_struct_array(pa.array(pairs, pa.struct(PAIR_SCHEMA)))


def remaining_bounds(
    postings: Sequence[PostingList], pairs: Sequence[PairBounds | None]
) -> list[int]:
    """Return a score upper bound for each suffix of ``postings``, including the empty suffix.

    ``pairs`` holds the bounds of each list's intersection with the next, or None if not precomputed. Each
    result is the tightest bound over all partitions of the suffix into adjacent pairs and single lists.
    """
    bounds = [0] * (len(postings) + 1)
    for i in reversed(range(len(postings))):
        bounds[i] = postings[i].top + bounds[i + 1]
        if i < len(pairs) and pairs[i] is not None:
            bounds[i] = min(
                bounds[i],
                max(postings[i].top, postings[i + 1].top, pairs[i].top) + bounds[i + 2],
            )
    return bounds


def _kth_best(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


class TopKSearch:
    """Top-k search state for one query. The score threshold carries over between segments.

    ``read`` counts the postings that were scored or probed.
    """

    def __init__(self, k: int):
        self._k, self._best = k, np.empty(0, np.int64)
        self.threshold, self.read = 1, 0

    def search(
        self,
        postings: Sequence[PostingList],
        pairs: Sequence[PairBounds | None],
        num_docs: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots and scores of a segment's top-k documents that meet the threshold; lower slots win ties."""
        bounds = remaining_bounds(postings, pairs)
        partial_scores = np.zeros(num_docs, np.int64)
        num_essential = 0
        # Until k documents have been fully scored, partial scores provide a lower bound for the threshold.
        priming = len(self._best) < self._k
        self.threshold = max([self.threshold, *(pair.kth for pair in pairs if pair)])
        while bounds[num_essential] >= self.threshold:
            partial_scores[postings[num_essential].slots] += postings[
                num_essential
            ].scores()
            self.read += len(postings[num_essential].slots)
            num_essential += 1
            if priming:
                self._raise_to(partial_scores)

        slots = np.flatnonzero(
            partial_scores >= self.threshold - bounds[num_essential]
        ).astype(np.int32)
        scores = partial_scores[slots]
        for posting_list, remaining_bound in zip(
            postings[num_essential:], bounds[num_essential + 1 :]
        ):
            if not len(slots):
                break
            matched, term_scores = posting_list.find(slots)
            scores[matched] += term_scores
            self.read += len(slots)
            if priming:
                self._raise_to(scores)
            is_competitive = scores >= self.threshold - remaining_bound
            slots = slots[is_competitive]
            scores = scores[is_competitive]

        top_indices = np.argsort(-scores, kind="stable")[: self._k]
        self._best = np.sort(np.append(self._best, scores[top_indices]))[-self._k :]
        self._raise_to(self._best)
        return slots[top_indices], scores[top_indices]

    def _raise_to(self, scores: np.ndarray) -> None:
        self.threshold = max(self.threshold, _kth_best(scores, self._k))


def search_segments(rows: pa.Table, k: int) -> pa.Table:
    """Return each query's top-``k`` candidates from the given segments.

    Each segment has one row with its ``doc_ids``, a posting list per ``term`` with the queries that use
    it (``askers``), and the ``top`` and ``kth`` scores of each precomputed (``term``, ``other``) pair.
    """
    searches, candidates = defaultdict(lambda: TopKSearch(k)), []
    for segment_id in np.unique(rows["segment"]):
        release_memory()
        segment = rows.filter(pc.field("segment") == segment_id)
        doc_ids = segment["doc_ids"].drop_null()[0].values
        for item_id, postings, pairs in _iter_queries(segment):
            slots, scores = searches[item_id].search(postings, pairs, len(doc_ids))
            candidates += zip(
                [item_id] * len(slots), doc_ids.take(slots).to_pylist(), scores.tolist()
            )
    hits = [
        (item_id, doc_id, score)
        for item_id, doc_id, score in candidates
        if score >= searches[item_id].threshold
    ]
    return pa.Table.from_struct_array(pa.array(hits, pa.struct(HIT_SCHEMA)))


def _iter_queries(
    segment: pa.Table,
) -> Iterator[tuple[int | None, list[PostingList], list[PairBounds | None]]]:
    """Yield the id, posting lists (rarest first) and adjacent-pair bounds of each query with a term in the segment."""
    term_rows = segment.filter(pc.is_valid(segment["askers"])).sort_by(
        [("weight", "descending"), ("term", "ascending")]
    )
    pair_rows = segment.filter(pc.is_valid(segment["other"])).select(
        ["term", "other", "top", "kth"]
    )
    posting_lists = dict(
        zip(term_rows["term"].to_pylist(), iter_posting_lists(term_rows))
    )
    pairs = {
        (term, other): PairBounds(top, kth)
        for term, other, top, kth in zip(*pair_rows.to_pydict().values())
    }
    terms_by_query = defaultdict(list)
    for term, queries in zip(posting_lists, term_rows["askers"].to_pylist()):
        for query in queries:
            terms_by_query[query["item_id"]].append(term)
    for item_id, terms in terms_by_query.items():
        yield item_id, [posting_lists[term] for term in terms], [
            pairs.get(pair) for pair in zip(terms, terms[1:])
        ]


register_pickle_by_value(__name__)
