"""Per-task kernels for nearest-neighbour search: distances and top-k selection between two blocks of rows."""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa

from formguide.operators.blocks import group_into_lists, to_matrix
from formguide.session import register_pickle_by_value


@dataclass(frozen=True)
class SearchConfig:
    """Parameters of a k-nearest-neighbour search.

    ``power`` is 1 for Manhattan and 2 for Euclidean distance. If ``decimals`` is set, distances are
    rounded before they are compared. If ``other_folds`` is set, examples in the same ``fold`` as the
    query are excluded.
    """

    k: int
    power: int = 2
    decimals: int | None = None
    other_folds: bool = False

    def __post_init__(self):
        if self.k < 1 or self.power not in (1, 2):
            raise ValueError(f"need k of at least 1 and a power of 1 or 2, got {self}")

    @property
    def rounding(self) -> float:
        """The maximum difference between two distances that can compare as equal after rounding."""
        return 0.0 if self.decimals is None else 10.0**-self.decimals


def _approx_squared_distances(queries, points):
    """Yield squared Euclidean distances using one matrix product per batch of queries."""
    left = np.column_stack(
        [-2 * queries, (queries**2).sum(axis=1), np.ones_like(queries[:, 0])]
    )
    right = np.column_stack(
        [points, np.ones_like(points[:, 0]), (points**2).sum(axis=1)]
    )
    batch_size = max(2**20 // len(points), 32)
    tile = np.empty((batch_size, len(points)), points.dtype)
    for start in range(0, len(queries), batch_size):
        batch = left[start : start + batch_size]
        yield start, np.matmul(batch, right.T, out=tile[: len(batch)])


def _approx_manhattan_distances(queries, points):
    """Yield Manhattan distances for each batch of queries, using |a - b| = 2 max(a, b) - a - b."""
    columns = np.ascontiguousarray(2 * points.T)
    point_sums = points.sum(axis=1)
    batch_size = max(2**20 // len(points), 32)
    ones = np.ones_like(points[0])
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        tile = -point_sums - batch.sum(axis=1)[:, None]
        for offset in range(0, len(points), 4096):
            chunk = np.ascontiguousarray(columns[:, offset : offset + 4096])
            maxima = np.empty_like(chunk)
            for row, query in zip(
                tile[:, offset : offset + 4096], 2 * batch[:, :, None]
            ):
                row += ones @ np.maximum(chunk, query, out=maxima)
        yield start, tile


def _find_knn_candidates(queries, points, search, radius):
    """Yield candidate index pairs guaranteed to include each query's k nearest points within its radius.

    Candidates are prefiltered in single precision. Points are grouped, and the k-th smallest group minimum
    is an upper bound on the k-th distance, so only groups within that bound are scanned. The bound is
    widened by the worst-case rounding error.
    """
    centre = np.median(points[:: len(points) // 100 + 1], axis=0)
    queries = queries - centre
    points = points - centre
    dtype = (
        np.float32
        if max(np.abs(queries).max(), np.abs(points).max()) < 1e15
        else np.float64
    )
    tol = 16 * (points.shape[1] + 4) * np.finfo(dtype).eps
    scale = (np.abs(queries) ** search.power).sum(axis=1) + 1e-20

    group_size = max(isqrt(len(points) // search.k), 1)
    num_groups = -(-len(points) // group_size)
    padded = np.zeros((group_size * num_groups, points.shape[1]), dtype)
    padded[: len(points)] = points
    kth = min(search.k, num_groups) - 1
    distance_fn = (
        _approx_squared_distances if search.power == 2 else _approx_manhattan_distances
    )
    for start, tile in distance_fn(queries.astype(dtype), padded):
        rows = slice(start, start + len(tile))
        tile[:, len(points) :] = np.inf
        tile = tile.reshape(-1, group_size, num_groups)
        minima = tile.min(axis=1)
        bound = np.minimum(
            np.abs(np.partition(minima, kth, axis=1)[:, kth]),
            radius[rows] ** search.power,
        )
        bound += tol * (scale[rows] + bound) + 4 * search.rounding * (1 + bound)
        query_idx, group_idx = np.nonzero(minima <= bound[:, None])
        pair_idx, member_idx = np.nonzero(
            tile[query_idx, :, group_idx] <= bound[query_idx, None]
        )
        yield start + query_idx[pair_idx], member_idx * num_groups + group_idx[pair_idx]


def _sparse_flatnonzero(mask):
    """Return the flat indices of true values in a sparse mask. Bit packing skips eight at a time, which is much faster."""
    packed = np.packbits(mask)
    byte_idx = np.flatnonzero(packed != 0)
    bit_idx = np.flatnonzero(np.unpackbits(packed[byte_idx]).view(bool))
    return 8 * byte_idx[bit_idx >> 3] + (bit_idx & 7)


def _filter_by_manhattan_distance(queries, points, limits, query_idx, point_idx):
    """Keep the index pairs whose Manhattan distance is within the query's limit. Rows are single precision."""
    is_dense = np.bincount(query_idx, minlength=len(queries)) > len(points) // 8
    is_sparse = ~is_dense[query_idx]
    dense_idx = np.flatnonzero(is_dense)
    query_idx = query_idx[is_sparse]
    point_idx = point_idx[is_sparse]
    in_range = (
        np.abs(queries.take(query_idx, axis=0) - points.take(point_idx, axis=0))
        @ np.ones_like(points[0])
        <= limits[query_idx]
    )
    matches = [(query_idx[in_range], point_idx[in_range])]
    # For queries with many candidates, computing all distances is cheaper than gathering the candidates.
    for start, tile in (
        _approx_manhattan_distances(queries[dense_idx], points)
        if len(dense_idx)
        else ()
    ):
        batch_idx = dense_idx[start : start + len(tile)]
        row, column = np.divmod(
            _sparse_flatnonzero(tile <= limits[batch_idx, None]), len(points)
        )
        matches.append((batch_idx[row], column))
    return map(np.concatenate, zip(*matches))


def _find_nonpositive_products(left, right):
    """Yield the row and column indices where ``left @ right`` is at most 0, in batches of whole rows.

    The product is computed in tiles small enough to still be in the CPU cache when they are tested.
    """
    tile = np.empty((max(10**6 // right.size, 8), right.shape[1]), right.dtype)
    batch_size = len(tile) * max(2**19 // tile.size, 1)
    matches = []
    num_matches = 0
    mask = np.empty((batch_size, right.shape[1]), bool)
    for start in range(0, len(left), batch_size):
        batch = left[start : start + batch_size]
        for offset in range(0, len(batch), len(tile)):
            chunk = batch[offset : offset + len(tile)]
            np.less_equal(
                np.matmul(chunk, right, out=tile[: len(chunk)]),
                0,
                out=mask[offset : offset + len(chunk)],
            )
        matches.append(_sparse_flatnonzero(mask[: len(batch)]) + start * right.shape[1])
        num_matches += len(matches[-1])
        if num_matches > 2**16 or start + batch_size >= len(left):
            yield np.divmod(np.concatenate(matches), right.shape[1])
            matches, num_matches = [], 0


def _find_radius_candidates(queries, points, search, radius):
    """Yield candidate index pairs guaranteed to include all points within each query's radius.

    One matrix product gives every squared Euclidean distance minus its limit. For Manhattan distance
    it gives a lower bound, by taking each difference with the sign it has at the points' centroid.
    The limits are widened by the worst-case rounding error.
    """
    centre = points.mean(axis=0)
    num_features = points.shape[1]
    queries, points = queries - centre, points - centre
    query_norms, point_norms = (
        np.einsum("ij,ij->i", x, x if search.power == 2 else np.sign(x))
        for x in (queries, points)
    )
    float_info = np.finfo(
        np.float32 if max(query_norms.max(), point_norms.max()) < 1e30 else np.float64
    )
    tol = 16 * (num_features + 4) * float(float_info.eps)
    limits = np.minimum(
        (radius + search.rounding) ** search.power, float(float_info.max) / 4
    )
    limits += tol * (query_norms + limits + 1e-20)

    queries, points = queries.astype(float_info.dtype), points.astype(float_info.dtype)
    left = np.ones((len(queries), num_features + 2), points.dtype)
    right = np.ones((num_features + 2, len(points)), points.dtype)
    left[:, :num_features], left[:, num_features] = (
        queries if search.power == 2 else np.sign(queries)
    ), query_norms - limits
    right[:num_features], right[-1] = (
        -search.power * points.T,
        (search.power - 1 - tol) * point_norms,
    )
    max_limits = (limits + tol * point_norms.max()).astype(points.dtype)
    for pairs in _find_nonpositive_products(left, right):
        yield (
            pairs
            if search.power == 2
            else _filter_by_manhattan_distance(queries, points, max_limits, *pairs)
        )


def _rerank_candidates(queries, points, search, radius, query_idx, point_idx):
    """Return each query's k nearest candidates within its radius, as query indices, point indices and distances.

    Each distance depends only on its two rows, not on the rest of their blocks, so identical rows tie.
    """
    abs_diffs = np.abs(queries[query_idx] - points[point_idx])
    distances = np.sqrt(sum(abs_diffs.T**2)) if search.power == 2 else sum(abs_diffs.T)
    if search.decimals is not None:
        distances = distances.round(search.decimals)
    order = np.lexsort((point_idx, distances, query_idx))
    top_k_idx = order[
        (_places(query_idx[order]) < search.k) & (distances <= radius[query_idx])[order]
    ]
    return query_idx[top_k_idx], point_idx[top_k_idx], distances[top_k_idx]


def _places(sorted_keys):
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _group_eligible_examples(queries, examples, search):
    """Return groups of query indices, each paired with the indices of the examples eligible as neighbours."""
    if not search.other_folds:
        return [(np.arange(len(queries)), np.arange(len(examples)))]
    query_folds = queries["fold"].to_numpy()
    example_folds = examples["fold"].to_numpy()
    return [
        (np.flatnonzero(query_folds == fold), np.flatnonzero(example_folds != fold))
        for fold in np.unique(query_folds)
    ]


def find_nearest_rows(
    queries: pa.Table | pa.RecordBatch, examples: pa.Table, search: SearchConfig
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Find the k nearest examples for each query. ``examples`` must be sorted by row_id.

    Returns each neighbour's query index along with its distance, id and label, ordered by query, distance
    and id. If the queries have a ``radius`` column, examples beyond that radius are excluded.
    """
    has_radius = "radius" in queries.schema.names
    radius = (
        queries["radius"].to_numpy() if has_radius else np.full(len(queries), np.inf)
    )
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for query_rows, example_rows in _group_eligible_examples(queries, examples, search):
        if len(query_rows) and len(example_rows):
            blocks = (
                to_matrix(queries["features"])[query_rows],
                to_matrix(examples["features"])[example_rows],
            )
            search_args = *blocks, search, radius[query_rows]
            for pairs in _find_knn_candidates(*search_args):
                query_idx, point_idx, distances = _rerank_candidates(
                    *search_args, *pairs
                )
                matches.append(
                    (query_rows[query_idx], example_rows[point_idx], distances)
                )
    query_idx, example_idx, distances = map(np.concatenate, zip(*matches))
    order = np.argsort(query_idx, kind="stable")
    return query_idx[order], {
        "distance": distances[order],
        "neighbour_id": examples["row_id"].to_numpy()[example_idx[order]],
        "label": examples["label"].to_numpy()[example_idx[order]],
    }


class TopKBuffer:
    """Fixed-size buffer that tracks the k nearest examples within each query's ``radius``.

    Each query has one row of slots. A full row is truncated to its top k, which also tightens the radius.
    """

    def __init__(self, queries: pa.Table, search: SearchConfig):
        self.points = to_matrix(queries["features"])
        self.radius = queries["radius"].to_numpy().copy()
        self._search = search
        self._folds = queries["fold"].to_numpy() if search.other_folds else None
        self._filled = np.zeros(len(queries), int)
        self._full = search.k + search.k // 2
        dtypes = {
            "distance": float,
            "neighbour_id": np.int64,
            "label": float,
            "remoteness": float,
        }
        self._slots = {
            name: np.zeros((len(queries), self._full + search.k), dtype)
            for name, dtype in dtypes.items()
        }

    def offer(
        self, examples: pa.Table, query_rows: np.ndarray, radius_ratios: np.ndarray
    ) -> None:
        """Compare ``examples``, sorted by row_id, with the queries at the ascending indices ``query_rows``.

        Each match is buffered with its query's entry in ``radius_ratios`` as the ``remoteness`` field.
        """
        blocks = self.points.take(query_rows, axis=0), to_matrix(examples["features"])
        search_args = *blocks, self._search, self.radius[query_rows]
        ids = examples["row_id"].to_numpy()
        labels = examples["label"].to_numpy()
        for query_idx, point_idx in _find_radius_candidates(*search_args):
            if self._folds is not None:
                is_other_fold = (
                    self._folds[query_rows[query_idx]]
                    != examples["fold"].to_numpy()[point_idx]
                )
                query_idx = query_idx[is_other_fold]
                point_idx = point_idx[is_other_fold]
            if len(query_idx):
                query_idx, point_idx, distances = _rerank_candidates(
                    *search_args, query_idx, point_idx
                )
                self._add(
                    query_rows[query_idx],
                    distances,
                    ids[point_idx],
                    labels[point_idx],
                    radius_ratios[query_idx],
                )

    def lists(self) -> pa.Array:
        """Return each query's neighbours, ordered by distance and then id."""
        self._cut_back(np.arange(len(self.points)))
        is_filled = np.arange(self._search.k) < self._filled[:, None]
        fields = [
            slots[:, : self._search.k][is_filled] for slots in self._slots.values()
        ]
        return group_into_lists(
            pa.StructArray.from_arrays(fields, list(self._slots)), self._filled
        )

    def _add(self, query_idx: np.ndarray, *fields: np.ndarray) -> None:
        slot_idx = self._filled[query_idx] + _places(query_idx)
        for slots, values in zip(self._slots.values(), fields, strict=True):
            slots[query_idx, slot_idx] = values
        np.add.at(self._filled, query_idx, 1)
        if len(full_rows := query_idx[slot_idx == self._full]):
            self._cut_back(full_rows)
            self.radius[full_rows] = self._slots["distance"][
                full_rows, self._search.k - 1
            ]

    def _cut_back(self, rows: np.ndarray) -> None:
        counts = self._filled[rows]
        is_empty = np.arange(width := counts.max()) >= counts[:, None]
        sort_keys = (
            self._slots["neighbour_id"][rows, :width],
            self._slots["distance"][rows, :width],
            is_empty,
        )
        top_k_idx = np.lexsort(sort_keys)[:, : self._search.k]
        for slots in self._slots.values():
            slots[rows, : top_k_idx.shape[1]] = slots[rows[:, None], top_k_idx]
        self._filled[rows] = np.minimum(counts, self._search.k)


register_pickle_by_value(__name__)
