"""Voronoi cell index that runs a nearest-neighbour search as a join.

Cells are small so that many can be pruned. In high dimensions a query still needs at least one cell in
nearly every region, and routing it to each would shuffle the product of the two table sizes. Instead,
regions are materialized once and queries are partitioned into batches once. Each batch then scans the
regions, as in a block nested loop join, and keeps only a running top k for each query.

Some centroids serve as pivots. Each cell stores its margin with respect to each pivot, which gives
much tighter distance bounds than the bisecting hyperplanes between centroids (Ramaswamy and Rose, "Adaptive
cluster distance bounding for high-dimensional indexing", TKDE 2011).
"""

from collections.abc import Callable, Iterator
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from formguide.operators.blocks import pack_block, to_lists, to_matrix, unpack_block
from formguide.operators.distances import TopKBuffer, SearchConfig, find_nearest_rows
from formguide.schemas import BIGINT, DOUBLE, INT, schema
from formguide.session import register_pickle_by_value
from formguide.sources.inputs import create_small_dataframe
from formguide.sources.scratch import materialize

# These limits cap everything collected or broadcast here: a few statistics per cell and one per (cell, pivot) pair.
MAX_CELLS = 32_768
MAX_MARGINS = 2**22

_PIVOTS_PER_QUERY = 3
_SAMPLE_PER_CELL = 50
_TILE_ROWS = 256
_TILE_CELLS = 32
# Radii are computed between one shard of a cell's examples and one batch ("party") of the queries assigned to it.
_PARTITION_KEY = ("home", "shard", "party")
_NEIGHBOUR_SCHEMA = schema(
    distance=DOUBLE, neighbour_id=BIGINT, label=DOUBLE, remoteness=DOUBLE
)
_RESULT_SCHEMA = schema(row_id=BIGINT, found=ArrayType(_NEIGHBOUR_SCHEMA))


def _tile_slices(num_rows: int, size: int = _TILE_ROWS) -> list[slice]:
    return [slice(start, start + size) for start in range(0, num_rows, size)]


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    points = points - centroids[0]
    centroids = centroids - centroids[0]
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def _chebyshev_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return reduce(
        np.maximum, (np.abs(x - y[:, None]) for x, y in zip(points.T, centroids.T))
    ).T


def _centres(examples: DataFrame, size: int, num_cells: int) -> np.ndarray:
    """Fit up to ``num_cells`` k-means centroids on a sample, deduplicated because identical seeds would collapse."""
    sample = examples.sample(min(num_cells * _SAMPLE_PER_CELL / size, 1.0), seed=0)
    points = materialize(sample.select("features").distinct())
    if (num_points := points.count()) <= num_cells:
        return to_matrix(points.toArrow()["features"])
    # The row solver would collect all pairwise centroid distances on every iteration.
    kmeans = KMeans(
        k=num_cells,
        initMode="random",
        maxIter=10,
        seed=0,
        solver="block",
        maxBlockSizeInMB=1 / 64,
    )
    vectors = points.repartition(
        ceil(num_points * num_cells / 2**24), "features"
    ).select(array_to_vector("features"))
    return np.array(kmeans.fit(vectors.toDF("features")).clusterCenters())


class _CellBounds(NamedTuple):
    """Cell geometry used for pruning. A cell's extent is the maximum distance from its centroid to its examples.

    The first centroids are the pivots. A cell's margin for a pivot is the minimum, over its examples,
    of the squared distance to that pivot minus the squared distance to the cell's centroid.
    """

    centres: np.ndarray
    extents: np.ndarray
    margins: np.ndarray

    def bearings(
        self, points: np.ndarray, home_cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's reference centroid ids and its squared distances to those centroids, rounded up.

        The references are the home centroid and the nearest pivots. Both arrays have one column per point.
        """
        pivot_sq_dists = _squared_distances(
            points, self.centres[: len(self.margins) or 1]
        )[:, : len(self.margins)]
        ref_ids = np.vstack(
            [home_cells, pivot_sq_dists.argsort(axis=1)[:, :_PIVOTS_PER_QUERY].T]
        )
        sq_dists = ((points - self.centres[ref_ids]) ** 2).sum(axis=2)
        return ref_ids, (1 + 1e-9) * sq_dists + 1e-13 * (
            (points - self.centres[0]) ** 2
        ).sum(axis=1)

    def distances(
        self,
        points: np.ndarray,
        ref_ids: np.ndarray,
        ref_sq_dists: np.ndarray,
        cells: np.ndarray,
        power: int,
    ) -> np.ndarray:
        """Return a lower bound on the distance from each cell to each point, given the output of :meth:`bearings`.

        A cell lies beyond the hyperplane bisecting its centroid and the point's home centroid. The same holds
        for each of the point's nearest pivots, with the hyperplane shifted by the cell's margin. The shortest
        Manhattan path to such a hyperplane follows the feature in which the two centroids differ most, so it
        is longer than the Euclidean path.
        """
        pair_sq_dists = _squared_distances(self.centres, self.centres[cells])
        margins = self.margins[:, cells]
        tol = 1e-9 * pair_sq_dists.max(axis=1, keepdims=True)
        bounds = np.empty((len(cells), len(points)))
        shifts = [
            -tol,
            *[margins - 1e-9 * np.abs(margins) - tol[: len(margins)]]
            * _PIVOTS_PER_QUERY,
        ]
        sq_norms = (
            pair_sq_dists
            if power == 2
            else np.square(
                _chebyshev_distances(self.centres, self.centres[cells]), order="C"
            )
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            scales = 0.5 / np.sqrt(sq_norms + tol)
            for tile in _tile_slices(len(points), 4 * _TILE_ROWS):
                sq_dists = _squared_distances(points[tile], self.centres[cells])
                sq_dists -= 1e-9 * sq_dists.max(axis=1, keepdims=True)
                bound = np.fmax(np.sqrt(sq_dists) - self.extents[cells], 0)
                for ids, ref_sq_dist, shift in zip(
                    ref_ids[:, tile], ref_sq_dists[:, tile, None], shifts
                ):
                    np.fmax(
                        bound,
                        (sq_dists - ref_sq_dist + shift.take(ids, axis=0))
                        * scales.take(ids, axis=0),
                        out=bound,
                    )
                bounds[:, tile] = bound.T
        return bounds


def _compute_margins(
    assigned_df: DataFrame, centroids: np.ndarray, pivots: int
) -> np.ndarray:
    """Compute each cell's margin for each pivot, rounded down, as a matrix with one row per pivot."""
    centroids_bc = assigned_df.sparkSession.sparkContext.broadcast(centroids)

    def compute_partial_margins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[tile] for batch in batches for tile in _tile_slices(len(batch))
        ):
            sq_dists = _squared_distances(
                to_matrix(rows["features"]), centroids_bc.value[:pivots]
            )
            row_margins = (
                sq_dists
                - rows["offset"].to_numpy()[:, None] ** 2
                - 1e-9 * sq_dists.max(axis=1, keepdims=True)
            )
            cells, starts = np.unique(rows["cell"], return_index=True)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "margins": to_lists(np.minimum.reduceat(row_margins, starts)),
                }
            )

    margins = np.zeros((pivots, len(centroids)))
    if pivots:
        sorted_df = assigned_df.repartitionByRange(
            "cell", "row_id"
        ).sortWithinPartitions("cell")
        partial_df = sorted_df.select("cell", "offset", "features").mapInArrow(
            compute_partial_margins, "cell LONG, margins ARRAY<DOUBLE>"
        )
        minima = (
            partial_df.select("cell", F.posexplode("margins"))
            .groupBy("pos", "cell")
            .min("col")
            .toArrow()
        )
        margins[minima["pos"].to_numpy(), minima["cell"].to_numpy()] = minima[
            2
        ].to_numpy()
    return margins


class _QueryBatch:
    """Search state for a batch of queries that scans the regions in a single task."""

    def __init__(
        self,
        queries: pa.Table,
        cell_bounds: _CellBounds,
        search: SearchConfig,
        max_radius_ratio: float,
    ):
        self._ids = queries["row_id"]
        self._fences = cell_bounds
        self._rounding = search.rounding
        self._reach = max_radius_ratio
        self._best = TopKBuffer(queries, search)
        home_cells = queries["home"].to_numpy()
        self._first_radius = self._best.radius + search.rounding
        self._power = search.power
        refs = [
            cell_bounds.bearings(self._best.points[tile], home_cells[tile])
            for tile in _tile_slices(len(queries))
        ]
        self._bearings = list(map(np.hstack, zip(*refs)))

    def search(self, region: pa.Table) -> int:
        """Search the cells that cannot be pruned and return the number of pairs compared.

        ``region`` must be sorted by cell and row_id.
        """
        cells, starts, sizes = np.unique(
            region["cell"].to_numpy(), return_index=True, return_counts=True
        )
        pairs_compared = 0
        for tile in _tile_slices(len(cells), _TILE_CELLS):
            bounds = self._fences.distances(
                self._best.points, *self._bearings, cells[tile], self._power
            )
            for bound, start, size in zip(bounds, starts[tile], sizes[tile]):
                query_idx = np.flatnonzero(bound <= self._best.radius + self._rounding)
                with np.errstate(divide="ignore", invalid="ignore"):
                    radius_ratios = np.fmax(
                        bound[query_idx] / self._first_radius[query_idx], 0
                    )
                if (in_range := radius_ratios <= self._reach).any():
                    self._best.offer(
                        region.slice(start, size),
                        query_idx[in_range],
                        radius_ratios[in_range],
                    )
                    pairs_compared += int(in_range.sum() * size)
        return pairs_compared

    def found(self) -> pa.Table:
        """Return each query's ``row_id`` and its neighbours."""
        return pa.table({"row_id": self._ids, "found": self._best.lists()})


class CellIndex:
    """Index of examples clustered around ``num_cells`` k-means centroids. Oversized cells and their regions are sharded.

    The ``compared`` accumulator counts the query-example distances computed across all searches.
    """

    def __init__(
        self,
        examples: DataFrame,
        size: int,
        num_cells: int,
        pivots: int,
        region_rows: int,
        task_rows: int,
    ):
        self._spark = examples.sparkSession
        self._region_rows = region_rows
        self._task_rows = task_rows
        sc = self._spark.sparkContext
        centroids = _centres(examples, size, min(num_cells, MAX_CELLS))
        self._centres = sc.broadcast(centroids)
        self.compared = sc.accumulator(0)
        assigned_df = examples.withColumn(
            "place", self._closest(np.arange(len(centroids)))
        )
        assigned_df = materialize(assigned_df.select(*examples.columns, "place.*"))
        self._sizes, extents = np.zeros((2, len(centroids)))
        for cell, *stats in (
            assigned_df.groupBy("cell").agg(F.count("*"), F.max("offset")).collect()
        ):
            self._sizes[cell], extents[cell] = stats
        margins = _compute_margins(
            assigned_df,
            centroids,
            min(pivots, len(centroids), MAX_MARGINS // len(centroids)),
        )
        self._fences = sc.broadcast((centroids, extents, margins))
        self._examples = assigned_df.drop("offset")
        self._regions = self._stored_regions()

    def with_radius(self, queries: DataFrame, search: SearchConfig) -> DataFrame:
        """Add each query's ``home`` cell and a search ``radius`` guaranteed to contain its neighbours.

        The radius is the distance to the k-th nearest example in one shard of the home cell.
        """
        is_large_enough = self._sizes >= min(2 * search.k, self._sizes.max())
        assigned_df = materialize(
            queries.withColumn(
                "home", self._closest(np.flatnonzero(is_large_enough))["cell"]
            )
        )
        columns = assigned_df.columns
        pairs_compared = self.compared

        def compute_radius(query_batch: pa.Table, examples: pa.Table) -> pa.Table:
            query_idx, neighbours = find_nearest_rows(
                query_batch, examples.sort_by("row_id"), search
            )
            pairs_compared.add(len(query_batch) * len(examples))
            counts = np.bincount(query_idx, minlength=len(query_batch))
            has_k_neighbours = counts == search.k
            radius = np.full(len(query_batch), np.inf)
            radius[has_k_neighbours] = neighbours["distance"][
                counts.cumsum()[has_k_neighbours] - 1
            ]
            return query_batch.select(columns).append_column("radius", pa.array(radius))

        return self._at_home(
            assigned_df, compute_radius, schema(assigned_df.schema, radius=DOUBLE)
        )

    def nearest(
        self, queries: DataFrame, search: SearchConfig, max_radius_ratio: float
    ) -> DataFrame:
        """Return the k nearest examples for each ``row_id`` in column ``found``.

        A neighbour's ``remoteness`` is the lower bound on its cell's distance divided by the query's radius.
        Cells where this exceeds ``max_radius_ratio`` are skipped; a ratio of 1 gives an exact search.
        """
        bounds_bc = self._fences
        pairs_compared = self.compared

        def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if non_empty_batches := [batch for batch in batches if len(batch)]:
                yield pa.record_batch(
                    {"party": pack_block(pa.Table.from_batches(non_empty_batches))}
                )

        def search_regions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_batch = None
            for batch in batches:
                query_batch = query_batch or _QueryBatch(
                    unpack_block(batch["party"][0]),
                    _CellBounds(*bounds_bc.value),
                    search,
                    max_radius_ratio,
                )
                for region in batch["region"]:
                    pairs_compared.add(query_batch.search(unpack_block(region)))
            if query_batch:
                yield from query_batch.found().to_batches()

        parallelism = self._spark.sparkContext.defaultParallelism
        num_partitions = parallelism * max(
            ceil(queries.count() / self._task_rows / parallelism), 1
        )
        batches_df = queries.repartitionByRange(
            num_partitions, "home", "row_id"
        ).mapInArrow(pack_queries, "party BINARY")
        # The cross join runs one task per query batch. It buffers the right side and streams the materialized regions.
        joined_df = self._regions.coalesce(1).crossJoin(
            batches_df.hint("shuffle_replicate_nl")
        )
        return joined_df.mapInArrow(search_regions, _RESULT_SCHEMA)

    def _stored_regions(self) -> DataFrame:
        """Materialize one row per shard of each ``region`` (a range of cells), packed in cell and row_id order."""
        region_ids = (self._sizes.cumsum() - self._sizes).astype(
            int
        ) // self._region_rows
        shard_counts = np.maximum(
            np.rint(np.bincount(region_ids, self._sizes) / self._region_rows), 1
        ).astype(int)
        cell = F.col("cell").cast("int")
        columns = self._examples.columns
        shard = F.pmod(F.hash("row_id"), F.get(F.lit(shard_counts[region_ids]), cell))

        def pack_region(examples: pa.Table) -> pa.Table:
            sorted_examples = examples.select(columns).sort_by(
                [("cell", "ascending"), ("row_id", "ascending")]
            )
            return pa.table({"region": pack_block(sorted_examples)})

        # A scan decodes all rows of a small file at once, so write only a few rows per file.
        sharded_df = self._examples.withColumns(
            {"run": F.get(F.lit(region_ids), cell), "shard": shard}
        )
        groups = sharded_df.repartition(
            int(shard_counts.sum()), "run", "shard"
        ).groupBy("run", "shard")
        return materialize(groups.applyInArrow(pack_region, "region BINARY"))

    def _closest(self, cells: np.ndarray) -> Column:
        """Assign each row to the nearest centroid among ``cells``, as a struct of ``cell`` and distance (``offset``)."""
        centroids_bc = self._centres

        @F.arrow_udf(schema(cell=BIGINT, offset=DOUBLE))
        def find_nearest_cell(features: pa.Array) -> pa.Array:
            points = to_matrix(features)
            centroids = centroids_bc.value[cells]
            nearest_idx = np.hstack(
                [
                    _squared_distances(points[tile], centroids).argmin(axis=1)
                    for tile in _tile_slices(len(points))
                ]
            )
            distances = np.linalg.norm(points - centroids[nearest_idx], axis=1)
            return pa.StructArray.from_arrays(
                [cells[nearest_idx], distances], ["cell", "offset"]
            )

        return find_nearest_cell("features")

    def _at_home(
        self,
        queries: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        output_schema: StructType,
    ) -> DataFrame:
        """Cogroup size-limited query batches with one shard of their ``home`` cell and apply ``compare``."""
        query_counts = dict(queries.groupBy("home").count().collect())
        parallelism = self._spark.sparkContext.defaultParallelism
        # Larger batches replicate the examples less, but there must be enough batches to keep all cores busy.
        batch_size = min(
            self._task_rows, ceil(sum(query_counts.values()) / parallelism)
        )
        shard_counts = {
            cell: max(round(self._sizes[cell] / self._region_rows), 1)
            for cell in query_counts
        }
        splits = [
            (cell, num_shards, ceil(query_counts[cell] / num_shards / batch_size))
            for cell, num_shards in shard_counts.items()
        ]
        splits_df = F.broadcast(
            create_small_dataframe(
                self._spark, splits, schema(home=BIGINT, shards=INT, parties=INT)
            )
        )
        salted_queries = (
            queries.join(splits_df, "home")
            .withColumn("shard", F.pmod(F.hash("row_id", "home"), F.col("shards")))
            .withColumn("party", F.pmod(F.hash("row_id"), F.col("parties")))
        )
        replicated_examples = (
            self._examples.withColumnRenamed("cell", "home")
            .join(splits_df, "home")
            .withColumn("shard", F.pmod(F.hash("row_id"), F.col("shards")))
            .withColumn("party", F.explode(F.sequence(F.lit(0), F.col("parties") - 1)))
        )
        num_partitions = max(
            parallelism,
            ceil((sum(query_counts.values()) + self._sizes.sum()) / self._task_rows),
        )

        def group_by_key(df: DataFrame) -> GroupedData:
            return (
                df.drop("shards", "parties")
                .repartition(num_partitions, *_PARTITION_KEY)
                .groupBy(*_PARTITION_KEY)
            )

        def compare_if_non_empty(
            query_batch: pa.Table, shard_examples: pa.Table
        ) -> pa.Table:
            return (
                compare(query_batch, shard_examples)
                if len(query_batch)
                else pa.table({})
            )

        return (
            group_by_key(salted_queries)
            .cogroup(group_by_key(replicated_examples))
            .applyInArrow(compare_if_non_empty, output_schema)
        )


register_pickle_by_value(__name__)
