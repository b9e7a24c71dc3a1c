"""A k-nearest-neighbour join, which Spark does not provide. No step materializes all pairs of rows.

Queries have a unique ``row_id`` and an array of ``features``; examples also have a ``label``.
Small example sets are broadcast. Larger ones are partitioned into Voronoi cells, and each
query searches only the cells that could contain one of its neighbours (Lu, Shen, Chen and Ooi,
"Efficient processing of k nearest neighbor joins using MapReduce", VLDB 2012).
"""

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formguide.operators.blocks import group_into_lists
from formguide.operators.cells import CellIndex
from formguide.operators.distances import SearchConfig, find_nearest_rows
from formguide.operators.ordering import top_n_per_group
from formguide.schemas import BIGINT, DOUBLE, schema
from formguide.sources.scratch import materialize

NEIGHBOURS_TYPE = ArrayType(schema(distance=DOUBLE, neighbour_id=BIGINT, label=DOUBLE))

_CALIBRATION_QUERIES = 1000
_MIN_CELLS = 16


@dataclass(frozen=True)
class TaskLimits:
    """Limits on the work per task. They affect the execution plan but never the result of an exact search."""

    broadcast_rows: int = 200_000
    cell_rows: int = 1_000
    task_rows: int = 25_000
    region_rows: int = 25_000
    pivots: int = 1_024


class NeighbourIndex:
    """Nearest-neighbour index over a set of examples, built once and reused across searches."""

    def __init__(
        self,
        examples: DataFrame,
        search: SearchConfig,
        sizes: TaskLimits = TaskLimits(),
    ):
        self.search, self.sizes = search, sizes
        self._identity = ["features", "fold"] if search.other_folds else ["features"]
        # Ties are broken by lowest row_id, so only the first k of a set of duplicates can ever be returned.
        # Sorting by the hash first avoids comparing whole arrays.
        hashed_df = examples.select(
            "row_id",
            "label",
            *self._identity,
            F.xxhash64(*self._identity).alias("hash"),
        )
        candidates_df = top_n_per_group(
            hashed_df, ["hash", *self._identity], ["row_id"], search.k, "copy"
        )
        self._examples = materialize(candidates_df.drop("hash", "copy"))
        self._size = self._examples.count()
        self._broadcast = self._cells = None
        if self._size > sizes.broadcast_rows:
            self._cells = self._split_into_cells()
        elif self._size:
            self._broadcast = examples.sparkSession.sparkContext.broadcast(
                self._examples.toArrow().sort_by("row_id")
            )

    def nearest(
        self, queries: DataFrame, recall: float = 1.0, power: int | None = None
    ) -> DataFrame:
        """Add a ``neighbours`` column with each query's k nearest examples, ordered by distance and then row_id.

        A ``recall`` below 1 runs an approximate search that finds about that fraction of the true neighbours
        and fills each list with slightly farther examples. It uses the cell index regardless of data size.
        ``power`` overrides the distance metric that the index was configured with.
        """
        if self._size == 0:
            return queries.withColumn("neighbours", F.array().cast(NEIGHBOURS_TYPE))
        queries = materialize(queries)
        search = replace(self.search, power=power or self.search.power)
        if self._broadcast and recall >= 1:
            return self._by_broadcast(queries, search)
        self._cells = self._cells or self._split_into_cells()
        neighbours = F.transform(
            "found", lambda neighbour: neighbour.dropFields("remoteness")
        )
        return _attach_results(
            queries,
            self._by_cells(self._cells, queries, search, recall),
            neighbours,
            "neighbours",
        )

    def nearest_labels(self, queries: DataFrame, power: int | None = None) -> DataFrame:
        """Add ``neighbour_labels`` from an exact :meth:`nearest` search, without shuffling distances or ids."""
        if self._size <= self.sizes.broadcast_rows:
            results_df = self.nearest(queries, power=power)
            return results_df.withColumn(
                "neighbour_labels", F.col("neighbours.label")
            ).drop("neighbours")
        queries = materialize(queries)
        search = replace(self.search, power=power or self.search.power)
        results_df = self._by_cells(self._cells, queries, search, 1.0)
        return _attach_results(
            queries, results_df, F.col("found.label"), "neighbour_labels"
        )

    @property
    def pairs_compared(self) -> int:
        """The number of distances computed by cell index searches so far, a measure of pruning effectiveness."""
        return self._cells.compared.value if self._cells else 0

    def _split_into_cells(self) -> CellIndex:
        num_cells = max(
            ceil(self._size / self.sizes.cell_rows),
            min(self._size // (4 * self.search.k), _MIN_CELLS),
            2,
        )
        return CellIndex(
            self._examples,
            self._size,
            num_cells,
            self.sizes.pivots,
            self.sizes.region_rows,
            self.sizes.task_rows,
        )

    def _by_broadcast(self, queries: DataFrame, search: SearchConfig) -> DataFrame:
        examples_bc = self._broadcast

        def add_neighbours(batches):
            for batch in batches:
                query_idx, fields = find_nearest_rows(batch, examples_bc.value, search)
                neighbours = pa.StructArray.from_arrays(
                    list(fields.values()), list(fields)
                )
                counts = np.bincount(query_idx, minlength=len(batch))
                yield batch.append_column(
                    "neighbours", group_into_lists(neighbours, counts)
                )

        # A search costs far more per row than a scan does, so the scan's partitions are too coarse.
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, ceil(queries.count() / self.sizes.task_rows))
        output_schema = schema(queries.schema, neighbours=NEIGHBOURS_TYPE)
        return queries.repartition(num_partitions, "row_id").mapInArrow(
            add_neighbours, output_schema
        )

    def _by_cells(
        self,
        cell_index: CellIndex,
        queries: DataFrame,
        search: SearchConfig,
        recall: float,
    ) -> DataFrame:
        radius_df = materialize(
            cell_index.with_radius(queries.select("row_id", *self._identity), search)
        )
        max_radius_ratio = 1.0
        if recall < 1:
            # Run an exact search on a sample to calibrate the pruning threshold for the target recall.
            sample = radius_df.sample(
                min(_CALIBRATION_QUERIES / max(radius_df.count(), 1), 1.0), seed=0
            )
            true_neighbours = cell_index.nearest(
                sample, search, max_radius_ratio
            ).select(F.inline("found"))
            max_radius_ratio = (
                true_neighbours.agg(F.percentile("remoteness", recall)).first()[0]
                or 0.0
            )
        return cell_index.nearest(radius_df, search, max_radius_ratio)


def _attach_results(
    queries: DataFrame, results_df: DataFrame, result_expr: Column, output_col: str
) -> DataFrame:
    """Select ``result_expr`` from ``results_df`` and left join it to the queries as ``output_col``."""
    selected_df = results_df.select("row_id", result_expr.alias("found")).hint("merge")
    return (
        queries.join(selected_df, "row_id", "left")
        .withColumn(output_col, F.coalesce("found", F.array()))
        .drop("found")
    )
