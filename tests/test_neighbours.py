"""Tests comparing the k-NN join with brute-force search, for both broadcast and partitioned examples."""

import numpy as np
import pyarrow as pa
import pytest

from formguide.operators.blocks import to_lists
from formguide.operators.distances import TopKBuffer, SearchConfig, find_nearest_rows
from formguide.operators.neighbours import NeighbourIndex, TaskLimits
from tests.traffic import traffic

PARTITIONED = TaskLimits(broadcast_rows=0, cell_rows=60, task_rows=80, region_rows=70)
SHARDED = TaskLimits(broadcast_rows=0, cell_rows=60, task_rows=200, region_rows=12)


def points(features, first_id=0):
    ids = first_id + np.arange(len(features))
    return pa.table(
        {
            "row_id": ids,
            "features": to_lists(features),
            "label": ids % 4 / 1,
            "fold": ids % 3,
        }
    )


def make_edge_case_features(num_rows, seed):
    """Generate grid points with many distance ties, where a third are identical and one is an extreme outlier."""
    features = np.random.default_rng(seed).integers(0, 5, (num_rows, 4)) * 0.5
    features[::3] = 1.0
    features[1] = 1e7
    return features


def brute_force_neighbours(queries, examples, search):
    """Return each query's neighbours as (distance, row_id) by computing all pairwise distances."""
    ids = examples["row_id"].to_numpy()
    candidates = np.array(examples["features"].to_pylist())
    neighbours = {}
    for query in queries.to_pylist():
        distances = np.linalg.norm(candidates - query["features"], search.power, axis=1)
        fold_mask = (examples["fold"].to_numpy() != query["fold"]) | (
            not search.other_folds
        )
        distances = (
            distances if search.decimals is None else distances.round(search.decimals)
        )
        neighbours[query["row_id"]] = sorted(zip(distances[fold_mask], ids[fold_mask]))[
            : search.k
        ]
    return neighbours


def run_knn_join(spark, queries, examples, search, limits, recall=1.0):
    return query_index(
        NeighbourIndex(spark.createDataFrame(examples), search, limits),
        spark,
        queries,
        recall,
    )


def query_index(index, spark, queries, recall=1.0):
    rows = (
        index.nearest(spark.createDataFrame(queries), recall)
        .select("row_id", "neighbours")
        .collect()
    )
    assert all(
        n.label == n.neighbour_id % 4 for _, neighbours in rows for n in neighbours
    )
    return {
        row_id: [(n.distance, n.neighbour_id) for n in neighbours]
        for row_id, neighbours in rows
    }


@pytest.mark.parametrize(
    "sizes",
    [TaskLimits(), PARTITIONED, SHARDED],
    ids=["broadcast", "partitioned", "sharded"],
)
@pytest.mark.parametrize(
    "search",
    [SearchConfig(7), SearchConfig(5, power=1, decimals=9, other_folds=True)],
    ids=["l2", "l1"],
)
def test_knn_join_matches_brute_force(spark, search, sizes):
    queries = points(make_edge_case_features(300, 1), first_id=200)
    examples = points(make_edge_case_features(500, 2))
    assert run_knn_join(
        spark, queries, examples, search, sizes
    ) == brute_force_neighbours(queries, examples, search)


@pytest.mark.parametrize(("examples", "sizes"), [(1, TaskLimits()), (3, PARTITIONED)])
def test_returns_all_examples_when_fewer_than_k(spark, examples, sizes):
    queries = points(make_edge_case_features(9, 1))
    examples = points(make_edge_case_features(9, 2)[:examples])
    assert run_knn_join(
        spark, queries, examples, SearchConfig(7), sizes
    ) == brute_force_neighbours(queries, examples, SearchConfig(7))


@pytest.mark.parametrize(("distinct", "partitions"), [(70, 1), (70, 7), (1, 3)])
def test_exact_and_approximate_search_handle_many_duplicates(
    spark, distinct, partitions
):
    rng = np.random.default_rng(partitions)
    search = SearchConfig(26, decimals=9)
    examples = points(np.tile(rng.normal(size=(distinct, 18)), (40, 1)))
    queries = points(rng.normal(size=(60, 18)))
    index = NeighbourIndex(
        spark.createDataFrame(examples).repartition(partitions),
        search,
        TaskLimits(broadcast_rows=0),
    )
    exact = brute_force_neighbours(queries, examples, search)
    assert query_index(index, spark, queries) == exact
    approx = query_index(index, spark, queries, recall=0.95)
    assert (
        np.mean([len(set(approx[row_id]) & set(exact[row_id])) for row_id in exact])
        >= 0.9 * search.k
    )


def test_pivot_pruning_reduces_comparisons_and_stays_exact(spark):
    rng = np.random.default_rng(0)
    search = SearchConfig(5, decimals=9)
    queries = points(rng.normal(size=(200, 8)))
    examples = points(rng.normal(size=(6000, 8)))
    exact = brute_force_neighbours(queries, examples, search)
    compared_fractions = []
    for pivots in (0, 1024):
        index = NeighbourIndex(
            spark.createDataFrame(examples),
            search,
            TaskLimits(0, cell_rows=100, pivots=pivots),
        )
        assert query_index(index, spark, queries) == exact
        compared_fractions.append(index.pairs_compared / len(queries) / len(examples))
    assert 0 < compared_fractions[1] < min(0.8 * compared_fractions[0], 0.5)


def test_approximate_join_returns_k_neighbours_with_high_recall(spark):
    rng = np.random.default_rng(0)
    queries = points(rng.normal(size=(1500, 18)))
    examples = points(rng.normal(size=(4000, 18)))
    approx = run_knn_join(
        spark,
        queries,
        examples,
        SearchConfig(26),
        TaskLimits(cell_rows=200),
        recall=0.95,
    )
    exact = brute_force_neighbours(queries, examples, SearchConfig(26))
    assert all(
        len(set(approx[row_id])) == 26 and approx[row_id] == sorted(approx[row_id])
        for row_id in exact
    )
    recall = np.mean(
        [
            distance <= exact[row_id][-1][0] + 1e-9
            for row_id in exact
            for distance, _ in approx[row_id]
        ]
    )
    assert 0.9 <= recall < 1


@pytest.mark.parametrize("power", [1, 2])
@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-9, 1), (1e-30, 0), (1, 1e9), (1e30, 0)]
)
def test_single_precision_prefilter_keeps_all_true_neighbours(power, scale, offset):
    features = np.random.default_rng(0).normal(size=(700, 6)) * scale
    features[::2] += offset
    queries = points(features[:100])
    examples = points(features)
    search = SearchConfig(9, power)
    expected = [
        row_id
        for neighbours in brute_force_neighbours(queries, examples, search).values()
        for _, row_id in neighbours
    ]
    assert (
        find_nearest_rows(queries, examples, search)[1]["neighbour_id"].tolist()
        == expected
    )


@pytest.mark.parametrize("power", [1, 2])
@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-9, 1), (1e-30, 0), (1, 1e9), (1e30, 0)]
)
def test_top_k_buffer_shrinks_radius_and_stays_exact_across_blocks(
    power, scale, offset
):
    features = np.random.default_rng(0).normal(size=(700, 6)) * scale
    features[::2] += offset
    queries = points(features[:100])
    examples = points(np.tile(features, (2, 1)))
    search = SearchConfig(9, power)
    top_k = TopKBuffer(
        queries.append_column("radius", pa.array([np.inf] * 100)), search
    )
    for start in reversed(range(0, len(examples), 100)):
        top_k.offer(examples.slice(start, 100), np.arange(100), np.zeros(100))
    expected = [
        [row_id for _, row_id in neighbours]
        for neighbours in brute_force_neighbours(queries, examples, search).values()
    ]
    assert [
        [n["neighbour_id"] for n in neighbours]
        for neighbours in top_k.lists().to_pylist()
    ] == expected
    assert np.isfinite(top_k.radius).all()


def test_shuffles_per_query_are_bounded_regardless_of_regions_searched(spark):
    rng = np.random.default_rng(0)
    search = SearchConfig(5, decimals=9)
    queries = points(rng.normal(size=(1000, 18)))
    examples = points(rng.normal(size=(1000, 18)))
    index = NeighbourIndex(
        spark.createDataFrame(examples),
        search,
        TaskLimits(0, cell_rows=50, region_rows=50),
    )
    with traffic(spark) as metrics:
        assert query_index(index, spark, queries) == brute_force_neighbours(
            queries, examples, search
        )
    assert 0 < metrics.shuffled_rows < 5 * len(queries) + 2 * len(examples)


def test_manhattan_search_prunes_cells_by_manhattan_distance(spark):
    rng = np.random.default_rng(0)
    search = SearchConfig(5, power=1, decimals=9)
    queries = points(rng.normal(size=(200, 8)))
    examples = points(rng.normal(size=(6000, 8)))
    index = NeighbourIndex(
        spark.createDataFrame(examples), search, TaskLimits(0, cell_rows=100)
    )
    assert query_index(index, spark, queries) == brute_force_neighbours(
        queries, examples, search
    )
    assert index.pairs_compared / len(queries) / len(examples) < 0.75


def test_nearest_labels_is_exact_without_shuffling_distances_and_ids(spark):
    rng = np.random.default_rng(0)
    search = SearchConfig(26, decimals=9)
    queries = points(rng.normal(size=(1000, 2)))
    examples = points(rng.normal(size=(500, 2)))
    index = NeighbourIndex(
        spark.createDataFrame(examples), search, TaskLimits(broadcast_rows=0)
    )
    with traffic(spark) as full_metrics:
        exact = query_index(index, spark, queries)
    with traffic(spark) as labels_only_metrics:
        labels = (
            index.nearest_labels(spark.createDataFrame(queries))
            .select("row_id", "neighbour_labels")
            .collect()
        )
    assert exact == brute_force_neighbours(queries, examples, search)
    assert dict(labels) == {
        row_id: [neighbour_id % 4 for _, neighbour_id in neighbours]
        for row_id, neighbours in exact.items()
    }
    assert labels_only_metrics.shuffled_bytes < 0.6 * full_metrics.shuffled_bytes


def test_cell_partitioning_does_not_collect_pairwise_centroid_data(spark):
    examples_df = spark.createDataFrame(
        points(np.random.default_rng(0).normal(size=(4000, 18)))
    )
    with traffic(spark) as metrics:
        NeighbourIndex(
            examples_df, SearchConfig(1), TaskLimits(0, cell_rows=10, pivots=0)
        )
    assert 0 < metrics.collected_bytes < 5_000_000
