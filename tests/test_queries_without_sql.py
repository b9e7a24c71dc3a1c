"""Tests for queries with no full SQL equivalent, using production settings on edge-case and empty tables."""

import pytest
from pyspark.sql import functions as F
from formguide.queries import history, models, models_sql, preparation, preparation_sql
from formguide.queries.catalog import QUERIES
from formguide.schemas import FEATURES
from tests.compare import (
    assert_matches_sql,
    connect_duckdb,
    get_queries_with_sql,
    collect_tuples,
)

HELD_OUT_SQL = f"FROM ({models_sql.KNN_GOAL_PREDICTIONS}) WHERE split = 'test'"
LABELS = {0.0, 1.0, 2.0, 7.0}
ACCURACY_COLUMNS = ["accuracy_0", "accuracy_1", "accuracy_2"]


def values(df, column):
    return {value for (value,) in collect_tuples(df, column)}


@pytest.mark.slow
def test_forest_has_high_train_and_low_test_accuracy_on_random_labels(
    spark, odd_tables
):
    predictions_df = models.forest_goal_predictions(spark, odd_tables)
    expected_sql = (
        f"SELECT row_id, split, goals FROM ({preparation_sql.TRAIN_TEST_SPLIT})"
    )
    assert_matches_sql(predictions_df.drop("goal_pred"), expected_sql, odd_tables)
    accuracy = dict(
        collect_tuples(
            predictions_df.groupBy("split").agg(F.expr("avg(int(goals = goal_pred))"))
        )
    )
    assert accuracy["train"] > 0.95 and accuracy["test"] < 0.75


@pytest.mark.slow
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            models.train_and_evaluate_models,
            models_sql.KNN_TEST_RESULTS,
            id="evaluation",
        ),
        pytest.param(
            models.ensemble_goal_predictions,
            f"SELECT row_id, goals, knn_goal_pred {HELD_OUT_SQL}",
            id="mix",
        ),
    ],
)
def test_models_predict_known_labels_for_held_out_rows(spark, odd_tables, query, sql):
    predictions_df = query(spark, odd_tables)
    assert_matches_sql(
        predictions_df.drop("goal_pred", "ensemble_pred"), sql, odd_tables
    )
    assert values(predictions_df, "goal_pred") <= LABELS


@pytest.mark.slow
def test_model_errors(spark, odd_tables):
    errors_df = models.model_errors(spark, odd_tables)
    assert_matches_sql(
        errors_df.drop("forest_mse", "forest_accuracy"),
        models_sql.BASELINE_AND_KNN_ERRORS,
        odd_tables,
    )


@pytest.mark.slow
def test_constant_feature_has_lowest_importance(spark, odd_tables):
    ranking = collect_tuples(
        models.forest_feature_importance(spark, odd_tables),
        "importance_rank",
        "feature",
        "importance",
    )
    assert ranking[-1] == (len(FEATURES), "draw_rate", 0.0)


def test_regression_handles_constant_feature(spark, odd_tables):
    estimates_df = models.goal_regression(spark, odd_tables).where(
        "goals_estimate BETWEEN 0 AND 7"
    )
    assert_matches_sql(
        estimates_df.drop("goals_estimate"),
        f"SELECT row_id, goals {HELD_OUT_SQL}",
        odd_tables,
    )


@pytest.mark.slow
def test_full_forest_outperforms_majority_class_baseline(spark, medium_tables):
    predictions_pdf = models.forest_goal_predictions(spark, medium_tables).toPandas()
    train_pdf, test_pdf = (
        predictions_pdf[predictions_pdf.split == split] for split in ("train", "test")
    )
    assert ((test_pdf.goals - test_pdf.goal_pred) ** 2).mean() < (
        (test_pdf.goals - train_pdf.goals.mode()[0]) ** 2
    ).mean()


@pytest.mark.slow
def test_goal_count_probabilities_outperform_class_prior_baseline(spark, medium_tables):
    result_df = models.goal_count_chances(spark, medium_tables)
    assert_matches_sql(
        result_df.drop("chance"), models_sql.SCORED_GOAL_COUNTS, medium_tables
    )
    probs_pdf = result_df.toPandas().pivot(
        index="row_id", columns="goal_count", values="chance"
    )
    assert (
        probs_pdf.sum(axis=1).to_numpy() == pytest.approx(1, abs=1e-6)
        and probs_pdf.min(axis=None) >= 0
    )
    with connect_duckdb(medium_tables) as connection:
        split_pdf = connection.sql(preparation_sql.TRAIN_TEST_SPLIT).df()
    one_hot_labels = split_pdf.goals.to_numpy()[:, None] == probs_pdf.columns.to_numpy()
    is_test = split_pdf.split == "test"
    squared_errors = (
        probs_pdf.loc[split_pdf.row_id[is_test]].to_numpy() - one_hot_labels[is_test]
    ) ** 2
    assert (
        squared_errors.mean()
        < (
            (one_hot_labels[~is_test].mean(axis=0) - one_hot_labels[is_test]) ** 2
        ).mean()
    )


def test_approximate_knn_has_high_but_imperfect_recall(spark, medium_tables):
    approx_pdf = models.approx_knn_neighbours(spark, medium_tables).toPandas()
    with connect_duckdb(medium_tables) as connection:
        kth_distances = (
            connection.sql(models_sql.KNN_NEIGHBOURS)
            .df()
            .groupby("row_id")
            .distance.max()
        )
    assert approx_pdf.groupby(
        "row_id"
    ).neighbour_row_id.nunique().to_dict() == dict.fromkeys(kth_distances.index, 26)
    assert (
        0.9
        <= (approx_pdf.distance <= approx_pdf.row_id.map(kth_distances) + 1e-9).mean()
        < 1
    )


def test_approximate_densities_match_exact_within_tolerance(spark, odd_tables):
    approx_densities = preparation.approx_feature_densities(
        spark, odd_tables
    ).toPandas()
    with connect_duckdb(odd_tables) as connection:
        exact_densities = connection.sql(preparation_sql.FEATURE_DENSITIES).df()
    for _, curve in exact_densities.merge(
        approx_densities, "outer", ["column_name", "point"], suffixes=("", "_")
    ).groupby("column_name"):
        assert list(curve.x_) == pytest.approx(list(curve.x))
        assert list(curve.density_) == pytest.approx(
            list(curve.density), abs=0.01 * curve.density.max()
        )


# Expected row counts for queries that return rows even when their input tables are empty.
FIXED_ROW_COUNTS = {
    history.approx_history_counts: 1,
    models.forest_feature_importance: len(FEATURES),
    models.forest_grid_search: 168,
    models.forest_random_search: 100,
    models.pages_to_predictions: 1,
}


@pytest.mark.parametrize(
    "name",
    sorted(QUERIES.keys() - {query.__name__ for query in get_queries_with_sql()}),
)
def test_empty_tables(spark, empty_tables, name):
    assert len(QUERIES[name](spark, empty_tables).collect()) == FIXED_ROW_COUNTS.get(
        QUERIES[name], 0
    )
