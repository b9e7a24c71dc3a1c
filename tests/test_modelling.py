"""Tests for the modelling jobs on held-out data. Forests are kept small because size does not affect code paths."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from formguide.jobs import modelling
from formguide.jobs.modelling import Experiment
from formguide.models import rows
from formguide.models.knn import KnnClassifier
from formguide.models.scaling import PopulationScaler
from formguide.models.splits import with_split
from formguide.plans import profiles
from formguide.schemas import FEATURES, HISTORY_TABLES
from formguide.sources.inputs import read_table
from tests.compare import stored, collect_tuples
from tests.samples import make_model_dataframe


@pytest.fixture(scope="module")
def training_rows(spark, medium_tables):
    return read_table(spark, medium_tables, "training_rows")


@pytest.fixture(scope="module")
def experiment(training_rows):
    return Experiment.on(rows.model_rows(training_rows))


@pytest.mark.parametrize(("size", "sort_rows"), [(10, 100), (3000, 20), (3000, 1)])
def test_split_assigns_smallest_hashes_to_test_set(spark, size, sort_rows):
    split_df = with_split(
        spark.range(0, size, 1, 3).toDF("row_id"), sort_rows=sort_rows
    )
    sorted_ids = sorted(
        range(size), key=lambda row_id: hashlib.md5(f"42:{row_id}".encode()).hexdigest()
    )
    assert {row.row_id for row in split_df.filter("split = 'test'").collect()} == set(
        sorted_ids[: -(-33 * size // 100)]
    )


def test_detects_constant_columns_despite_rounding_across_partitions(spark):
    # Merging the means of partitions with 11 values of 0.2 does not give exactly 0.2 in floating point.
    constant_df = spark.range(0, 33, 1, 3).select(
        "id", *(F.lit(0.2).alias(name) for name in FEATURES)
    )
    assert constant_df.select(F.stddev_pop("h_a")).first()[0] > 0
    assert set(
        PopulationScaler().fit(constant_df).transform(constant_df).drop("id").first()
    ) == {0.0}
    assert set(
        collect_tuples(profiles.compute_densities(constant_df), "column_name")
    ) == {("id",)}
    assert profiles.compute_drift(constant_df, "id").isEmpty()
    assert set(
        collect_tuples(profiles.compute_moments(constant_df, "h_a"), "h_a_correlation")
    ) == {(None,)}


def test_knn_breaks_vote_ties_by_smallest_label(spark):
    examples_df = make_model_dataframe(spark, np.eye(5, len(FEATURES)), [3, 3, 1, 1, 2])
    assert (
        collect_tuples(
            KnnClassifier(examples_df).predict(examples_df), "knn_goal_pred", "votes"
        )
        == [(1.0, 2)] * 5
    )


def test_prepare_row_counts_reconcile(spark, store, odd_tables):
    valid_count = modelling.prepare(
        read_table(spark, odd_tables, "training_rows"), store
    ).count()
    report = stored(store, "reports/dropped_rows").first()
    quarantine_df = stored(store, "quarantine/training_rows")
    assert (
        report.total_rows == valid_count + report.incomplete_rows + report.bad_side_rows
    )
    assert (
        report.bad_side_rows
        == quarantine_df.filter("h_a IN ('n', 'H')").count()
        == quarantine_df.count()
        > 0
    )


def test_regression_mse_is_no_worse_than_least_squares(experiment, store):
    def to_matrix(df):
        return np.array(df.select("goals", F.lit(1.0), *FEATURES).collect())

    train = to_matrix(experiment.training)
    test = to_matrix(experiment.held_out)
    weights = np.linalg.lstsq(train[:, 1:], train[:, 0], rcond=None)[0]
    assert (
        modelling.evaluate_regression(experiment, store)
        .agg(F.min("goals_estimate"))
        .first()[0]
        >= 0
    )
    mse = (
        stored(store, "reports/regression_errors").filter("split = 'test'").first().mse
    )
    assert mse <= 1.001 * np.mean((test[:, 1:] @ weights - test[:, 0]) ** 2)
