"""Queries that train, tune and test the goal models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.jobs import forecast, modelling, weekly
from formguide.jobs.modelling import Experiment
from formguide.models import backtests, forest_search, knn, metrics, pipelines, rows
from formguide.models.forest import Forest, ForestSettings
from formguide.models.knn import KnnClassifier
from formguide.models.ledger import SETTINGS
from formguide.models.splits import get_test_split
from formguide.operators.neighbours import TaskLimits
from formguide.schemas import FEATURES, HISTORY_TABLES, LABEL
from formguide.sources.inputs import read_table, read_tables
from formguide.sources.store import Store

# Target fraction of the true nearest neighbours returned by the approximate search.
_TARGET_RECALL = 0.95


def _read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.model_rows(read_table(spark, data_dir, "training_rows"))


def _create_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment.on(_read_model_rows(spark, data_dir))


def train_and_evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models and return the test rows with scaled features, labels and predictions."""
    return modelling.train_and_evaluate(
        read_table(spark, data_dir, "training_rows"), Store.scratch(spark)
    ).test_results


def pages_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly pipeline from raw pages to model evaluation and return row counts and test metrics."""
    store = Store.scratch(spark).start_from(data_dir, *HISTORY_TABLES)
    return weekly.weekly_run(read_table(spark, data_dir, "raw_pages"), store)


def predict_upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return both models' goal predictions for each team in every upcoming fixture."""
    store = Store.scratch(spark).start_from(data_dir, "match_history", "table_history")
    return forecast.predict_fixtures(
        *read_tables(spark, data_dir, "upcoming_fixtures", "training_rows"), store
    )


def model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and test error and accuracy for both models and a constant baseline."""
    return modelling.compare_models(_create_experiment(spark, data_dir))


def ensemble_goal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from each model and from an ensemble that averages their class scores."""
    predictions = modelling.evaluate_ensemble(
        _create_experiment(spark, data_dir), Store.scratch(spark)
    )
    return predictions.select(
        "row_id", LABEL, "goal_pred", "knn_goal_pred", "ensemble_pred"
    )


def goal_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression model's continuous goal estimates for the test rows."""
    predictions = modelling.evaluate_regression(
        _create_experiment(spark, data_dir), Store.scratch(spark)
    )
    return get_test_split(predictions).select("row_id", LABEL, "goals_estimate")


def forest_goal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a random forest, then return its predictions for all model rows."""
    experiment = _create_experiment(spark, data_dir)
    _, path = modelling.train_forest(experiment, Store.scratch(spark))
    predictions = pipelines.load_model(spark, path).transform(experiment.unscaled)
    return predictions.select("row_id", "split", LABEL, "goal_pred")


def goal_count_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a saved forest's goal count probabilities for every row with valid features, labelled or not."""
    _, path = modelling.train_forest(
        _create_experiment(spark, data_dir), Store.scratch(spark)
    )
    return pipelines.goal_chances(
        path, read_table(spark, data_dir, "training_rows").select("row_id", *FEATURES)
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and rank its features by importance."""
    return Forest.fit(_create_experiment(spark, data_dir).training).importances(spark)


def _search_and_refit(
    spark: SparkSession, data_dir: str, candidates: Sequence[ForestSettings]
) -> DataFrame:
    experiment = _create_experiment(spark, data_dir)
    store = Store.scratch(spark)
    search_result = modelling.search_forest(
        experiment, store, "forest_search", candidates
    )
    modelling.train_forest(experiment, store, search_result.best)
    return search_result.scores


def forest_random_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation scores for 100 random hyperparameter sets; refit and save the best forest."""
    return _search_and_refit(spark, data_dir, forest_search.random_candidates())


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation scores for 168 hyperparameter sets around the defaults; refit and save the best forest."""
    return _search_and_refit(spark, data_dir, forest_search.narrow_grid()).drop(
        "candidate", "bootstrap"
    )


def forest_tuned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a forest tuned by random search, then grid search around the best candidate."""
    experiment = _create_experiment(spark, data_dir)
    store = Store.scratch(spark)
    best = modelling.tune_forest(experiment, store)
    model, _ = modelling.train_forest(experiment, store, best)
    param_columns = (
        F.lit(getattr(best.effective(), name)).alias(name) for name in SETTINGS.names
    )
    return model.transform(get_test_split(experiment.unscaled)).select(
        "row_id", *param_columns, LABEL, "goal_pred"
    )


def knn_goal_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict goals for all model rows by majority vote of their nearest training neighbours."""
    experiment = _create_experiment(spark, data_dir)
    predictions = KnnClassifier(experiment.training).predict(experiment.rows)
    return predictions.select("row_id", "split", LABEL, "knn_goal_pred", "votes")


def knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest training neighbours of each test row."""
    experiment = _create_experiment(spark, data_dir)
    return KnnClassifier(experiment.training).neighbours(experiment.held_out)


def partitioned_knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact neighbours with a cell-partitioned join, for executors with too little memory for a broadcast."""
    experiment = _create_experiment(spark, data_dir)
    return KnnClassifier(
        experiment.training, sizes=TaskLimits(broadcast_rows=0)
    ).neighbours(experiment.held_out)


def approx_knn_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate nearest training neighbours of each test row, with at least 90% recall."""
    experiment = _create_experiment(spark, data_dir)
    return KnnClassifier(experiment.training).neighbours(
        experiment.held_out, _TARGET_RECALL
    )


def knn_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KNN model's confusion matrix of goal counts on the test rows."""
    experiment = _create_experiment(spark, data_dir)
    return metrics.confusion_matrix(
        KnnClassifier(experiment.training).predict(experiment.held_out), "knn_goal_pred"
    )


def knn_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KNN test accuracy by vote count, to check whether votes can serve as a confidence score."""
    experiment = _create_experiment(spark, data_dir)
    return knn.compute_calibration(
        KnnClassifier(experiment.training).predict(experiment.held_out)
    )


def knn_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation scores for each neighbour count and distance metric, using all model rows unscaled."""
    return knn.search_hyperparameters(_read_model_rows(spark, data_dir))


def knn_tuned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KNN test predictions using hyperparameters tuned on the scaled training rows."""
    experiment = _create_experiment(spark, data_dir)
    best = modelling.tune_knn(experiment, Store.scratch(spark))
    predictions = KnnClassifier(experiment.training, best).predict(experiment.held_out)
    return predictions.select(
        "row_id",
        F.lit(best.k).alias("k"),
        F.lit(best.power).alias("p"),
        LABEL,
        "knn_goal_pred",
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KNN model's error for each year when trained only on earlier years."""
    return backtests.year_by_year(_read_model_rows(spark, data_dir))


def match_outcome_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict scores and outcomes for matches with both teams' rows held out from training."""
    return backtests.held_out_matches(_read_model_rows(spark, data_dir))
