"""Jobs that prepare the training table and train, tune and evaluate the goal models."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.jobs.features import EXPORT_ORDER
from formguide.models import forest_search, knn, metrics, pipelines, regression, rows
from formguide.models.ensemble import PREDICTIONS, GoalModels
from formguide.models.forest import ForestSettings
from formguide.models.ledger import trial_ledger
from formguide.models.scaling import PopulationScaler, scale_per_split
from formguide.models.splits import get_test_split, get_train_split, with_split
from formguide.operators.distances import SearchConfig
from formguide.operators.ordering import with_row_number
from formguide.plans import csv_tables
from formguide.schemas import FEATURES, LABEL, TRAINING_DATA, TRAINING_ROWS
from formguide.session import run_concurrently
from formguide.sources.csv_files import read_fields
from formguide.sources.scratch import materialize
from formguide.sources.store import Store

log = logging.getLogger(__name__)

_TEST_RESULT_COLUMNS = (
    "row_id",
    "match_id",
    "team",
    *FEATURES,
    "goal_pred",
    LABEL,
    "knn_goal_pred",
)


@dataclass(frozen=True)
class Experiment:
    """A dataset with a train/test split, both ``unscaled`` and scaled with training statistics (``rows``)."""

    unscaled: DataFrame
    rows: DataFrame

    @classmethod
    def on(cls, model_input_df: DataFrame) -> "Experiment":
        """Create an experiment by splitting and scaling ``model_input_df``."""
        split_df = with_split(model_input_df)
        return cls(
            split_df,
            materialize(
                PopulationScaler().fit(get_train_split(split_df)).transform(split_df)
            ),
        )

    @property
    def training(self) -> DataFrame:
        """The scaled training split."""
        return get_train_split(self.rows)

    @property
    def held_out(self) -> DataFrame:
        """The scaled test split."""
        return get_test_split(self.rows)


@dataclass(frozen=True)
class Evaluation:
    """Test predictions and per-split error metrics for both models."""

    test_results: DataFrame
    errors: DataFrame


def import_training_csv(path: str, store: Store) -> DataFrame:
    """Import and return the training table from a CSV file or directory, adding a 1-based ``row_id``.

    The header must match the current or an earlier export format. Records with the wrong number
    of fields or an unparseable value are quarantined with a reject reason, and their count is logged.
    """
    header, records_df = read_fields(store.spark, path)
    if header not in csv_tables.TRAINING_HEADERS:
        raise ValueError(f"{path} is no training table, since its header is {header}")
    parsed_df = materialize(csv_tables.typed_training_records(records_df))
    rejected_df = parsed_df.filter(F.isnotnull("reject_reason")).select(
        "record", "reject_reason"
    )
    if rejected_count := store.keep("quarantine/training_records", rejected_df).count():
        log.warning(
            "%d records of %s are unreadable; see %s/quarantine/training_records",
            rejected_count,
            path,
            store.folder,
        )
    valid_df = parsed_df.filter(F.isnull("reject_reason")).select(*TRAINING_DATA.names)
    return store.keep(
        "training_rows",
        with_row_number(valid_df, [], EXPORT_ORDER, "row_id").select(
            *TRAINING_ROWS.names
        ),
    )


def prepare(training_df: DataFrame, store: Store) -> DataFrame:
    """Build the model input, report dropped row counts and quarantine rows with an invalid home/away side."""
    validated_df = training_df.withColumn(
        "fault", rows.fault(training_df, training_df.columns)
    )
    count_exprs = [
        F.count_if(F.col("fault") == reason).alias(f"{reason}_rows")
        for reason in ("incomplete", "bad_side")
    ]
    run_concurrently(
        store.spark,
        lambda: store.report(
            "dropped_rows",
            validated_df.agg(F.count("*").alias("total_rows"), *count_exprs),
        ),
        lambda: store.keep(
            "quarantine/training_rows",
            validated_df.filter(F.col("fault") == "bad_side"),
        ),
    )
    return rows.model_rows(training_df)


def train_forest(
    experiment: Experiment, store: Store, settings: ForestSettings = ForestSettings()
) -> tuple[PipelineModel, str]:
    """Fit the encoding, scaling and forest pipeline on the training split, save it and return it with its path."""
    model = pipelines.forest_pipeline(settings).fit(
        get_train_split(experiment.unscaled)
    )
    model.save(path := store.new_model_path("forest"))
    store.report_figures("forest_settings", **asdict(settings.effective()), path=path)
    return model, path


def train_knn(experiment: Experiment, store: Store) -> str:
    """Fit the encoding, scaling and k-NN pipeline, save it with its training rows and return its path."""
    pipelines.knn_pipeline().fit(get_train_split(experiment.unscaled)).save(
        path := store.new_model_path("knn")
    )
    return path


def search_forest(
    experiment: Experiment,
    store: Store,
    report_name: str,
    candidates: Sequence[ForestSettings],
) -> forest_search.Outcome:
    """Cross-validate ``candidates`` on the training split, and report their scores under ``report_name``.

    Completed trials are saved in the store, so repeating the call resumes an interrupted search.
    """
    unscaled_train_df = get_train_split(experiment.unscaled)
    result = forest_search.cross_validate(
        experiment.training, candidates, trial_ledger(store), source=unscaled_train_df
    )
    store.report(report_name, result.scores)
    return result


def tune_forest(experiment: Experiment, store: Store) -> ForestSettings:
    """Run a random search, then a grid search around its best candidate, and return the best grid settings."""
    random_search = search_forest(
        experiment, store, "forest_random_search", forest_search.random_candidates()
    )
    return search_forest(
        experiment,
        store,
        "forest_grid_search",
        forest_search.narrow_grid(random_search.best),
    ).best


def tune_knn(experiment: Experiment, store: Store) -> SearchConfig:
    """Cross-validate k and the distance metric on the training split, report all scores and return the best config."""
    best_row = (
        store.report("knn_search", knn.search_hyperparameters(experiment.training))
        .filter("best")
        .first()
    )
    return SearchConfig(best_row["k"], best_row["p"], knn.SEARCH_DECIMALS)


def train_and_evaluate(
    training_table: DataFrame | str,
    store: Store,
    settings: ForestSettings = ForestSettings(),
    tune: bool = False,
) -> Evaluation:
    """Clean, split and scale a training table (a DataFrame or CSV export path), then fit and evaluate both models.

    Each split is scaled with its own statistics. With ``tune``, the hyperparameter searches also run,
    but they only write reports, so changing the final settings remains a manual decision. If there are
    no training rows, the test results are empty and the error metrics are null.
    """
    if isinstance(training_table, str):
        training_table = import_training_csv(training_table, store)
    model_input_df = prepare(training_table, store)
    if tune:
        experiment = Experiment.on(model_input_df)
        log.info(
            "the searches favour %s and %s",
            tune_forest(experiment, store),
            tune_knn(experiment, store),
        )
    scaled_df = materialize(scale_per_split(with_split(model_input_df)))
    predictions_df = materialize(
        GoalModels.fit(get_train_split(scaled_df), settings).predict(scaled_df)
    )
    test_results_df = store.keep(
        "test_results",
        get_test_split(predictions_df)
        .dropna(subset="goal_pred")
        .select(*_TEST_RESULT_COLUMNS),
    )
    return Evaluation(
        test_results_df,
        store.report("model_errors", metrics.errors(predictions_df, PREDICTIONS)),
    )


def compare_models(
    experiment: Experiment, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return per-split error metrics for both models and a majority-class baseline."""
    baseline_prediction = F.lit(metrics.commonest_label(experiment.training)).cast(
        "double"
    )
    predictions_df = GoalModels.fit(experiment.training, settings).predict(
        experiment.rows
    )
    return metrics.errors(
        predictions_df.withColumn("guess", baseline_prediction),
        {"baseline": "guess", **PREDICTIONS},
    )


def evaluate_ensemble(
    experiment: Experiment, store: Store, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Score the test split with both models and their ensemble, and report error metrics for all three."""
    predictions_df = materialize(
        GoalModels.fit(experiment.training, settings)
        .predict(experiment.held_out)
        .drop(*FEATURES)
    )
    store.report(
        "ensemble_errors",
        metrics.errors(predictions_df, {**PREDICTIONS, "ensemble": "ensemble_pred"}),
    )
    return predictions_df


def evaluate_regression(experiment: Experiment, store: Store) -> DataFrame:
    """Predict goals for all rows with a regression model, and report the mean squared error per split."""
    predictions_df = regression.estimate_goals(experiment.training, experiment.rows)
    mse = metrics.mean_squared_error("goals_estimate").alias("mse")
    store.report(
        "regression_errors",
        predictions_df.groupBy("split").agg(F.count("*").alias("n"), mse),
    )
    return predictions_df
