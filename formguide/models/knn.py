"""The k-nearest-neighbours goal classifier and its hyperparameter search."""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.models.metrics import accuracy, mean_squared_error, with_best
from formguide.models.rows import feature_vector
from formguide.models.splits import with_folds
from formguide.models.stages import Stage, param
from formguide.operators.distances import SearchConfig
from formguide.operators.neighbours import NeighbourIndex, TaskLimits
from formguide.operators.votes import running_winners
from formguide.schemas import BIGINT, DOUBLE, FEATURES, INT, LABEL, schema
from formguide.session import run_concurrently
from formguide.sources.inputs import create_small_dataframe
from formguide.sources.scratch import materialize

# Default hyperparameters, followed by the grid and fold count for cross-validation.
DEFAULT_SEARCH = SearchConfig(k=26, power=2)
SEARCH_MAX_K = 29
SEARCH_POWERS = (1, 2)
SEARCH_FOLDS = 10
# Features are mostly integers or short decimals, so many distances differ only by floating-point error.
SEARCH_DECIMALS = 9

_EXAMPLE_SCHEMA = schema(row_id=BIGINT, **dict.fromkeys((*FEATURES, LABEL), DOUBLE))


def _examples(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "row_id", feature_vector(), F.col(LABEL).alias("label"), *extra_columns
    )


def _majority_vote(labels: Column) -> Column:
    """Return the most frequent label in an array (the smallest on a tie), or null if the array is empty."""

    def sort_key(label: Column) -> Column:
        return F.struct(
            F.size(F.array_remove(labels, label)).alias("against"), label.alias("label")
        )

    return F.array_min(F.transform(F.array_distinct(labels), sort_key))["label"]


class KnnClassifier:
    """Predicts labels by an unweighted majority vote of the nearest training rows."""

    def __init__(
        self,
        train_df: DataFrame,
        search: SearchConfig = DEFAULT_SEARCH,
        sizes: TaskLimits = TaskLimits(),
    ):
        self.search = search
        self._index = NeighbourIndex(_examples(train_df), search, sizes)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``neighbour_labels``, the prediction ``knn_goal_pred`` and its number of ``votes``."""
        neighbours_df = self._index.nearest_labels(df.select("*", feature_vector()))
        labels = F.col("neighbour_labels")
        return (
            neighbours_df.withColumn("knn_goal_pred", _majority_vote(labels))
            .withColumn(
                "votes",
                F.size(labels)
                - F.array_size(F.array_remove(labels, F.col("knn_goal_pred"))),
            )
            .drop("features")
        )

    def neighbours(self, df: DataFrame, recall: float = 1.0) -> DataFrame:
        """Return one row per input row and neighbour, nearest first. ``recall`` below 1 is faster but approximate."""
        neighbours_df = self._index.nearest(
            df.select("row_id", feature_vector()), recall
        )
        return neighbours_df.select(
            "row_id", F.posexplode("neighbours").alias("position", "neighbour")
        ).selectExpr(
            "row_id",
            "position + 1 AS neighbour_rank",
            "neighbour.neighbour_id AS neighbour_row_id",
            "neighbour.distance",
            "neighbour.label AS neighbour_goals",
        )


class _KnnStage(Stage):
    k = param("k", "the number of neighbours that vote", TypeConverters.toInt)
    power = param(
        "power", "1 for Manhattan and 2 for Euclidean distance", TypeConverters.toInt
    )
    decimals = param(
        "decimals", "to how many decimals distances are compared; None for all"
    )
    defaults = {"k": DEFAULT_SEARCH.k, "power": DEFAULT_SEARCH.power, "decimals": None}


class KnnModel(_KnnStage, Model):
    """Pipeline model for the classifier. Its ``examples`` are saved with it and indexed lazily on first use."""

    examples: DataFrame | None = None
    _classifier: KnnClassifier | None = None

    def save_files(self, spark: SparkSession, path: str) -> None:
        """Write the training examples to Parquet."""
        self.examples.write.parquet(f"{path}/examples")

    def open_files(self, spark: SparkSession, path: str) -> None:
        """Read the training examples from Parquet."""
        self.examples = spark.read.schema(_EXAMPLE_SCHEMA).parquet(f"{path}/examples")

    def _transform(self, df: DataFrame) -> DataFrame:
        search = SearchConfig(*map(self.getOrDefault, ("k", "power", "decimals")))
        if self._classifier is None or self._classifier.search != search:
            self._classifier = KnnClassifier(self.examples, search)
        return self._classifier.predict(df)


class KnnLearner(_KnnStage, Estimator[KnnModel]):
    """Estimator that stores the labelled rows, which must have a unique ``row_id`` and numeric features."""

    @classmethod
    def of(cls, search: SearchConfig) -> "KnnLearner":
        """Create an estimator from a search configuration."""
        return cls(k=search.k, power=search.power, decimals=search.decimals)

    def _fit(self, train_df: DataFrame) -> KnnModel:
        model = self._copyValues(KnnModel())
        model.examples = materialize(train_df.dropna(subset=LABEL).to(_EXAMPLE_SCHEMA))
        return model


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Return the row count, mean vote share, accuracy and MSE for each winning vote count."""
    return predictions.groupBy("votes").agg(
        F.count("*").alias("n"),
        F.avg(F.try_divide("votes", F.size("neighbour_labels"))).alias("vote_share"),
        accuracy("knn_goal_pred").alias("accuracy"),
        mean_squared_error("knn_goal_pred").alias("mse"),
    )


def search_hyperparameters(
    df: DataFrame,
    max_k: int = SEARCH_MAX_K,
    powers: Sequence[int] = SEARCH_POWERS,
    num_folds: int = SEARCH_FOLDS,
    sizes: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Score every neighbour count ``k`` and Minkowski power ``p`` by stratified cross-validation.

    The index is shared and queried once per power for each row's ``max_k`` nearest neighbours outside
    its own fold. Predictions for every smaller k and every fold are derived from that result.
    """
    spark = df.sparkSession
    examples = materialize(
        _examples(with_folds(df.select("row_id", *FEATURES, LABEL), num_folds), "fold")
    )
    index = NeighbourIndex(
        examples, SearchConfig(max_k, decimals=SEARCH_DECIMALS, other_folds=True), sizes
    )

    def evaluate_power(power: int) -> DataFrame:
        neighbours_df = index.nearest_labels(examples, power)
        predictions = neighbours_df.select(
            "fold", "label", running_winners(F.col("neighbour_labels")).alias("winners")
        )
        is_correct = F.get("winners", F.least("k", F.size("winners")) - 1).eqNullSafe(
            F.col("label")
        )
        per_k_df = predictions.withColumn(
            "k", F.explode(F.sequence(F.lit(1), F.lit(max_k)))
        )
        return per_k_df.select(
            "k", F.lit(power).alias("p"), "fold", is_correct.alias("hit")
        )

    scores = (
        reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(evaluate_power, power) for power in powers)
            ),
        )
        .groupBy("k", "p", "fold")
        .agg(F.count_if("hit").alias("correct"), F.count("*").alias("n"))
        .groupBy("k", "p")
        .agg(
            F.sum("correct").alias("correct"),
            F.avg(F.col("correct") / F.col("n")).alias("mean_accuracy"),
        )
    )
    param_grid = create_small_dataframe(
        spark, product(range(1, max_k + 1), powers), schema(k=INT, p=INT)
    )
    return with_best(
        param_grid.join(scores, ["k", "p"], "left").fillna({"correct": 0}), ["k", "p"]
    )
