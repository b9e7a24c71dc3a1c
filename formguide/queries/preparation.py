"""Queries that clean, profile, split and scale the training rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.jobs import modelling
from formguide.models import forest_search, knn, rows
from formguide.models.scaling import PopulationScaler, scale_per_split
from formguide.models.splits import get_train_split, with_folds, with_split
from formguide.plans import profiles
from formguide.schemas import FEATURES, LABEL
from formguide.sources.inputs import read_table
from formguide.sources.store import Store


def _read_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rows.model_rows(read_table(spark, data_dir, "training_rows"))


def _read_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.select_numeric_columns(
        _read_model_rows(spark, data_dir).drop("row_id")
    )


def prepare_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete training rows, encode home/away and cast all features to double."""
    return modelling.prepare(
        read_table(spark, data_dir, "training_rows"), Store.scratch(spark)
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column to show why training rows are dropped."""
    return rows.count_missing_values(
        read_table(spark, data_dir, "training_rows").drop("row_id")
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram for each numeric model column."""
    return profiles.compute_histograms(_read_numeric_columns(spark, data_dir))


def feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density estimate for each numeric model column."""
    return profiles.compute_densities(_read_numeric_columns(spark, data_dir))


def approx_feature_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate density curves, which are accurate enough to plot and much cheaper on large inputs."""
    return profiles.approx_densities(_read_numeric_columns(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for each numeric model column."""
    return profiles.approx_quantiles(_read_numeric_columns(spark, data_dir))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric model column's moments, to assess normality, and its correlation with goals."""
    return profiles.compute_moments(_read_numeric_columns(spark, data_dir), LABEL)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift by year to show whether older rows are still useful for training."""
    return profiles.compute_drift(
        _read_model_rows(spark, data_dir).select("year", *FEATURES, LABEL), "year"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model row to the training or test split."""
    return with_split(_read_model_rows(spark, data_dir)).select(
        "row_id", "match_id", "team", LABEL, "split"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaler on the training split, save it for later scoring and apply it to all model rows."""
    split_df = with_split(_read_model_rows(spark, data_dir))
    scaler = PopulationScaler().fit(get_train_split(split_df))
    scaler.save(Store.scratch(spark).new_model_path("scaler"))
    return scaler.transform(split_df).select("row_id", "split", *FEATURES, LABEL)


def standardize_each_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the training and test splits, each with its own mean and standard deviation."""
    return scale_per_split(with_split(_read_model_rows(spark, data_dir))).select(
        "row_id", "split", *FEATURES, LABEL
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cross-validation folds stratified by label, using all rows for k-NN and training rows for the forest."""
    split_df = with_split(_read_model_rows(spark, data_dir)).select(
        "row_id", LABEL, "split"
    )
    folds_df = with_folds(split_df, knn.SEARCH_FOLDS, "knn_fold")
    folds_df = with_folds(
        folds_df, forest_search.FOLDS, "forest_fold", ["split", LABEL]
    )
    return folds_df.withColumn(
        "forest_fold", F.when(F.col("split") == "train", F.col("forest_fold"))
    )
