"""Linear regression on goals as a continuous target."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.models.rows import feature_vector
from formguide.schemas import LABEL

# The three rates nearly always sum to 1, so a small ridge penalty keeps the normal equations solvable.
_RIDGE = 1e-6


def estimate_goals(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Fit a least-squares model on ``train_df`` and add its ``goals_estimate`` to ``df``, floored at 0."""
    if train_df.isEmpty():
        return df.withColumn("goals_estimate", F.lit(None).cast("double"))
    vector = array_to_vector(feature_vector())
    estimator = LinearRegression(
        labelCol=LABEL, predictionCol="goals_estimate", solver="normal", regParam=_RIDGE
    )
    predictions = estimator.fit(train_df.withColumn("features", vector)).transform(
        df.withColumn("features", vector)
    )
    return predictions.withColumn(
        "goals_estimate", F.greatest("goals_estimate", F.lit(0.0))
    ).drop("features")
