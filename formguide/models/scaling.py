"""Feature standardisation by mean and population standard deviation; MLlib uses the sample standard deviation."""

from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.models.splits import get_test_split, get_train_split
from formguide.models.stages import Stage, param
from formguide.schemas import FEATURES
from formguide.session import run_concurrently


class Scaling(Stage, Model):
    """Replaces columns with their standardised values. Returns an empty DataFrame if fitted on empty input."""

    figures = param("figures", "the mean and the deviation of each column, by its name")

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled = {}
        for name, (mean, stddev) in self.getOrDefault("figures").items():
            centred = f"(`{name}` - double('{mean!r}'))"
            scale = f"double('{stddev!r}')"
            # Without the tolerance, floating-point error would leave values equal to the mean slightly off 0.
            scaled[name] = F.expr(
                f"if(abs({centred}) <= 1e-9 * {scale}, 0, {centred} / {scale})"
            )
        return df.withColumns(scaled) if scaled else df.limit(0)


class PopulationScaler(Stage, Estimator[Scaling], HasInputCols):
    """Computes ``inputCols`` statistics in one pass. Constant columns get a standard deviation of 1 and scale to 0."""

    defaults = {"inputCols": list(FEATURES)}

    def _fit(self, df: DataFrame) -> Scaling:
        # Detect constant columns by min and max, since floating-point error can make their stddev non-zero.
        stats_sql = "if(min({0}) < max({0}), array(avg({0}), stddev_pop({0})), array(min({0}), 1)) AS {0}"
        stats = (
            df.selectExpr(
                *(stats_sql.format(f"`{name}`") for name in self.getInputCols())
            )
            .first()
            .asDict()
        )
        return Scaling(
            figures={name: pair for name, pair in stats.items() if pair[0] is not None}
        )


def scale_per_split(df: DataFrame) -> DataFrame:
    """Standardise the train and test splits with their own statistics, so that neither influences the other."""
    train_df, test_df = splits = get_train_split(df), get_test_split(df)
    train_scaler, test_scaler = run_concurrently(
        df.sparkSession, *(partial(PopulationScaler().fit, s) for s in splits)
    )
    return train_scaler.transform(train_df).union(test_scaler.transform(test_df))
