"""Distribution profiles of numeric columns, for review before training.

All functions expect input without missing values and profile every column they are given.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from formguide.functions.numbers import varies
from formguide.operators.ordering import with_running_total
from formguide.schemas import STRING, schema
from formguide.sources.inputs import create_small_dataframe
from formguide.sources.scratch import materialize

MAX_BINS = 50
CURVE_POINTS = 200
# Number of bandwidths a density curve extends beyond the minimum and maximum values.
CURVE_MARGIN = 3
MIN_DENSITY = 1e-200
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Drift bins on each side of the mean. Bins are one standard deviation wide; the outermost are unbounded.
DRIFT_BINS = 3

# Beyond this many bandwidths the Gaussian kernel underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
# Binning at this resolution and truncating the kernel at this cutoff keeps the error at every
# point below 1% of the peak density, for up to a trillion rows.
_CELLS_PER_BANDWIDTH = 32
_APPROX_KERNEL_CUTOFF = 9


def select_numeric_columns(df: DataFrame) -> DataFrame:
    """Select the numeric columns of ``df``."""
    return df.select(
        *(field.name for field in df.schema if isinstance(field.dataType, NumericType))
    )


def _unpivot_values(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to (column_name, value) rows, retaining ``id_columns``."""
    cast_exprs = (
        f"double(`{name}`) AS `{name}`" for name in df.columns if name not in id_columns
    )
    return df.selectExpr(*id_columns, *cast_exprs).unpivot(
        list(id_columns), None, "column_name", "value"
    )


def _value_counts(df: DataFrame) -> DataFrame:
    return (
        _unpivot_values(df)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("weight"))
    )


def _with_summary(values: DataFrame, summary: DataFrame) -> DataFrame:
    """Broadcast join a summary, which has one row per profiled column regardless of input size."""
    return values.join(F.broadcast(summary), "column_name")


def _quantile(probability: float) -> Column:
    """Compute the exact, linearly interpolated quantile from values and their cumulative counts."""
    position = (F.col("n") - 1) * probability
    lower, upper = (
        F.min(F.when(F.col("up_to") > round_fn(position), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def _compute_bin_layout(counts: DataFrame) -> DataFrame:
    """Compute each column's first bin edge, bin width and bin count using the Freedman-Diaconis rule."""
    row_counts = counts.groupBy("column_name").agg(F.sum("weight").alias("n"))
    summary = (
        _with_summary(
            with_running_total(counts, ["column_name"], ["value"], "weight", "up_to"),
            row_counts,
        )
        .groupBy("column_name", "n")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            (_quantile(0.75) - _quantile(0.25)).alias("iqr"),
        )
    )
    span = F.col("high") - F.col("low")
    raw_num_bins = F.when(F.col("iqr") == 0, F.floor(F.sqrt("n"))).otherwise(
        span / (2 * F.col("iqr") / F.pow("n", 1 / 3))
    )
    num_bins = F.greatest(
        F.ceil(F.least(raw_num_bins, F.lit(MAX_BINS))), F.lit(1)
    ).cast("int")
    padding = F.when(span == 0, 0.5).otherwise(0.0)
    return summary.select(
        "column_name",
        F.col("n").alias("total"),
        num_bins.alias("bins"),
        (F.col("low") - padding).alias("start"),
        ((span + 2 * padding) / num_bins).alias("width"),
    )


def compute_histograms(df: DataFrame) -> DataFrame:
    """Return the count and density for each column and bin, including empty bins."""
    counts = materialize(_value_counts(df))
    layout = materialize(_compute_bin_layout(counts))
    start = F.col("start")
    width = F.col("width")
    last_bin = F.col("bins") - 1
    # The epsilon prevents floating-point error from assigning a value on a bin edge to the lower bin.
    bin_index = F.least(
        F.floor((F.col("value") - start) / width + 1e-9), last_bin
    ).cast("int")
    bin_counts = (
        _with_summary(counts, layout)
        .groupBy("column_name", bin_index.alias("bin"))
        .agg(F.sum("weight").alias("n"))
    )
    return (
        layout.withColumn("bin", F.explode(F.sequence(F.lit(0), last_bin)))
        .join(bin_counts, ["column_name", "bin"], "left")
        .fillna({"n": 0})
        .select(
            "column_name",
            "bin",
            (start + F.col("bin") * width).alias("lo"),
            (start + (F.col("bin") + 1) * width).alias("hi"),
            "n",
            (F.col("n") / (F.col("total") * width)).alias("density"),
        )
    )


def _compute_kde_grid(df: DataFrame) -> DataFrame:
    """Compute the bandwidth (Scott's rule) and evaluation grid for each non-constant column."""
    bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -1 / 5)
    start = F.min("value") - CURVE_MARGIN * bandwidth
    end = F.max("value") + CURVE_MARGIN * bandwidth
    grid = (
        _unpivot_values(df)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            varies("value").alias("varies"),
            bandwidth.alias("bandwidth"),
            start.alias("start"),
            ((end - start) / (CURVE_POINTS - 1)).alias("step"),
        )
    )
    return materialize(grid.filter("varies"))


def _sum_kernels(counts: DataFrame, grid: DataFrame, cutoff: int) -> DataFrame:
    """Sum weighted Gaussian kernels over the grid, truncating each at ``cutoff`` bandwidths."""
    value = F.col("value")
    bandwidth = F.col("bandwidth")
    x = F.col("start") + F.col("point") * F.col("step")

    def nearest_grid_index(position: Column) -> Column:
        steps = F.rint((position - F.col("start")) / F.col("step"))
        return F.least(F.greatest(steps, F.lit(0)), F.lit(CURVE_POINTS - 1)).cast("int")

    points = F.sequence(
        nearest_grid_index(value - cutoff * bandwidth),
        nearest_grid_index(value + cutoff * bandwidth),
    )
    z = (x - value) / bandwidth
    kernel_sums = (
        _with_summary(counts, grid)
        .withColumn("point", F.explode(points))
        .groupBy("column_name", "point")
        .agg(F.sum(F.col("weight") * F.exp(z * z / -2)).alias("mass"))
    )
    density = F.col("mass") / (F.col("n") * bandwidth * math.sqrt(2 * math.pi))
    return (
        grid.withColumn(
            "point", F.explode(F.sequence(F.lit(0), F.lit(CURVE_POINTS - 1)))
        )
        .join(kernel_sums, ["column_name", "point"], "left")
        .select(
            "column_name",
            "point",
            x.alias("x"),
            F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )


def compute_densities(df: DataFrame) -> DataFrame:
    """Compute the exact Gaussian kernel density estimate for each non-constant column."""
    return _sum_kernels(_value_counts(df), _compute_kde_grid(df), _KERNEL_CUTOFF)


def approx_densities(df: DataFrame) -> DataFrame:
    """Approximate ``compute_densities`` to within 1% of the peak density, without shuffling distinct values.

    Values are first binned and replaced by the bin mean, which leaves low-cardinality columns exact.
    """
    grid = _compute_kde_grid(df)
    offset = F.col("value") - F.col("start")
    binned_values = (
        _with_summary(_unpivot_values(df), grid)
        .groupBy(
            "column_name",
            F.floor(offset / F.col("bandwidth") * _CELLS_PER_BANDWIDTH).alias("cell"),
        )
        .agg(
            (F.max("start") + F.avg(offset)).alias("value"),
            F.count("*").alias("weight"),
        )
    )
    return _sum_kernels(binned_values, grid, _APPROX_KERNEL_CUTOFF)


def approx_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each column's percentiles with a relative rank error of at most ``rank_error``."""
    # Request half the allowed error to leave a margin for merging sketches from many partitions.
    estimates = F.percentile_approx(
        "value", [percent / 100 for percent in percentiles], math.ceil(2 / rank_error)
    )
    return (
        _unpivot_values(df)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            estimates.alias("estimate"),
            F.lit(list(percentiles)).alias("percent"),
        )
        .select("column_name", "n", F.inline(F.arrays_zip("percent", "estimate")))
        .select("column_name", "percent", "n", "estimate")
    )


def compute_moments(df: DataFrame, target: str) -> DataFrame:
    """Compute each column's range, mean, standard deviation, skewness, kurtosis and correlation with ``target``."""
    values = _unpivot_values(df.withColumn("_target", F.col(target)), "_target")
    minima = values.groupBy("column_name").agg(F.min("value").alias("minimum"))
    # Subtract the minimum to preserve precision for large values with a small spread, such as ids.
    offset = F.col("value") - F.col("minimum")

    def snap_to_zero(statistic: Column) -> Column:
        return F.when(F.abs(statistic) <= 1e-9, 0.0).otherwise(statistic)

    correlation = F.try_divide(
        F.covar_pop(offset, "_target"), F.stddev_pop(offset) * F.stddev_pop("_target")
    )
    stats = (
        _with_summary(values, minima)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
            (F.min("value") + F.avg(offset)).alias("mean"),
            F.stddev_pop(offset).alias("deviation"),
            snap_to_zero(F.skewness(offset)).alias("skewness"),
            snap_to_zero(F.kurtosis(offset)).alias("excess_kurtosis"),
            F.when(varies("_target"), snap_to_zero(correlation)).alias(
                f"{target}_correlation"
            ),
        )
    )
    column_names = create_small_dataframe(
        df.sparkSession, zip(df.columns), schema(column_name=STRING)
    )
    return column_names.join(stats, "column_name", "left").fillna({"n": 0})


def compute_drift(df: DataFrame, period: str) -> DataFrame:
    """Measure each non-constant column's drift from its overall distribution, per ``period``.

    ``mean_shift`` is in units of the overall standard deviation. ``displaced_share`` is the total variation
    distance: the fraction of the period's rows that would have to change bins to match the overall histogram.
    """
    values = _unpivot_values(df, period)
    overall_stats = values.groupBy("column_name").agg(
        F.avg("value").alias("centre"),
        F.stddev_pop("value").alias("spread"),
        varies("value").alias("varies"),
    )
    z = (F.col("value") - F.col("centre")) / F.col("spread")
    bin_index = F.least(
        F.greatest(F.floor(z + 1e-9), F.lit(-DRIFT_BINS)), F.lit(DRIFT_BINS - 1)
    )

    def count_by(*keys: str) -> Column:
        return F.sum("n").over(Window.partitionBy("column_name", *keys))

    return (
        _with_summary(values, overall_stats.filter("varies"))
        .groupBy("column_name", period, bin_index.alias("bin"))
        .agg(
            F.count("*").alias("n"), F.sum("value").alias("value"), F.sum(z).alias("z")
        )
        .withColumn(
            "surplus", F.col("n") / count_by(period) - count_by("bin") / count_by()
        )
        .groupBy("column_name", period)
        .agg(
            F.sum("n").alias("n"),
            (F.sum("value") / F.sum("n")).alias("mean"),
            (F.sum("z") / F.sum("n")).alias("mean_shift"),
            F.sum(F.greatest("surplus", F.lit(0.0))).alias("displaced_share"),
        )
    )
