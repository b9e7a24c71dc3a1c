"""Filters on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter ``df`` by ``condition`` while preventing predicate pushdown.

    Spark pushes a plain filter below the projections that derive its columns and re-evaluates their
    expressions for each column reference. That would parse the same page or line many times.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")
