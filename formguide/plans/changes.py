"""Change detection between a stored table and a newer version of it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formguide.functions.numbers import nan_to_null, total
from formguide.operators.joins import split_by_bitmap
from formguide.schemas import LEAGUE_METRICS, MATCH_HISTORY

# Well above the floating-point error from summing the same doubles in a different order.
TOLERANCE = 1e-9


def _union_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("_after", F.lit(False)).unionByName(
        after.withColumn("_after", F.lit(True))
    )


def _count_per_version() -> list[Column]:
    return [
        F.count_if(~F.col("_after")).alias("rows_before"),
        F.count_if("_after").alias("rows_after"),
    ]


def _sum_per_version() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("rows_before", "rows_after")]


def _count_occurrences(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the rows in each version for every distinct combination of ``columns``."""
    combined = _union_versions(before.select(*columns), after.select(*columns))
    return combined.groupBy(*columns).agg(*_count_per_version())


def _classify_change(added: str, removed: str, modified: str) -> Column:
    return (
        F.when(F.col("rows_before") == 0, added)
        .when(F.col("rows_after") == 0, removed)
        .otherwise(modified)
    )


def _double_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "double"]


def diff_league_values(stored: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Return team matches that a refresh would add, remove or change in team name, result or pressing metrics."""
    keys = ["league", "season", "team_id", "kickoff"]
    in_one_version = F.least("rows_before", "rows_after") == 0
    return (
        _count_occurrences(stored, refreshed, [*keys, "team", *LEAGUE_METRICS])
        .groupBy(*keys)
        .agg(F.bool_or(in_one_version).alias("differs"), *_sum_per_version())
        .filter("differs")
        .withColumn("change", _classify_change("added", "removed", "changed"))
        .selectExpr(
            *keys, "change", "rows_before AS old_rows", "rows_after AS new_rows"
        )
    )


def match_revisions(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return the upsert action for each extracted match: 'insert', 'keep' or 'replace'."""
    affected, _ = split_by_bitmap(stored, extracted, "match_id")
    affected = affected.withColumns(
        {name: nan_to_null(name) for name in _double_columns(affected)}
    )
    action = (
        F.when(F.col("rows_before") == 0, "insert")
        .when(F.col("same"), "keep")
        .otherwise("replace")
    )
    return (
        _count_occurrences(affected, extracted, MATCH_HISTORY.names)
        .withColumns(
            {
                f"xg_{version}": F.col("xg") * F.col(f"rows_{version}")
                for version in ("before", "after")
            }
        )
        .groupBy("match_id")
        .agg(
            F.bool_and(F.col("rows_before") == F.col("rows_after")).alias("same"),
            *_sum_per_version(),
            total("xg_before").alias("xg_before"),
            total("xg_after").alias("xg_after"),
        )
        .filter(F.col("rows_after") > 0)
        .select(
            "match_id",
            action.alias("action"),
            "rows_before",
            "rows_after",
            "xg_before",
            "xg_after",
        )
    )


def find_matches_with_duplicates(distinct_rows: DataFrame) -> DataFrame:
    """Return matches that lose rows to deduplication, given distinct roster rows with a ``copies`` count."""
    return (
        distinct_rows.withColumn("copied_goals", F.col("goals") * F.col("copies"))
        .groupBy("match_id")
        .agg(
            F.sum("copies").alias("rows_before"),
            F.count("*").alias("rows_after"),
            total("copied_goals").alias("goals_before"),
            total("goals").alias("goals_after"),
        )
        .filter(F.col("rows_after") < F.col("rows_before"))
    )


def diff_groups(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the groups, identified by ``keys``, to insert, delete or update to turn ``before`` into ``after``.

    Doubles are considered equal within ``TOLERANCE``, so rows cannot simply be grouped by value. Instead,
    rows that match on all other columns are sorted by their doubles and compared pairwise.
    """
    double_cols = _double_columns(before)
    exact_cols = [name for name in before.columns if name not in double_cols]
    window = Window.partitionBy(*exact_cols, "_after").orderBy(
        *(F.col(name).cast("float") for name in double_cols)
    )
    values = F.array(*double_cols)
    within_tolerance = F.zip_with(
        F.max(F.when(~F.col("_after"), values)),
        F.max(F.when(F.col("_after"), values)),
        lambda old, new: old.eqNullSafe(new)
        | (F.abs(old - new) <= TOLERANCE).eqNullSafe(True),
    )
    pairs = (
        _union_versions(before, after)
        .repartition(*exact_cols)
        .withColumn("_pair", F.row_number().over(window))
        .groupBy(*exact_cols, "_pair")
        .agg(
            F.array_min(within_tolerance).eqNullSafe(True).alias("same"),
            *_count_per_version(),
        )
    )
    return (
        pairs.groupBy(*keys)
        .agg(F.bool_and("same").alias("same"), *_sum_per_version())
        .filter(~F.col("same"))
        .select(
            *keys,
            _classify_change("insert", "delete", "update").alias("change"),
            "rows_before",
            "rows_after",
        )
    )
