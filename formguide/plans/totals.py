"""Team totals per match, ranked by recency, and their lagged values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from formguide.functions.numbers import total
from formguide.operators.joins import lookup_join, split_by_bitmap
from formguide.operators.ordering import with_lookahead_columns, with_row_number
from formguide.schemas import MEASURES

TOTAL_KEY = ("match_id", "match_date", "team", "h_a")


def latest_first() -> list[Column]:
    """Return the sort order for a team's totals: most recent first, across seasons and leagues."""
    return [F.desc("match_date"), F.asc("match_id"), F.asc("h_a")]


def aggregate_per_side(match_history: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count roster entries and sum ``measures`` per team and match, including rows with a null ``h_a``."""
    sums = (total(name).alias(name) for name in measures)
    return match_history.groupBy(*TOTAL_KEY).agg(F.count("*").alias("entries"), *sums)


def aggregate_for_teams(
    match_history: DataFrame, teams: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Aggregate per side for ``teams`` only. A bitmap filter drops nearly all other rosters before aggregation."""
    rosters, _ = split_by_bitmap(match_history, teams, "team")
    return lookup_join(
        aggregate_per_side(rosters, measures),
        teams.select("team").distinct(),
        ["team"],
        "left_semi",
    )


def team_totals(
    match_history: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute totals per team and match, excluding rows with a null ``h_a``. Supports streaming DataFrames."""
    return aggregate_per_side(match_history.filter(F.col("h_a").isNotNull()), measures)


def with_match_rank(totals: DataFrame) -> DataFrame:
    """Add ``match_rank``: 1 for a team's latest match, 2 for the one before, and so on."""
    return with_row_number(totals, ["team"], latest_first(), "match_rank").withColumn(
        "match_rank", F.col("match_rank").cast("int")
    )


def compute_stat_lags(
    ranked_totals: DataFrame, measures: Sequence[str] = MEASURES, max_lag: int = 5
) -> DataFrame:
    """Return one row per team total and measure, with its current value (lag_0) and lags up to ``max_lag``."""
    lag_names = [f"lag_{offset}" for offset in range(max_lag + 1)]

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead("values", offset).over(window)
            for offset, name in enumerate(lag_names)
        }

    # Pack the measures into one array for the window, then explode to one row per measure.
    packed = ranked_totals.select(
        "team", "match_rank", "match_id", F.array(*measures).alias("values")
    )
    return (
        with_lookahead_columns(
            packed, ["team"], "match_rank", max_lag, build_lag_columns
        )
        .select("*", F.posexplode(F.lit(list(measures))).alias("position", "measure"))
        .select(
            "team",
            "match_rank",
            "match_id",
            "measure",
            *(F.get(name, "position").alias(name) for name in lag_names),
        )
    )
