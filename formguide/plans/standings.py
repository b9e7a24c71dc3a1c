"""League tables and top scorers. Input rows are deduplicated before aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formguide.functions.numbers import total, sum_or_zero
from formguide.functions.odds import outcome_probabilities
from formguide.operators.ordering import with_rank
from formguide.schemas import PLAYER_HISTORY, TABLE_HISTORY

POINTS_PER_WIN = 3

_LEAGUE_SEASON_KEY = ("league", "season")


def _deduplicate(df: DataFrame, schema: StructType, key: str) -> DataFrame:
    return df.select(*schema.names).filter(F.col(key).isNotNull()).distinct()


def build_league_tables(table_history: DataFrame) -> DataFrame:
    """Return one row per team and league season, ranked by points, goal difference and goals scored."""
    count_columns = ("wins", "draws", "loses", "scored", "missed")
    passes_per_action = F.try_divide(
        F.expr("sum(ppda_att) FILTER (WHERE ppda_def IS NOT NULL)"),
        F.expr("sum(ppda_def) FILTER (WHERE ppda_att IS NOT NULL)"),
    )
    season_totals = (
        _deduplicate(table_history, TABLE_HISTORY, "team_id")
        .groupBy(*_LEAGUE_SEASON_KEY, "team_id")
        .agg(
            F.min("team").alias("team"),
            F.count("*").alias("played"),
            *(sum_or_zero(name).alias(name) for name in count_columns),
            (POINTS_PER_WIN * sum_or_zero("wins") + sum_or_zero("draws")).alias(
                "points"
            ),
            total("xg").alias("xg"),
            total("xga").alias("xga"),
            passes_per_action.alias("ppda"),
        )
        .withColumn("difference", F.col("scored") - F.col("missed"))
    )
    return with_rank(
        season_totals, _LEAGUE_SEASON_KEY, ["points", "difference", "scored"], "place"
    ).drop("difference")


def compute_expected_points(table_history: DataFrame) -> DataFrame:
    """Compute each team's actual points and xG-based expected points per league season.

    To keep the two comparable, only matches with a result and plausible expected goals are included.
    Excluded matches are counted in ``unpriced_matches`` and their points in ``unpriced_points``.
    """
    points = POINTS_PER_WIN * F.col("wins") + F.col("draws")
    expected_points = POINTS_PER_WIN * F.col("chances.win") + F.col("chances.draw")
    matches = _deduplicate(table_history, TABLE_HISTORY, "team_id").withColumn(
        "chances", outcome_probabilities(F.col("xg"), F.col("xga"))
    )
    is_valid = F.isnotnull("chances") & points.isNotNull()
    return (
        matches.groupBy(*_LEAGUE_SEASON_KEY, "team_id")
        .agg(
            F.min("team").alias("team"),
            F.count_if(is_valid).alias("matches"),
            F.sum(F.when(is_valid, points)).alias("points"),
            F.sum(F.when(is_valid, expected_points)).alias("expected_points"),
            F.count_if(~is_valid).alias("unpriced_matches"),
            F.sum(F.when(~is_valid, points)).alias("unpriced_points"),
        )
        .fillna(0, ["points", "expected_points", "unpriced_points"])
        .withColumn("luck", F.col("points") - F.col("expected_points"))
    )


def get_top_scorers(player_history: DataFrame, places: int = 10) -> DataFrame:
    """Return the scorers ranked in the top ``places`` of each league season, including ties."""
    scorers = (
        _deduplicate(player_history, PLAYER_HISTORY, "player_id")
        .groupBy(*_LEAGUE_SEASON_KEY, "player_id")
        .agg(
            F.min("player").alias("player"),
            sum_or_zero("goals").alias("goals"),
            sum_or_zero("minutes_played").alias("minutes_played"),
            total("xg").alias("xg"),
        )
        .filter(F.col("goals") > 0)
    )
    return (
        with_rank(scorers, _LEAGUE_SEASON_KEY, ["goals"], "place")
        .filter(F.col("place") <= places)
        .select(
            *_LEAGUE_SEASON_KEY,
            "player_id",
            "player",
            "place",
            "goals",
            "minutes_played",
            "xg",
        )
        .withColumn("goals_per_90", F.try_divide(90 * F.col("goals"), "minutes_played"))
    )
