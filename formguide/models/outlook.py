"""Season points forecasts from match odds, and evaluation of those odds against final results."""

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.operators.joins import lookup_join
from formguide.plans.standings import POINTS_PER_WIN
from formguide.plans.totals import team_totals
from formguide.sources.scratch import materialize

QUANTILES = {"points_low": 0.05, "points_median": 0.5, "points_high": 0.95}

# A team's points are assumed to lie within _DEVIATIONS standard deviations or _FREQUENCIES points of the mean,
# whichever is wider. Quantiles are exact in the latter case; otherwise the probability error is below 0.015.
_DEVIATIONS, _FREQUENCIES = 6, 128
_TEAM_KEY = ["league", "team"]
_OUTCOMES = {"home": "home_win", "draw": "draw", "away": "away_win"}


def forecast_points(odds: DataFrame) -> DataFrame:
    """Return the match count and the mean and ``QUANTILES`` of total points for each league and team.

    Only priced matches against other teams count. Matches are independent, so the total's characteristic function
    is the product of theirs. Computing it as a sum of logarithms allows a standard aggregation for any match count.
    """
    sides = odds.filter(
        F.isnotnull("draw_chance") & ~F.col("home_team").eqNullSafe(F.col("away_team"))
    ).selectExpr(
        "league",
        "stack(2, home_team, home_chance, away_team, away_chance) AS (team, win)",
        "draw_chance AS draw",
    )
    sides = sides.dropna(subset="team")
    win = F.col("win")
    draw = F.col("draw")
    mean = POINTS_PER_WIN * win + draw
    stddev = F.sqrt(F.abs(F.sum(POINTS_PER_WIN**2 * win + draw - mean * mean)))
    period = 2 * F.greatest(F.ceil(_DEVIATIONS * stddev), F.lit(_FREQUENCIES)) + 1
    agg_exprs = (
        F.count("*").alias("matches"),
        F.sum(mean).alias("projected_points"),
        period.alias("period"),
    )
    teams = materialize(sides.groupBy(*_TEAM_KEY).agg(*agg_exprs))

    angle = F.col("angle")
    real = 1 - win - draw + draw * F.cos(angle) + win * F.cos(POINTS_PER_WIN * angle)
    imaginary = draw * F.sin(angle) + win * F.sin(POINTS_PER_WIN * angle)
    magnitude = F.exp(F.sum(F.log(F.greatest(F.hypot(real, imaginary), F.lit(1e-300)))))
    fourier_terms = (
        lookup_join(sides, teams, _TEAM_KEY, "inner", match_nulls=True)
        .withColumn("frequency", F.explode(F.sequence(F.lit(1), F.lit(_FREQUENCIES))))
        .withColumn("angle", 2 * pi * F.col("frequency") / F.col("period"))
        .groupBy(*teams.columns, "angle")
        .agg(magnitude.alias("size"), F.sum(F.atan2(imaginary, real)).alias("phase"))
        .groupBy(*teams.columns)
        .agg(
            F.sort_array(F.collect_list(F.struct("angle", "size", "phase"))).alias(
                "waves"
            )
        )
    )
    quantiles = (_quantile(q).alias(name) for name, q in QUANTILES.items())
    return fourier_terms.select(*_TEAM_KEY, "matches", "projected_points", *quantiles)


def _quantile(q: float) -> Column:
    """Binary search for the smallest total with CDF >= ``q``, using the inverse Fourier transform of ``waves``."""
    period = F.col("period")
    lower = F.round("projected_points").cast("long") - F.expr("period div 2")

    def cdf(points: Column) -> Column:
        count = points - lower + 1
        midpoint = (points + lower) / 2

        def add_term(acc: Column, term: Column) -> Column:
            dirichlet_kernel = F.sin(term["angle"] * count / 2) / F.sin(
                term["angle"] / 2
            )
            return (
                acc
                + 2
                * term["size"]
                * F.cos(term["phase"] - term["angle"] * midpoint)
                * dirichlet_kernel
            )

        return F.aggregate("waves", count.cast("double"), add_term) / period

    steps = F.transform(
        F.sequence(F.floor(F.log2(period)), F.lit(0)),
        lambda power: F.pow(2, power).cast("long"),
    )
    last_below_q = F.aggregate(
        steps,
        lower - 1,
        lambda acc, step: acc + step * (cdf(acc + step) < q).cast("long"),
    )
    return F.least(
        F.greatest(last_below_q + 1, F.lit(0)), POINTS_PER_WIN * F.col("matches")
    )


def get_final_scores(rosters: DataFrame) -> DataFrame:
    """Return the score and ``outcome`` of each match with exactly one home and one away total from different teams."""
    total = F.struct("team", "goals", "own_goals", "match_date")
    sides = (
        F.max(F.when(F.col("h_a") == name[0], total)).alias(name)
        for name in ("home", "away")
    )
    matches = (
        team_totals(rosters, ["goals", "own_goals"])
        .groupBy("match_id")
        .agg(F.count("*").alias("totals"), *sides)
    )
    return matches.filter("totals = 2 AND home.team != away.team").selectExpr(
        "match_id",
        "home.match_date",
        "home.team AS home_team",
        "away.team AS away_team",
        "home.goals + away.own_goals AS home_score",
        "away.goals + home.own_goals AS away_score",
        "CASE sign(home_score - away_score) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'draw' END AS outcome",
    )


def score_predictions(priced_results: DataFrame) -> DataFrame:
    """Return priced results with the predicted probability of the actual outcome and the three-class Brier score."""
    df = priced_results.withColumnsRenamed(
        {f"{outcome}_chance": name for outcome, name in _OUTCOMES.items()}
    )
    indicators = {
        name: (F.col("outcome") == outcome).cast("double")
        for outcome, name in _OUTCOMES.items()
    }
    return df.select(
        *(
            "match_id",
            "match_date",
            "home_team",
            "away_team",
            "home_score",
            "away_score",
            "outcome",
            "rated",
        ),
        *indicators,
        sum(F.col(name) * actual for name, actual in indicators.items()).alias(
            "outcome_chance"
        ),
        sum((F.col(name) - actual) ** 2 for name, actual in indicators.items()).alias(
            "brier"
        ),
    )
