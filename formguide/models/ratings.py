"""Attack and defence ratings adjusted for opponent strength and home advantage.

A side's expected goals are the home or away mean times its attack rating times the opponent's defence rating
(Maher, "Modelling association football scores", 1982). Each team also gets a prior of
``PRIOR_GOALS`` scored and conceded at average strength, which shrinks ratings based on few matches towards 1.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.functions.numbers import is_finite
from formguide.functions.odds import outcome_probabilities
from formguide.operators.joins import lookup_join
from formguide.sources.scratch import materialize

PRIOR_GOALS = 10.0

# Number of past iterations that Anderson acceleration combines into the next estimate.
_ACCELERATION_DEPTH = 10


@dataclass(frozen=True)
class Ratings:
    """Per-team ratings, the mean goals of 'home' and 'away' sides, and convergence diagnostics."""

    teams: DataFrame
    base: dict[str, float]
    iterations: int
    converged: bool

    def odds(self, matches: DataFrame) -> DataFrame:
        """Add each side's expected goals, the outcome probabilities and the most likely score.

        A home_team or away_team without a rating is treated as average, and ``rated`` is false for its match.
        If the expected goals are implausible, the probabilities are null and ``priced`` is false.
        """
        df = matches
        for side in self.base:
            rating = F.struct("attack", "defence").alias(side)
            df = lookup_join(
                df,
                self.teams.select(F.col("team").alias(f"{side}_team"), rating),
                [f"{side}_team"],
            )
        for side, other_side in (("home", "away"), ("away", "home")):
            strength = F.expr(
                f"coalesce({side}.attack, 1) * coalesce({other_side}.defence, 1)"
            )
            df = df.withColumn(f"{side}_xg", self.base[side] * strength)
        win = F.col("chances.win")
        draw = F.col("chances.draw")
        return df.withColumn(
            "chances", outcome_probabilities(F.col("home_xg"), F.col("away_xg"))
        ).select(
            *matches.columns,
            (F.isnotnull("home") & F.isnotnull("away")).alias("rated"),
            F.isnotnull("chances").alias("priced"),
            "home_xg",
            "away_xg",
            win.alias("home_chance"),
            draw.alias("draw_chance"),
            (1 - win - draw).alias("away_chance"),
            # The mode of a Poisson distribution is the floor of its mean.
            F.concat_ws("-", F.floor("home_xg"), F.floor("away_xg")).alias(
                "likeliest_score"
            ),
        )


def _aggregate_matchups(totals: DataFrame) -> DataFrame:
    """Count matches and sum goals per home/away team pair, using only matches with one valid total per side."""

    def get_side_value(side: str, name: str) -> Column:
        return F.max(F.when(F.col("h_a") == side, F.col(name)))

    is_valid = (F.count("*") == 2) & F.bool_and(
        is_finite(F.col("goals")) & (F.col("goals") >= 0)
    )
    matches = totals.groupBy("match_id").agg(
        is_valid.alias("sound"),
        get_side_value("h", "team").alias("home"),
        get_side_value("a", "team").alias("away"),
        get_side_value("h", "goals").alias("home_goals"),
        get_side_value("a", "goals").alias("away_goals"),
    )
    return (
        matches.filter(F.col("sound") & (F.col("home") != F.col("away")))
        .groupBy("home", "away")
        .agg(
            F.count("*").alias("matches"),
            *(F.sum(name).alias(name) for name in ("home_goals", "away_goals")),
        )
    )


def _mean_goals(matchups: DataFrame) -> dict[str, float]:
    means = (
        f"coalesce(sum({side}_goals) / sum(matches), 0) AS {side}"
        for side in ("home", "away")
    )
    return matchups.selectExpr(*means).first().asDict()


def _build_opponent_edges(matchups: DataFrame, base: dict[str, float]) -> DataFrame:
    """Aggregate matches, goals scored and conceded, and average-strength baseline goals per team and opponent."""

    def select_edges(side: str, other_side: str) -> DataFrame:
        return matchups.select(
            F.col(side).alias("team"),
            F.col(other_side).alias("opponent"),
            "matches",
            F.col(f"{side}_goals").alias("scored"),
            F.col(f"{other_side}_goals").alias("conceded"),
            (F.col("matches") * base[side]).alias("base_scored"),
            (F.col("matches") * base[other_side]).alias("base_conceded"),
        )

    edges = select_edges("home", "away").union(select_edges("away", "home"))
    return edges.groupBy("team", "opponent").agg(
        *(F.sum(name).alias(name) for name in edges.columns[2:])
    )


def _solve_ratings(
    edges: DataFrame, opponent_ratings: DataFrame, goals: str
) -> DataFrame:
    """Fit each team's ``rating`` to its ``goals``: attack given opponents' defence ratings, or vice versa."""
    rating = F.expr(
        f"(sum({goals}) + {PRIOR_GOALS}) / (sum(base_{goals} * rating) + {PRIOR_GOALS})"
    )
    opponents = opponent_ratings.selectExpr("team AS opponent", "rating").hint(
        "shuffle_hash"
    )
    return (
        lookup_join(edges, opponents, ["opponent"], "inner")
        .groupBy("team")
        .agg(rating.alias("rating"))
    )


def _run_iteration(edges: DataFrame, estimate: DataFrame) -> DataFrame:
    """Fit attacks to the estimated defences, refit defences, and prepend log ratings and residuals to the history."""
    defences = _solve_ratings(
        edges, _solve_ratings(edges, estimate, "scored"), "conceded"
    )
    return estimate.join(
        defences.selectExpr("team", "ln(rating) AS result").hint("shuffle_hash"), "team"
    ).selectExpr(
        "team",
        f"slice(array_prepend(results, result), 1, {_ACCELERATION_DEPTH}) AS results",
        f"slice(array_prepend(moves, result - ln(rating)), 1, {_ACCELERATION_DEPTH}) AS moves",
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimise the combined residual norm, given the residuals' Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-12 * np.eye(len(norms)), 1 / norms) / norms
    return weights / weights.sum()


def rate_teams(
    totals: DataFrame, tolerance: float = 1e-8, max_iterations: int = 200
) -> Ratings:
    """Fit ratings to team totals, iterating until no log defence rating changes by more than ``tolerance``.

    Plain fixed-point iteration converges slowly, because raising a league's attack ratings and lowering its defence
    ratings barely changes the fit. Anderson acceleration mixes recent results and needs a fifth of the iterations.
    Ratings stay distributed; only the residuals' maximum and inner products reach the driver. All joins use a
    shuffle, since broadcasting would collect the teams or edges again several times per iteration.
    """
    matchups = materialize(_aggregate_matchups(totals))
    base = _mean_goals(matchups)
    edges = materialize(_build_opponent_edges(matchups, base))
    team_stats = edges.groupBy("team").agg(
        *(F.sum(name).alias(name) for name in ("matches", "scored", "conceded"))
    )
    empty = F.array().cast("array<double>")
    estimate = team_stats.select(
        "team", F.lit(1.0).alias("rating"), empty.alias("results"), empty.alias("moves")
    )
    gram_matrix = np.empty((0, 0))
    iterations = 0
    converged = False
    while not converged and iterations < max_iterations:
        history = materialize(_run_iteration(edges, estimate))
        iterations += 1
        depth = min(iterations, _ACCELERATION_DEPTH)
        max_residual, *inner_products = history.selectExpr(
            "max(abs(moves[0]))",
            *(f"sum(moves[0] * moves[{lag}])" for lag in range(depth)),
        ).first()
        converged = (max_residual or 0.0) <= tolerance
        weights = [1.0]
        if not converged:
            gram_matrix = np.pad(gram_matrix, (1, 0))[:depth, :depth]
            gram_matrix[0, :] = gram_matrix[:, 0] = inner_products
            weights = _solve_mixing_weights(gram_matrix).tolist()
        weighted_sum = " + ".join(
            f"double('{weight!r}') * results[{lag}]"
            for lag, weight in enumerate(weights)
        )
        estimate = history.withColumn("rating", F.exp(F.expr(weighted_sum)))
    attacks = _solve_ratings(edges, estimate, "scored").withColumnRenamed(
        "rating", "attack"
    )
    defences = estimate.selectExpr("team", "rating AS defence")
    teams = team_stats.join(attacks.hint("shuffle_hash"), "team").join(
        defences.hint("shuffle_hash"), "team"
    )
    return Ratings(materialize(teams), base, iterations, converged)
