"""Match outcome probabilities, modelling each team's goals as an independent Poisson variable."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected goals above this threshold indicate bad data.
MAX_EXPECTED_GOALS = 100


def _outcome_accumulator(
    team_pmf: Column,
    opponent_pmf: Column,
    opponent_cdf: Column,
    win: Column,
    draw: Column,
) -> Column:
    fields = {
        "own": team_pmf,
        "other": opponent_pmf,
        "other_fewer": opponent_cdf,
        "win": win,
        "draw": draw,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def outcome_probabilities(team_mean: Column, opponent_mean: Column) -> Column:
    """Return a struct of a team's ``win`` and ``draw`` probabilities, or null unless both means are in range.

    The sum covers enough goal counts that the truncated tail is well below floating-point precision.
    """

    def accumulate_outcomes(acc: Column, goals: Column) -> Column:
        team_pmf = acc["own"]
        opponent_pmf = acc["other"]
        opponent_cdf = acc["other_fewer"]
        win = acc["win"] + team_pmf * opponent_cdf
        draw = acc["draw"] + team_pmf * opponent_pmf
        return _outcome_accumulator(
            team_pmf * team_mean / goals,
            opponent_pmf * opponent_mean / goals,
            opponent_cdf + opponent_pmf,
            win,
            draw,
        )

    initial_acc = _outcome_accumulator(
        F.exp(-team_mean), F.exp(-opponent_mean), *[F.lit(0.0)] * 3
    )
    goal_counts = F.sequence(F.lit(1), (3 * team_mean + 20).cast("int"))
    probabilities = F.aggregate(
        goal_counts,
        initial_acc,
        accumulate_outcomes,
        lambda acc: acc.dropFields("own", "other", "other_fewer"),
    )
    return F.when(
        team_mean.between(0, MAX_EXPECTED_GOALS)
        & opponent_mean.between(0, MAX_EXPECTED_GOALS),
        probabilities,
    )
