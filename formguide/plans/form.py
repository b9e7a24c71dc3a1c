"""Team form features: recent goals, expected goals, results and pressing metrics.

Results and pressing metrics come from the league history, which has no match id, so they are joined
to a team's ranked matches by calendar date. A match without them still occupies its position in the
form window; it is never skipped in favour of an older match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from formguide.functions.numbers import sum_or_zero
from formguide.operators.joins import lookup_join
from formguide.operators.ordering import (
    top_n_per_group,
    greatest_per_key,
    with_lookahead_columns,
)
from formguide.plans.totals import latest_first, team_totals
from formguide.schemas import (
    FEATURES,
    FORM_FEATURES,
    LAGS,
    LEAGUE_METRICS,
    OPPONENT_PRESSING_COLUMNS,
    PRESSING_COLUMNS,
    RATES,
)
from formguide.sources.scratch import materialize

# Rolling window size for rates. Always used as the denominator, even for teams with fewer matches.
FORM_MATCHES = 5
LAGGED_MEASURES = ("goals", "xg")


def get_daily_league_values(
    table_history: DataFrame, keys: Sequence[str] = ("league", "team")
) -> DataFrame:
    """Return the league metrics per team and match_date, with the number of distinct rows as ``variants``.

    Duplicate rows count once. Conflicting rows cannot be disambiguated by date, so they yield nulls.
    """
    group_keys = [*keys, "match_date"]
    variants = (
        table_history.filter(F.col("team").isNotNull())
        .select(*keys, F.to_date("kickoff").alias("match_date"), *LEAGUE_METRICS)
        .distinct()
    )
    consistent_metrics = (
        F.expr(f"if(count(*) = 1, max({name}), NULL) AS {name}")
        for name in LEAGUE_METRICS
    )
    return variants.groupBy(*group_keys).agg(
        F.count("*").alias("variants"), *consistent_metrics
    )


def find_conflicting_days(daily_values: DataFrame) -> DataFrame:
    """Return team dates with conflicting league rows, whose metrics do not contribute to form."""
    return daily_values.filter(
        (F.col("variants") > 1) & F.col("match_date").isNotNull()
    ).drop(*LEAGUE_METRICS)


def expand_per_league(team_rows: DataFrame, league_rows: DataFrame) -> DataFrame:
    """Replicate each row for every league its team has ever played in."""
    return lookup_join(
        team_rows, league_rows.select("league", "team").distinct(), ["team"], "inner"
    )


def with_league_values(ranked_totals: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Replicate all of a team's matches for each of its leagues and left join that league's metrics."""
    matches = expand_per_league(ranked_totals, daily_values)
    return lookup_join(matches, daily_values, ["league", "team", "match_date"]).fillna(
        {"variants": 0}
    )


def with_pre_match_form(
    league_matches: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Add pre-match lag features and rolling rates, and lag the pressing metrics by one match."""

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1, window_size)
        return {
            **{
                name: F.lead(measure, lag).over(window)
                for name, (measure, lag) in LAGS.items()
            },
            **{
                rate: F.coalesce(F.sum(flag).over(frame), F.lit(0)) / window_size
                for rate, flag in RATES.items()
            },
            **{name: F.lead(name).over(window) for name in PRESSING_COLUMNS},
        }

    max_lag = max(window_size, *(lag for _, lag in LAGS.values()))
    return with_lookahead_columns(
        league_matches, ["league", "team"], "match_rank", max_lag, build_form_columns
    )


def as_opponent(team_form: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``extra_cols`` plus the team and its pressing metrics, renamed to the opponent columns."""
    renamed = (
        F.col(old).alias(new)
        for old, new in zip(PRESSING_COLUMNS, OPPONENT_PRESSING_COLUMNS, strict=True)
    )
    return team_form.select(*extra_cols, F.col("team").alias("opponent"), *renamed)


def compute_current_form(
    match_history: DataFrame, table_history: DataFrame
) -> DataFrame:
    """Compute each team's form going into its next match, using metrics from any league."""
    totals = materialize(team_totals(match_history, LAGGED_MEASURES))
    recent_matches = top_n_per_group(
        totals, ["team"], latest_first(), FORM_MATCHES, "match_rank"
    )

    def get_value_at_rank(name: str, rank: int) -> Column:
        return F.expr(f"max({name}) FILTER (WHERE match_rank = {rank})")

    form = (
        recent_matches.join(
            get_daily_league_values(table_history, ["team"]),
            ["team", "match_date"],
            "left",
        )
        .groupBy("team")
        .agg(
            get_value_at_rank("match_date", 1).alias("last_match_date"),
            *(
                get_value_at_rank(measure, lag).alias(name)
                for name, (measure, lag) in LAGS.items()
            ),
            *(
                (sum_or_zero(flag) / FORM_MATCHES).alias(rate)
                for rate, flag in RATES.items()
            ),
            *(get_value_at_rank(name, 1).alias(name) for name in PRESSING_COLUMNS),
        )
    )
    return totals.groupBy("team").agg(F.count("*").alias("matches")).join(form, "team")


def get_latest_announcements(announcements: DataFrame) -> DataFrame:
    """Deduplicate announcements by match, keeping the latest kickoff since postponed matches are announced again."""
    latest = greatest_per_key(
        announcements, ["match_id"], ["kickoff", "home_team", "away_team", "league"]
    )
    return latest.select(*announcements.columns)


def build_upcoming_features(
    announcements: DataFrame, team_form: DataFrame
) -> DataFrame:
    """Build the model features for both sides of each announced match."""
    sides = get_latest_announcements(announcements).selectExpr(
        "match_id",
        "league",
        "kickoff",
        "stack(2, 'h', home_team, away_team, 'a', away_team, home_team) AS (h_a, team, opponent)",
    )
    team_form = materialize(team_form.select("team", *FORM_FEATURES))
    team_features = lookup_join(sides, team_form, ["team"]).fillna(0.0, list(RATES))
    all_features = lookup_join(team_features, as_opponent(team_form), ["opponent"])
    return all_features.select(
        "match_id", "league", "kickoff", "team", "opponent", *FEATURES
    )
