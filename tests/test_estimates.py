"""Tests that approximate and iterative algorithms stay within their documented error bounds."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formguide.jobs import forecast
from formguide.models import ratings
from formguide.plans import profiles, totals
from formguide.queries.features_sql import TEAM_MATCH_TOTALS
from formguide.sources.store import Store
from tests.compare import assert_same_rows, connect_duckdb, stored, collect_tuples
from tests.samples import entry, make_dataframe, write_file
from tests.traffic import traffic


@pytest.fixture(scope="module")
def columns():
    rng, num_rows = np.random.default_rng(0), 30_000
    return {
        "smooth": rng.normal(size=num_rows),
        "two_values": rng.integers(0, 2, num_rows) / 1,
        "long_tail": rng.lognormal(0, 2, num_rows),
        "far_outlier": np.append(rng.random(num_rows - 1), 1e6),
        "large_ids": 5e9 + rng.permutation(num_rows),
        "constant": np.full(num_rows, 0.1),
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, columns):
    estimates = collect_tuples(
        profiles.approx_quantiles(spark.createDataFrame(pa.table(columns)))
    )
    assert len(estimates) == len(columns) * len(profiles.PERCENTILES)
    for name, percent, num_rows, estimate in estimates:
        ranks = 1 + np.flatnonzero(np.sort(columns[name]) == estimate)
        assert (
            num_rows == len(columns[name])
            and np.abs(ranks - num_rows * percent / 100).min() <= 0.001 * num_rows + 1
        )


def test_approx_density_error_is_within_one_percent_of_peak(spark, columns):
    curves = profiles.approx_densities(
        spark.createDataFrame(pa.table(columns))
    ).toPandas()
    assert set(curves.column_name) == set(columns) - {"constant"}
    for name, curve in curves.groupby("column_name"):
        values = columns[name]
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(
            -(((curve.x.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2
        )
        exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert (
            len(curve) == 200
            and np.abs(curve.density - exact).max() <= 0.01 * exact.max()
        )


@pytest.fixture(scope="module")
def rated(spark, odd_tables, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("ratings"))).start_from(
        odd_tables, "match_history"
    )
    return forecast.rate_teams(store), store


def test_ratings_balance_expected_and_observed_goals_per_team(rated, odd_tables):
    fit, store = rated
    with connect_duckdb(odd_tables) as connection:
        sides = connection.sql(
            f"""WITH sides AS (FROM ({TEAM_MATCH_TOTALS}) QUALIFY count(*) OVER (PARTITION BY match_id) = 2)
                SELECT own.team, other.team AS opponent, own.goals, avg(own.goals) OVER (PARTITION BY own.h_a) AS base
                FROM sides AS own JOIN sides AS other USING (match_id)
                WHERE own.team <> other.team AND own.h_a || other.h_a IN ('ha', 'ah')"""
        ).df()
    teams = fit.teams.toPandas().set_index("team").sort_index()
    sides["expected"] = (
        sides.base * sides.team.map(teams.attack) * sides.opponent.map(teams.defence)
    )
    for group_key, rating, goals in (
        ("team", teams.attack, teams.scored),
        ("opponent", teams.defence, teams.conceded),
    ):
        grouped = sides.groupby(group_key)
        assert (
            grouped.size().to_dict() == teams.matches.to_dict()
            and grouped.goals.sum().to_dict() == goals.to_dict()
        )
        assert list(grouped.expected.sum() + 10 * rating) == pytest.approx(
            list(goals + 10), rel=1e-7
        )
    assert collect_tuples(stored(store, "reports/rating_fit")) == [
        (fit.iterations, True)
    ]


def test_fit_reports_non_convergence_at_max_iterations(spark):
    match_df = make_dataframe(
        spark,
        "match_history",
        [entry(1, "Ash", "h", goals=9.0), entry(1, "Elm", "a", goals=0.0)],
    )
    return_match_df = match_df.withColumns(
        {"match_id": F.lit(2), "h_a": F.translate("h_a", "ha", "ah")}
    )
    assert not ratings.rate_teams(
        totals.team_totals(match_df.union(return_match_df)), max_iterations=1
    ).converged


def test_fit_uses_no_broadcasts(spark):
    rows = [
        (1, "Ash", "h", 9.0),
        (1, "Elm", "a", 0.0),
        (2, "Elm", "h", 1.0),
        (2, "Ash", "a", 4.0),
    ]
    with traffic(spark) as metrics:
        fit = ratings.rate_teams(
            spark.createDataFrame(rows, ["match_id", "team", "h_a", "goals"]),
            max_iterations=2,
        )
    assert (fit.iterations, metrics.broadcasts) == (2, 0) and metrics.shuffled_rows > 0


def test_odds_are_derived_from_ratings(spark, rated):
    fit, _ = rated
    home, away = fit.teams.orderBy("team").take(2)
    matches = [
        {"match_id": 1, "home_team": home.team, "away_team": away.team},
        {"match_id": 2, "home_team": "Sapling"},
    ]
    known, unknown = (
        fit.odds(make_dataframe(spark, "upcoming_fixtures", matches))
        .orderBy("match_id")
        .collect()
    )
    assert known.rated and known.home_xg == pytest.approx(
        fit.base["home"] * home.attack * away.defence
    )
    assert known.away_xg == pytest.approx(fit.base["away"] * away.attack * home.defence)
    assert (known.home_chance > known.away_chance) == (known.home_xg > known.away_xg)
    assert not unknown.rated and (unknown.home_xg, unknown.away_xg) == (
        fit.base["home"],
        fit.base["away"],
    )


def test_odds_are_published_once_per_match(spark, store, tmp_path):
    write_file(
        tmp_path,
        "match_history",
        [entry(1, "Ash", "h", goals=2.0), entry(1, "Elm", "a", goals=0.0)],
    )
    fixtures_df = make_dataframe(
        spark,
        "upcoming_fixtures",
        [{"match_id": 5, "home_team": "Elm", "away_team": "Ash"}] * 2,
    )
    odds_df = forecast.publish_odds(
        fixtures_df, store.start_from(str(tmp_path), "match_history")
    )
    actual_df = odds_df.select(
        "likeliest_score", "home_chance", "draw_chance", "away_chance"
    )
    assert_same_rows(actual_df, [("2-0", 1 - np.exp(-2), np.exp(-2), 0.0)])
    assert_same_rows(stored(store, "published_odds"), odds_df)
