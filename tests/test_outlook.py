"""Tests comparing season forecasts with exact distributions and scoring odds against synthetic results."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from formguide.jobs import forecast
from formguide.models import outlook, ratings
from tests.compare import assert_same_rows, stored, collect_tuples
from tests.samples import (
    entry,
    make_dataframe,
    match_page,
    rosters,
    sitemap,
    write_file,
)

ODDS_SCHEMA = "league string, home_team string, away_team string, home_chance double, draw_chance double, away_chance double"


def test_quantiles_match_exact_points_distribution(spark):
    rng = np.random.default_rng(0)
    probabilities = {
        f"{size} matches": rng.dirichlet([2, 1, 2], size).tolist()
        for size in (1, 2, 38, 3000)
    }
    probabilities |= {
        "sure": [[1.0, 0.0, 0.0]] * 200,
        "no draws": [[0.5, 0.0, 0.5]] * 500,
    }
    rows = [
        ("EPL", team, None, *match)
        for team, matches in probabilities.items()
        for match in matches[::2]
    ]
    rows += [
        ("EPL", None, team, *match[::-1])
        for team, matches in probabilities.items()
        for match in matches[1::2]
    ]
    rows += [
        ("EPL", "sure", "sure", 0.2, 0.3, 0.5),
        ("EPL", "sure", "unpriced", None, None, None),
    ]
    forecasts = outlook.forecast_points(
        spark.createDataFrame(rows, ODDS_SCHEMA)
    ).collect()
    assert {row.team: row.matches for row in forecasts} == {
        team: len(matches) for team, matches in probabilities.items()
    }
    for row in forecasts:
        exact_pmf = np.ones(1)
        for win, draw, loss in probabilities[row.team]:
            exact_pmf = np.convolve(exact_pmf, [loss, draw, 0, win])
        assert row.projected_points == pytest.approx(
            exact_pmf @ np.arange(len(exact_pmf))
        )
        tolerance = 0.015 if row.matches > 100 else 1e-9
        for name, quantile in outlook.QUANTILES.items():
            assert (
                exact_pmf[: row[name]].sum() - tolerance
                <= quantile
                <= exact_pmf[: row[name] + 1].sum() + tolerance
            )


def test_scorecard_update_is_idempotent_and_odds_require_converged_ratings(
    spark, store, tmp_path
):
    write_file(
        tmp_path,
        "match_history",
        [entry(1, "Ash", "h", goals=2.0), entry(1, "Birch", "a", goals=0.0)],
    )
    store.start_from(str(tmp_path), "match_history")
    fetched_pages = [match_page(1), match_page(2, rosters(1, 1, own_goals="1"))]
    fetched_pages += [match_page(3, away="Ash"), match_page(4, away="New")]
    pages_df = make_dataframe(spark, "raw_pages", [sitemap(1, 2, 3, 4), *fetched_pages])
    # Expected goals are 2 for home teams and 0 for away teams, so the only possible draw is 0-0.
    p_draw = float(np.exp(-2))
    expected = [
        (
            2,
            2.0,
            2.0,
            "draw",
            True,
            1 - p_draw,
            p_draw,
            0.0,
            p_draw,
            2 * (1 - p_draw) ** 2,
        ),
        (
            4,
            1.0,
            0.0,
            "home",
            False,
            1 - p_draw,
            p_draw,
            0.0,
            1 - p_draw,
            2 * p_draw**2,
        ),
    ]
    for _ in range(2):
        scorecard_df = forecast.update_odds_scorecard(pages_df, store)
        stored_df = store.table(
            "odds_scorecard", scorecard_df.schema, key=("match_id",)
        ).read()
        assert_same_rows(
            stored_df.drop("match_date", "home_team", "away_team"), expected
        )
    assert_same_rows(
        stored(store, "reports/odds_scores"), [((1 - p_draw) ** 2 + p_draw**2, 1)]
    )
    assert collect_tuples(store.history("match_history").read(), "match_id") == [
        (1,),
        (1,),
    ]

    unconverged_ratings = replace(forecast.rate_teams(store), converged=False)
    with patch.object(
        ratings, "rate_teams", return_value=unconverged_ratings
    ), pytest.raises(ArithmeticError):
        forecast.publish_odds(make_dataframe(spark, "upcoming_fixtures", []), store)
