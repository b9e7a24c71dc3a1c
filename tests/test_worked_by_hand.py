"""Tests for reports and models on small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime
from hashlib import md5
from math import exp, nan

import numpy as np
import pytest

from formguide.models import knn
from formguide.models.splits import with_folds
from formguide.plans import audits, lineups, profiles, standings
from formguide.plans.lookups import Lookup, build_fixture_lookups
from formguide.queries import pages
from formguide.schemas import FEATURES, MEASURES
from formguide.site import BASE_URL
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    entry,
    make_dataframe,
    league_page,
    make_model_dataframe,
    page,
    write_file,
)

SEASON = {"league": "EPL", "season": "2021"}


def result(team, day=1, **columns):
    """Build a ``table_history`` row for a match in August 2021."""
    return {
        **SEASON,
        "team": team,
        "team_id": ord(team[0]),
        "kickoff": datetime(2021, 8, day, 15),
        **columns,
    }


def make_2d_model_rows(spark, points, labels):
    """Build a model DataFrame from 2D points, padding the remaining features with zeros."""
    return make_model_dataframe(
        spark, np.pad(np.array(points, float), ((0, 0), (0, len(FEATURES) - 2))), labels
    )


def test_folds_are_assigned_round_robin_within_each_label(spark):
    df = make_2d_model_rows(spark, [(0, 0)] * 8, [1, 0, 1, 1, 7, 1, 0, 1]).repartition(
        3
    )
    assert [
        fold for _, fold in collect_tuples(with_folds(df, 3), "row_id", "fold")
    ] == [0, 0, 1, 2, 0, 0, 1, 1]


def test_knn_grid_search_scores_each_distance_metric_and_k(spark):
    # Rows 0 and 1 form one fold and rows 2 and 3 the other. Only Manhattan distance ranks row 2 ahead of row 3 for row 0.
    scores_df = knn.search_hyperparameters(
        make_2d_model_rows(spark, [(0, 0), (3, 4), (3, 0), (2, 2)], [0, 1, 0, 1]),
        max_k=2,
    )
    assert collect_tuples(scores_df, "k", "p", "correct", "mean_accuracy", "best") == [
        (1, 1, 4, 1.0, True),
        (1, 2, 3, 0.75, False),
        (2, 1, 2, 0.5, False),
        (2, 2, 2, 0.5, False),
    ]


def test_calibration_groups_predictions_by_vote_count(spark):
    rows = [
        (3, [0.0] * 4, 1.0, 1.0),
        (3, [0.0] * 4, 1.0, 3.0),
        (4, [0.0] * 4, 0.0, 0.0),
    ]
    predictions_df = spark.createDataFrame(
        rows, ["votes", "neighbour_labels", "knn_goal_pred", "goals"]
    )
    assert collect_tuples(knn.compute_calibration(predictions_df)) == [
        (3, 2, 0.75, 0.5, 2.0),
        (4, 1, 1.0, 1.0, 0.0),
    ]


def test_histograms_keep_empty_bins_and_expand_range_of_constant_column(spark):
    # The quartiles of x are 1 and 3, so the maximum bin width is 2 * 2 / 8^(1/3) = 2.
    df = spark.createDataFrame(
        [(x, 5.0) for x in (0.0, 1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 7.0)], ["x", "same"]
    )
    assert sorted(
        collect_tuples(profiles.compute_histograms(df), "column_name", "lo", "hi", "n")
    ) == [
        ("same", 4.5, 5.0, 0),
        ("same", 5.0, 5.5, 8),
        ("x", 0.0, 1.75, 3),
        ("x", 1.75, 3.5, 4),
        ("x", 3.5, 5.25, 0),
        ("x", 5.25, 7.0, 1),
    ]


def test_drift_is_normalized_by_overall_standard_deviation(spark):
    df = spark.createDataFrame(
        [("2020", 1.0), ("2020", 1.0), ("2021", 5.0), ("2021", 5.0)], ["year", "x"]
    )
    assert_same_rows(
        profiles.compute_drift(df, "year"),
        [("x", "2020", 2, 1.0, -1.0, 0.5), ("x", "2021", 2, 5.0, 1.0, 0.5)],
    )


def test_tied_teams_share_rank(spark):
    win = {"wins": 1, "scored": 2, "missed": 0}
    narrow_win = {"wins": 1, "scored": 3, "missed": 2}
    rows = [
        *[result("Ash", **win)] * 2,
        result("Birch", **win),
        result("Cedar", **narrow_win),
        result("Elm", draws=1),
    ]
    rows += [result("Elm", 2), result("Yew", team_id=None)]
    standings_df = standings.build_league_tables(
        make_dataframe(spark, "table_history", rows)
    )
    expected = [
        ("Ash", 1, 3, 1),
        ("Birch", 1, 3, 1),
        ("Cedar", 1, 3, 3),
        ("Elm", 2, 1, 4),
    ]
    assert collect_tuples(standings_df, "team", "played", "points", "place") == expected


def test_top_scorers_include_ties_at_cutoff(spark):
    player_stats = [
        (1, 4, 180),
        (1, 4, 180),
        (1, 1, 45),
        (2, 3, None),
        (3, 3, 90),
        (4, 2, 90),
        (None, 9, 90),
        (5, None, 90),
    ]
    rows = [
        dict(zip(("player_id", "goals", "minutes_played"), stats), **SEASON)
        for stats in player_stats
    ]
    top_scorers_df = standings.get_top_scorers(
        make_dataframe(spark, "player_history", rows), places=2
    )
    expected = [(1, 1, 5, 2.0), (2, 2, 3, None), (3, 2, 3, 3.0)]
    assert (
        collect_tuples(top_scorers_df, "player_id", "place", "goals", "goals_per_90")
        == expected
    )


def test_expected_points_account_for_every_match(spark):
    # When the opponent's xG is zero, a team wins if it scores and draws otherwise.
    rows = [
        result("Ash", day, wins=1, draws=0, xg=xg, xga=0.0)
        for day, xg in enumerate([1.0, 500.0, nan, None], 1)
    ]
    points_df = standings.compute_expected_points(
        make_dataframe(spark, "table_history", [*rows, result("Elm", xg=1.0, xga=1.0)])
    )
    expected = [
        ("Ash", 1, 3, 3 - 2 * exp(-1), 3, 9, 2 * exp(-1)),
        ("Elm", 0, 0, 0.0, 1, 0, 0.0),
    ]
    assert_same_rows(points_df.drop("league", "season", "team_id"), expected)


def test_match_audit_reports_each_fault(spark):
    def make_roster_entry(match_id, team, h_a, day, **columns):
        return entry(match_id, team, h_a, day, **dict.fromkeys(MEASURES, 0.0) | columns)

    rows = [
        *(make_roster_entry(1, "Ash", "h", 1), make_roster_entry(1, "Birch", "a", 1)),
        *[make_roster_entry(2, "Ash", "h", 2, roster_id=7)] * 2,
        *(
            make_roster_entry(3, "Ash", "h", 2, xg=nan),
            make_roster_entry(3, "", "a", 3),
            make_roster_entry(3, "", None, 3),
        ),
    ]
    assert collect_tuples(
        audits.find_match_faults(make_dataframe(spark, "match_history", rows))
    ) == [
        *(
            (2, fault, 2)
            for fault in ("missing_side", "repeated_entry", "same_day", "team_count")
        ),
        *(
            (3, fault, 3)
            for fault in (
                "empty_team",
                "missing_measure",
                "same_day",
                "several_dates",
                "unknown_side",
            )
        ),
    ]


def test_own_goals_explain_some_label_mismatches(spark):
    rosters = [
        entry(1, "Ash", "h", goals=1.0),
        entry(1, "Birch", "a", own_goals=1.0),
        entry(2, "Elm", "h", goals=9.0),
    ]
    official_scores = [("Ash", 2), ("Ash", None), ("Birch", 1), ("Elm", 0), ("Elm", 1)]
    league_rows = [result(team, scored=goals) for team, goals in official_scores]
    mismatches_df = audits.find_label_mismatches(
        make_dataframe(spark, "match_history", rosters),
        make_dataframe(spark, "table_history", league_rows),
    )
    expected = [("Ash", 1.0, 2, 1.0, True), ("Birch", 0.0, 1, 0.0, False)]
    assert (
        collect_tuples(
            mismatches_df, "team", "goals", "scored", "opponent_own_goals", "explained"
        )
        == expected
    )


def test_detects_inconsistent_home_and_away_league_rows(spark):
    rosters = [
        entry(day, team, side, day)
        for day in (1, 2, 3)
        for team, side in (("Ash", "h"), ("Birch", "a"))
    ]
    rows = [result("Ash", day, wins=1, ppda_att=100) for day in (1, 2, 3)]
    rows += [
        result("Birch", 1, loses=1),
        result("Birch", 2, loses=0),
        result("Birch", 3, ppda_allowed_att=99),
    ]
    mismatches_df = audits.find_mirror_mismatches(
        make_dataframe(spark, "match_history", rosters),
        make_dataframe(spark, "table_history", rows),
    )
    assert collect_tuples(
        mismatches_df, "match_id", "results_differ", "pressing_differs"
    ) == [(2, True, False), (3, False, True)]


def test_player_reconciliation_uses_august_to_july_season(spark):
    season_totals = [
        {**SEASON, "player_id": player_id, "games": 1, "goals": 1}
        for player_id in (1, 1, 2, 3, 4, None)
    ]
    appearances = [
        (1, date(2022, 7, 31), 1.0),
        (2, date(2021, 7, 31), 1.0),
        (4, date(2021, 8, 1), nan),
    ]
    appearances += [(3, date(2021, 8, 1), 0.5)] * 2
    rosters = [
        entry(1, "Ash", "h", player_id=player_id, match_date=day, goals=goals)
        for player_id, day, goals in appearances
    ]
    reconciled_df = audits.reconcile_players(
        make_dataframe(spark, "player_history", season_totals),
        make_dataframe(spark, "match_history", rosters),
    )
    assert collect_tuples(reconciled_df, "player_id", "status") == [
        (1, "ok"),
        (2, "missing"),
        (3, "extra"),
        (4, "goals_differ"),
    ]


def test_field_profile_counts_missing_null_and_numeric_values(spark, tmp_path):
    players = [
        {"goals": "1", "xG": 0.5},
        {"goals": "n/a", "xg": {"a": 1}},
        {"goals": None},
    ]
    write_file(tmp_path, "raw_pages", [league_page("EPL/2021", [], players)])
    profile_df = pages.payload_field_census(spark, str(tmp_path)).drop("marker")
    assert collect_tuples(profile_df) == [
        ("goals", 3, 0, 1, 1),
        ("xG", 1, 2, 0, 1),
        ("xg", 1, 2, 0, 0),
    ]


def test_parses_payload_of_21_million_characters(spark, tmp_path):
    write_file(
        tmp_path,
        "raw_pages",
        [league_page("EPL/2021", [], [{"player_name": "a" * 21_000_000}])],
    )
    assert collect_tuples(pages.page_payloads(spark, str(tmp_path)), "status") == [
        ("ok",),
        ("ok",),
    ]


def test_sitemap_parsing_skips_comments_and_unescapes_urls(spark, tmp_path):
    xml = f"<!-- <loc>{BASE_URL}/match/1</loc> --><loc>{BASE_URL}/match&#47;2</loc>"
    write_file(tmp_path, "raw_pages", [page("sitemap.xml", xml)])
    assert collect_tuples(pages.sitemap_match_ids(spark, str(tmp_path))) == [(2, 1)]


def test_lookup_offset_is_relative_to_each_teams_recency_rank(spark):
    # Match 3 is Ash's most recent match, but Birch has played since.
    team_matches = [
        (1, "Ash", 0.1),
        (2, "Birch", 0.2),
        (3, "Ash", 0.3),
        (3, "Birch", 0.4),
    ]
    team_matches += [(4, "Birch", 0.5), (4, "Guest", 0.6)]
    rosters_df = make_dataframe(
        spark,
        "match_history",
        [entry(day, team, "h", day, xg=xg) for day, team, xg in team_matches],
    )
    duplicate_rows = [result("Ash", 1, missed=7)] * 2
    conflicting_rows = [result("Birch", 2, missed=1), result("Birch", 2)]
    results_df = make_dataframe(
        spark, "table_history", duplicate_rows + conflicting_rows
    )
    lookups = [
        Lookup("totals", "xg", 2),
        Lookup("totals", "xg", 1, True),
        Lookup("league", "missed", 1, True),
    ]
    assert collect_tuples(
        build_fixture_lookups(rosters_df, results_df, "EPL", lookups)
        .filter("match_id > 2")
        .drop("match_date")
    ) == [
        (3, "Ash", "Birch", 1, None, 0.2, None),
        (3, "Birch", "Ash", 2, None, 0.1, 7),
        (4, "Birch", "Guest", 1, 0.2, None, None),
        (4, "Guest", "Birch", None, None, 0.4, None),
    ]
    with pytest.raises(ValueError, match="column"):
        Lookup("totals", "missed", 1)


def test_lineup_form_tracks_players_across_teams_and_excludes_same_day_matches(spark):
    prior_entries = [
        entry(match_id, "Elm", "h", max(match_id, 2), player_id=1, goals=2.0**match_id)
        for match_id in range(1, 7)
    ]
    appearances = [(8, 1), (9, 1), (9, 2), (9, None)]
    same_day_entries = [
        entry(match_id, "Ash", "h", 9, player_id=player_id, goals=nan)
        for match_id, player_id in appearances
    ]
    form_df = lineups.compute_lineup_form(
        make_dataframe(spark, "match_history", prior_entries + same_day_entries)
    ).filter("team = 'Ash'")
    mean_goals = (64 + 32 + 16 + 8 + 2) / 5
    assert collect_tuples(
        form_df, "match_id", "players", "newcomers", "form_goals"
    ) == [(8, 1, 0, mean_goals), (9, 2, 1, mean_goals)]
