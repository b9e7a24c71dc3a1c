"""Tests for record linkage between league rows and matches, using synthetic clubs and scores."""

from datetime import datetime

from formguide.plans.linking import with_match_ids
from formguide.schemas import MATCH_HISTORY, TABLE_HISTORY
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import entry, make_dataframe


def test_ranks_by_score_then_date_and_links_only_unique_mutual_best_matches(spread_out):
    rosters = [
        entry(1, " E\u0301TOILE", "h", day=1, goals=1.0),
        entry(1, "Birch", "a", day=1, own_goals=1.0),
        entry(2, "Ash", "h", day=10, goals=1.0),
        entry(3, "Ash", "h", day=11, goals=3.0),
        *(entry(match_id, "Ash", "a", day=20) for match_id in (4, 5)),
        entry(6, "Cedar", "h", day=25),
    ]
    cases = [
        *[("Étoile", "h", 2, 2, 0, "linked", 1)] * 2,
        ("Birch", "a", 1, None, None, "linked", 1),
        ("Birch", "a", 2, 5, 5, "ambiguous", None),
        ("Birch", "a", 3, 0, 2, "unmatched", None),
        ("Ash", "h", 10, 3, 0, "linked", 3),
        ("Ash", "a", 20, 0, 0, "ambiguous", None),
        ("Cedar", "h", 24, 0, 0, "ambiguous", None),
        ("Cedar", "h", 26, 0, 0, "ambiguous", None),
        (None, "h", 25, 0, 0, "unmatched", None),
    ]
    columns = "team", "h_a", "kickoff", "scored", "missed"
    cases = [
        (team, side, datetime(2021, 8, day, 23), *rest)
        for team, side, day, *rest in cases
    ]
    league_df = make_dataframe(
        spread_out, "table_history", [dict(zip(columns, case)) for case in cases]
    )
    linked_df = with_match_ids(
        league_df, make_dataframe(spread_out, "match_history", rosters)
    )
    assert_same_rows(linked_df.select(*columns, "status", "match_id"), cases)


def test_links_skewed_team_and_date_key_without_join_explosion(spark):
    clubs_df = spark.range(100_000).selectExpr(
        "id", "'Academy' AS team", "'h' AS h_a", "date'2021-08-01' AS day"
    )
    league_df = clubs_df.selectExpr(
        "*", "id AS team_id", "timestamp_ntz'2021-08-01' AS kickoff", "0 AS missed"
    )
    league_df = league_df.selectExpr("*", "int(least(id, 500)) AS scored").to(
        TABLE_HISTORY
    )
    rosters_df = clubs_df.selectExpr(
        "*", "id AS match_id", "day AS match_date", "least(id, 500) AS goals"
    ).to(MATCH_HISTORY)
    result_df = with_match_ids(league_df, rosters_df).selectExpr(
        "status", "match_id = team_id AS right"
    )
    assert collect_tuples(result_df.groupBy("status", "right").count()) == [
        ("ambiguous", None, 99_500),
        ("linked", True, 500),
    ]
