"""Tests for converting undeclared payload fields to typed columns, using synthetic pages and fields."""

import pytest
from pyspark.sql import functions as F

from formguide.jobs.typed_history import (
    list_added_fields,
    read_typed_history,
    write_typed_history,
)
from formguide.plans import typed_fields
from tests.compare import collect_tuples
from tests.samples import club, make_dataframe, league_page, match_page, rosters

PRESSING = {"att": 1, "def": 2, "zone": "7", "allowed_att": 0.5}
PAGES = [
    league_page(
        "EPL/2020",
        [club(1, "Ash", 1)],
        [{"id": 1, "npxG": 1, "big": 2**63, "code": "07", "none": None}],
    ),
    league_page(
        "EPL/2021",
        [club(1, "Ash", 1, deep="4", Deep=5, ppda=PRESSING, season=[1, "a"])],
        [{"id": 2, "npxG": "0.5", "big": 1, "code": 7, "ppda": {"att": 1}}],
    ),
    match_page(1),
    match_page(2, rosters(XG="1e2", **{"a.b `c`": True, "": " x "})),
]


def test_new_field_becomes_typed_column_with_nulls_in_other_seasons(spark, store):
    write_typed_history(make_dataframe(spark, "raw_pages", PAGES), store)
    assert collect_tuples(list_added_fields(store)) == [
        ("match_history", "", "_", "string"),
        ("match_history", "XG", "XG_2", "double"),
        ("match_history", "a.b `c`", "a_b__c_", "string"),
        ("player_history", "big", "big", "double"),
        ("player_history", "code", "code", "string"),
        ("player_history", "none", "none", "bigint"),
        ("player_history", "npxG", "npxG", "double"),
        ("player_history", "ppda", "ppda", "string"),
        ("table_history", "Deep", "Deep", "bigint"),
        ("table_history", "deep", "deep_2", "bigint"),
        ("table_history", "ppda_allowed_att", "ppda_allowed_att_2", "double"),
        ("table_history", "ppda_zone", "ppda_zone", "bigint"),
        ("table_history", "season", "season_2", "string"),
    ]
    columns = (
        "season",
        "Deep",
        "deep_2",
        "ppda_zone",
        "ppda_allowed_att",
        "ppda_allowed_att_2",
        "season_2",
    )
    assert collect_tuples(read_typed_history(store, "table_history"), *columns) == [
        ("2020", None, None, None, 200, None, None),
        ("2021", 5, 4, 7, 200, 0.5, '[1,"a"]'),
    ]
    players = collect_tuples(
        read_typed_history(store, "player_history"), "player_id", "npxG", "code", "ppda"
    )
    assert players == [(1, 1.0, "07", None), (2, 0.5, "7", '{"att":1}')]
    matches = collect_tuples(
        read_typed_history(store, "match_history").filter("h_a = 'h'"),
        "match_id",
        "xg",
        "XG_2",
        "_",
    )
    assert matches == [(1, 0.5, None, None), (2, 0.5, 100.0, " x ")]


def test_existing_field_keeps_column_name_on_collision_and_widens_type(spark, store):
    write_typed_history(
        make_dataframe(spark, "raw_pages", [match_page(1, rosters(pace=1))]), store
    )
    write_typed_history(
        make_dataframe(spark, "raw_pages", [match_page(1, rosters(pace=1.5, Pace=2))]),
        store,
    )
    assert collect_tuples(list_added_fields(store).drop("table_name")) == [
        ("Pace", "Pace_2", "bigint"),
        ("pace", "pace", "double"),
    ]


def test_rejects_too_many_distinct_fields(spark):
    df = spark.range(typed_fields.MAX_FIELDS + 1).select(
        F.expr("map(string(id), '1') AS extra")
    )
    with pytest.raises(ValueError, match="too many"):
        typed_fields.with_typed_fields(df)
