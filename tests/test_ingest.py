"""Tests for the page and archive ingestion jobs: stored output, quarantined records and idempotency."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from formguide.jobs import upkeep
from formguide.jobs.archive import CsvArchive, import_lines
from formguide.plans import audits, match_pages, pages
from formguide.schemas import HISTORY_TABLES
from formguide.sources.inputs import read_table
from tests.compare import stored, collect_tuples
from tests.samples import (
    club,
    entry,
    make_dataframe,
    league_page,
    match_page,
    page,
    rosters,
    sitemap,
    write_file,
)

CLUBS = [club(1, "Ash", 1, 8, deep=4), club(2, "Birch", 8), club(3, "Cedar")]
CRAWL = [
    league_page("EPL/2021", CLUBS, [{"id": 5, "cards": 1}]),
    sitemap(1, 2, 3, 4),
    match_page(1),
    match_page(2, rosters(position="GK")),
    match_page(3),
    # Intentionally truncated JSON.
    match_page(3, '{"h": ', week=1),
    match_page(5),
]


@pytest.fixture
def history_dir(tmp_path):
    write_file(tmp_path, "match_history", [entry(1, "Ash", "h"), entry(9, "Ash", "h")])
    for table in ("table_history", "player_history"):
        write_file(
            tmp_path, table, [{"league": "EPL", "season": "2020", "team": "Old"}] * 2
        )
    return str(tmp_path)


@pytest.fixture
def filled(store, history_dir):
    return store.start_from(history_dir, *HISTORY_TABLES)


def get_stored_teams(store):
    return [
        [team for (team,) in collect_tuples(store.history(table).read(), "team")]
        for table in HISTORY_TABLES
    ]


def test_match_page_rejection_reasons(spark):
    # The malformed payloads are synthetic.
    cases = [
        ("no_payload", page("match/1", None)),
        ("no_payload", page("match/2", "<title>503</title>")),
        ("bad_json", match_page(3, "{'h': {}, 'a': {}}")),
        ("bad_json", match_page(4, '{"h": {}, "a": {}} and more', played="never")),
        ("bad_rosters", match_page(5, [rosters()])),
        ("bad_rosters", match_page(6, {"h": {}, "a": []})),
        ("bad_rosters", match_page(7, {"h": {"1": "{}"}, "a": {}})),
        ("bad_rosters", match_page(8, "null", played="never")),
        ("bad_date", match_page(9, played="February 30 2021")),
        (
            None,
            match_page(10, {"h": {}, "a": {"1": {"goals": [1]}}, "note": 1}, home=""),
        ),
    ]
    parsed_df = match_pages.parsed(
        pages.filter_by_kind(
            make_dataframe(spark, "raw_pages", [record for _, record in cases]), "match"
        )
    )
    assert [
        reason for _, reason in collect_tuples(parsed_df, "match_id", "reason")
    ] == [reason for reason, _ in cases]


def test_merge_revisions_upserts_entire_matches(spark, filled):
    pages_df = make_dataframe(
        spark,
        "raw_pages",
        [match_page(1, rosters(3)), match_page(2), match_page(9, "cut off")],
    )
    assert collect_tuples(
        upkeep.merge_revisions(pages_df, filled), "match_id", "action"
    ) == [(1, "replace"), (2, "insert")]
    history = filled.history("match_history")
    assert collect_tuples(history.read(), "match_id", "goals") == [
        (1, 0.0),
        (1, 3.0),
        (2, 0.0),
        (2, 1.0),
        (9, None),
    ]
    locations_before = history.locations()
    assert collect_tuples(upkeep.merge_revisions(pages_df, filled), "action") == [
        ("keep",),
        ("keep",),
    ]
    assert history.locations() == locations_before


@pytest.fixture
def archive_lines(spark):
    # The third line is intentionally malformed.
    lines = [
        "match_id,match_date",
        '1,2021-08-01,"Ash, B",h' + "," * 13,
        '2,2021-08-01,"Ash',
    ]
    records = [
        {"line_id": line_id, "file_name": "a.csv", "line_text": text}
        for line_id, text in enumerate(lines)
    ]
    return make_dataframe(spark, "match_csv", records)


def test_import_stores_valid_lines_and_quarantines_malformed_lines(
    archive_lines, store
):
    import_lines(archive_lines, store)
    assert collect_tuples(stored(store, "imported_rosters"), "match_id", "team") == [
        (1, "Ash, B")
    ]
    assert collect_tuples(stored(store, "quarantine/csv_lines")) == [
        (2, "a.csv", '2,2021-08-01,"Ash', "bad_shape")
    ]


def test_archive_append_is_idempotent_and_preserves_existing_files(
    spark, archive_lines, store
):
    archive = CsvArchive.restore(archive_lines, store)
    team_name = ' "Elm",\n& Yew '
    existing_files = {
        path: path.read_bytes() for path in Path(store.folder).rglob("part-*")
    }
    pages_df = make_dataframe(
        spark, "raw_pages", [match_page(1), match_page(2, home=team_name, away="")]
    )
    expected = [(1, "Ash, B", False), (2, "", True), (2, team_name, True)]
    assert (
        collect_tuples(archive.append_fetched(pages_df), "match_id", "team", "appended")
        == expected
    )
    assert (
        collect_tuples(archive.append_fetched(pages_df), "appended") == [(False,)] * 3
    )
    assert existing_files and all(
        path.read_bytes() == content for path, content in existing_files.items()
    )


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, medium_tables
):
    history_df = read_table(spark, medium_tables, "match_history").withColumn(
        "player_id", F.col("roster_id")
    )
    period = F.coalesce(F.col("year").cast("string"), F.lit("all")).alias("period")
    agg_exprs = [
        F.count("*"),
        *map(F.count_distinct, ("match_id", "team", "player_id")),
    ]
    exact_df = (
        history_df.withColumn("year", F.year("match_date"))
        .rollup("year")
        .agg(period, *agg_exprs)
        .drop("year")
    )
    estimates = collect_tuples(audits.estimate_distinct_counts(history_df))
    for estimated, exact in zip(estimates, collect_tuples(exact_df), strict=True):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
    duplicated_counts_df = audits.estimate_distinct_counts(
        history_df.union(history_df).orderBy(F.hash("roster_id")).coalesce(1)
    )
    assert [row[2:] for row in collect_tuples(duplicated_counts_df)] == [
        row[2:] for row in estimates
    ]
