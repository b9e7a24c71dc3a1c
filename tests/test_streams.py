"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pytest

from formguide.jobs.modelling import Experiment, train_knn
from formguide.models import rows
from formguide.plans.pages import exclude_stored_matches
from formguide.queries import streams_sql
from formguide.sources.inputs import read_table, stream_files, table_path
from formguide.streaming import pages, rosters, scoring
from tests.compare import assert_matches_sql, collect_tuples
from tests.odd_tables import generate_edge_case_records
from tests.samples import (
    club,
    entry,
    league_page,
    match_page,
    page,
    sitemap,
    write_file,
)
from tests.stops import run_with_write_failure


def stream_one_file_per_batch(spark, data_dir, table):
    return stream_files(
        spark, table_path(str(data_dir), table), table, files_per_batch=1
    )


def write_page_batch(data_dir, batch_id, records):
    """Write a file of raw pages, setting its modification time so that files are ordered by ``batch_id``."""
    os.utime(
        write_file(data_dir, "raw_pages", records, f"crawl-{batch_id}"),
        (1e9 + batch_id, 1e9 + batch_id),
    )


def fail_and_resume(job, *args, stops=(2,)):
    for write_number in stops:
        assert run_with_write_failure(write_number, job, *args)
    return job(*args)


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(
            pages.follow_league_pages,
            "raw_pages",
            streams_sql.STREAM_TABLE_HISTORY,
            id="league_pages",
        ),
        pytest.param(
            pages.track_backlog,
            "raw_pages",
            streams_sql.STREAM_MATCH_BACKLOG,
            id="backlog",
        ),
        pytest.param(
            pages.count_weekly_fetches,
            "raw_pages",
            streams_sql.STREAM_WEEKLY_FETCHES,
            id="fetches",
        ),
        pytest.param(
            rosters.follow_team_totals,
            "match_history",
            streams_sql.STREAM_TEAM_MATCH_TOTALS,
            id="totals",
        ),
        pytest.param(
            rosters.follow_team_form,
            "match_history",
            streams_sql.STREAM_TEAM_FORM,
            id="form",
        ),
    ],
)
def test_out_of_order_stream_matches_batch_result_after_restart(
    spark, store, odd_tables, job, table, sql
):
    result_df = fail_and_resume(
        job,
        stream_one_file_per_batch(spark, odd_tables, table),
        store.start_from(odd_tables, "match_history"),
    )
    assert_matches_sql(result_df.drop("extra"), sql, odd_tables)


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, store, odd_tables
):
    stream_df = stream_one_file_per_batch(spark, odd_tables, "match_history")
    rosters.follow_team_form(stream_df, store)
    for commit_file in ("2", ".2.crc"):
        os.remove(f"{store.folder}/checkpoints/team_form/commits/{commit_file}")
    assert_matches_sql(
        rosters.follow_team_form(stream_df, store),
        streams_sql.STREAM_TEAM_FORM,
        odd_tables,
    )


def test_new_matches_are_appended_exactly_once_despite_failures_at_each_write(
    spark, store, odd_tables, tmp_path
):
    fetched_pages = generate_edge_case_records()["raw_pages"]
    fetch_times = sorted({record["fetched_at"] for record in fetched_pages})
    for batch_id, fetched_at in enumerate([*fetch_times, fetch_times[0]]):
        write_page_batch(
            tmp_path,
            batch_id,
            [record for record in fetched_pages if record["fetched_at"] == fetched_at],
        )
    store.start_from(odd_tables, "match_history")
    stream_df = stream_one_file_per_batch(spark, tmp_path, "raw_pages")
    result_df = fail_and_resume(
        pages.append_new_matches, stream_df, store, stops=(1, 3, 3, 4, 5)
    )
    assert_matches_sql(
        result_df.drop("extra"), streams_sql.STREAM_NEW_MATCHES, odd_tables
    )
    appended_df = exclude_stored_matches(
        store.history("match_history").read(),
        read_table(spark, odd_tables, "match_history"),
    )
    assert_matches_sql(
        appended_df.drop("extra"), streams_sql.STREAM_NEW_MATCHES, odd_tables
    )
    quarantined = collect_tuples(
        store.rejected_pages("match").read(), "url", "fetched_at", "reason"
    )
    assert len(quarantined) == len(set(quarantined)) > 0


def test_match_pages_join_sitemap_entries_across_runs(spark, store, tmp_path):
    def run_batch(batch_id, *records):
        write_page_batch(tmp_path, batch_id, list(records))
        appended_df = pages.append_new_matches(
            stream_one_file_per_batch(spark, tmp_path, "raw_pages"), store
        )
        return collect_tuples(appended_df.filter("h_a = 'h'"), "match_id", "team")

    assert (
        run_batch(
            0,
            sitemap(1),
            match_page(1, {"h": {}, "a": {}}),
            match_page(2, home="First"),
        )
        == []
    )
    later_pages = (
        sitemap(2, week=500),
        match_page(1, week=500),
        match_page(2, week=500, home="Second"),
    )
    assert run_batch(1, *later_pages) == [(1, "Ash"), (2, "First")]
    assert run_batch(2, sitemap(3), match_page(3, home="Elm")) == [
        (1, "Ash"),
        (2, "First"),
        (3, "Elm"),
    ]


def test_batches_clean_up_intermediates_and_do_not_rescan_existing_rosters(
    spark, store, tmp_path
):
    def list_intermediates():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("intermediates-*/*")
        )

    def run_batch(batch_id, *records):
        write_page_batch(tmp_path, batch_id, list(records))
        appended_df = pages.append_new_matches(
            stream_one_file_per_batch(spark, tmp_path, "raw_pages"), store
        )
        return collect_tuples(appended_df.select("match_id").distinct())

    seed_file = write_file(tmp_path, "match_history", [entry(1, "Ash", "h")])
    intermediates_before = list_intermediates()
    store.start_from(str(tmp_path), "match_history")
    assert run_batch(0, sitemap(1, 2, 3), match_page(2)) == [(2,)]
    seed_file.write_text("spoilt for the test, so that reading it would fail")
    assert run_batch(
        1, *(match_page(match_id) for match_id in (1, 2, 3)), sitemap(1, 2)
    ) == [(2,), (3,)]
    assert list_intermediates() == intermediates_before


def test_only_newer_valid_league_page_replaces_rows(spark, store, tmp_path):
    def run_batch(batch_id, *records):
        write_page_batch(tmp_path, batch_id, list(records))
        return collect_tuples(
            pages.follow_league_pages(
                stream_one_file_per_batch(spark, tmp_path, "raw_pages"), store
            ),
            "team",
        )

    initial_pages = league_page("EPL/2021", [club(1, "Ash", 1)], week=5), league_page(
        "EPL/2020", [club(2, "Elm", 1)], week=5
    )
    assert run_batch(0, *initial_pages) == [("Ash",), ("Elm",)]
    assert run_batch(
        1, page("league/EPL/2021", "busy", week=6), league_page("EPL/2020", [], week=6)
    ) == [("Ash",)]
    assert run_batch(
        2, league_page("EPL/2021", [club(3, "Yew", 1)], week=4), initial_pages[1]
    ) == [("Ash",)]


def test_scoring_resumes_after_write_failure(spark, store, odd_tables):
    model_path = train_knn(
        Experiment.on(rows.model_rows(read_table(spark, odd_tables, "training_rows"))),
        store,
    )
    stream_df = stream_one_file_per_batch(spark, odd_tables, "training_rows")
    scores_df = fail_and_resume(
        scoring.score_arriving_rows, stream_df, model_path, store
    )
    assert_matches_sql(scores_df, streams_sql.STREAM_GOAL_SCORING, odd_tables)
