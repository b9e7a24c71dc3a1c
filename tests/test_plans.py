"""Tests for physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from formguide.plans import csv_lines, form, match_pages, pages, totals
from formguide.queries import pages as page_queries
from formguide.sources.inputs import read_table
from tests.compare import get_final_plan
from tests.samples import make_dataframe


def scanned_columns(df):
    """Return the columns read by each file scan. The plan output may truncate long schemas."""
    return sorted(
        re.findall(r"(\w+):", scan)
        for scan in re.findall(r"ReadSchema: (.*)", get_final_plan(df))
    )


def test_rosters_are_column_pruned_and_partially_aggregated_before_single_shuffle(
    spark, small_tables
):
    totals_df = totals.aggregate_per_side(
        read_table(spark, small_tables, "match_history"), form.LAGGED_MEASURES
    )
    assert scanned_columns(totals_df) == [[*totals.TOTAL_KEY, *form.LAGGED_MEASURES]]
    _, before_shuffle = get_final_plan(totals_df).split("Exchange")
    assert "partial_sum" in before_shuffle


def test_missing_match_urls_reads_html_for_sitemaps_only(spark, small_tables):
    urls_df = page_queries.missing_match_urls(spark, small_tables)
    assert scanned_columns(urls_df) == [
        ["match_id"],
        ["url", "fetched_at"],
        ["url", "html", "fetched_at"],
    ]
    assert "StringContains(url,/sitemap)" in get_final_plan(urls_df)


def test_pages_are_partially_deduplicated_before_shuffle_and_parsed_once_after(
    spark, small_tables
):
    parsed_df = match_pages.parsed(
        pages.get_latest_per_match(read_table(spark, small_tables, "raw_pages"))
    )
    for result_df in (
        match_pages.roster_rows(parsed_df),
        match_pages.rejected(parsed_df),
    ):
        after_shuffle, before_shuffle = get_final_plan(result_df).split("Exchange")
        assert "partial_max(" in before_shuffle and "from_json" not in before_shuffle
        # One from_json call each to decode, validate and parse the payload.
        assert after_shuffle.count("from_json(") == 3
        assert "Python" not in after_shuffle + before_shuffle


def test_filtering_archive_lines_does_not_reparse_csv(spark, small_tables):
    accepted_df = csv_lines.accepted(
        csv_lines.parse_lines(read_table(spark, small_tables, "match_csv"))
    )
    assert get_final_plan(accepted_df).count("from_csv(") == 1


def test_rosters_from_other_leagues_are_filtered_before_aggregation(
    spark, small_tables
):
    teams_df = read_table(spark, small_tables, "table_history").filter("league = 'EPL'")
    plan = get_final_plan(
        totals.aggregate_for_teams(
            read_table(spark, small_tables, "match_history"), teams_df, ["goals"]
        )
    )
    before_aggregation = plan[plan.index("partial_sum") : plan.index("FileScan")]
    assert "LeftSemi" in before_aggregation and "Exchange" not in before_aggregation


@pytest.mark.parametrize("table", ["table_history", "player_history"])
def test_league_filter_uses_partition_pruning(spark, store, table):
    df = make_dataframe(
        spark,
        table,
        [{"league": league, "season": "2021"} for league in ("EPL", "RFPL")],
    )
    stored_df = store.history(table).replace(
        df.withColumn("extra", F.lit(None).cast("map<string, string>"))
    )
    epl_df = stored_df.filter("league = 'EPL'")
    assert re.search(r"PartitionFilters: \[[^]]*= EPL", get_final_plan(epl_df))
    assert [row.season for row in epl_df.collect()] == ["2021"]
