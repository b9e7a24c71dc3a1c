"""Queries that profile, validate and ingest fetched pages."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.functions import urls
from formguide.jobs import ingest, typed_history, upkeep
from formguide.plans import (
    audits,
    changes,
    league_pages,
    match_pages,
    pages,
    typed_fields,
)
from formguide.schemas import HISTORY_TABLES, INPUT_TABLES
from formguide.sources.inputs import read_table
from formguide.sources.store import Store


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_pages")


def weekly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh league and player history, append new matches and return one summary row per table."""
    store = Store.scratch(spark).start_from(data_dir, *HISTORY_TABLES)
    return ingest.weekly_ingest(_pages(spark, data_dir), store)


def refresh_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the league history from the latest league pages, with one row per team and match."""
    return ingest.refresh_history(
        _pages(spark, data_dir), Store.scratch(spark), "table_history"
    ).rows.drop("extra")


def refresh_player_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild player season totals from the latest league pages."""
    return ingest.refresh_history(
        _pages(spark, data_dir), Store.scratch(spark), "player_history"
    ).rows.drop("extra")


def extract_match_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty match history with both rosters of every match whose latest page is valid."""
    return ingest.backfill_matches(_pages(spark, data_dir), Store.scratch(spark)).drop(
        "extra"
    )


def load_new_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return roster rows for matches listed in the sitemap but missing from the history."""
    store = Store.scratch(spark).start_from(data_dir, "match_history")
    return ingest.load_new_matches(_pages(spark, data_dir), store).drop("extra")


def merge_revised_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert fetched matches into the history and report whether each was inserted, replaced or kept."""
    store = Store.scratch(spark).start_from(data_dir, "match_history")
    return upkeep.merge_revisions(_pages(spark, data_dir), store)


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each URL with its page kind, keys, latest fetch time and size, and number of fetched copies."""
    latest = ingest.keep_latest_pages(_pages(spark, data_dir), Store.scratch(spark))
    html_length = F.char_length("html").alias("html_length")
    return latest.select(
        "url",
        "kind",
        "match_id",
        "league",
        "season",
        "fetched_at",
        html_length,
        "copies",
    )


def page_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payloads embedded in the latest league and match pages to JSON strings."""
    return pages.decode_latest_payloads(_pages(spark, data_dir))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each payload field by how often it is present, absent, null and numeric."""
    return pages.profile_fields(page_payloads(spark, data_dir))


def store_all_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write undeclared payload fields as typed columns, then read them back and unpivot to one row per value."""
    store = Store.scratch(spark)
    keys = ("season", "team_id", "kickoff", "match_id", "player_id")
    typed_history.write_typed_history(_pages(spark, data_dir), store)
    unpivoted = []
    for name in HISTORY_TABLES:
        history = typed_history.read_typed_history(store, name)
        table_keys = [key for key in keys if key in INPUT_TABLES[name].names]
        unpivoted.append(
            typed_fields.unpivot_added_columns(history, table_keys).withColumn(
                "table_name", F.lit(name)
            )
        )
    unpivoted = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), unpivoted
    )
    return unpivoted.select(
        "table_name", *keys, *unpivoted.drop("table_name", *keys).columns
    )


def match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, team names and date from the latest page of each match."""
    latest = pages.get_latest_per_match(_pages(spark, data_dir))
    return match_pages.with_header(latest).select(
        "match_id", "title", "home_team", "away_team", "match_date"
    )


def match_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches whose latest page cannot be loaded, with the rejection reason."""
    quarantine = ingest.quarantine_match_pages(
        _pages(spark, data_dir), Store.scratch(spark)
    )
    return quarantine.select(
        urls.match_id(F.col("url")).alias("match_id"), "fetched_at", "reason"
    )


def sitemap_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches listed in the latest sitemaps."""
    return pages.get_listed_matches(_pages(spark, data_dir))


def missing_match_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crawl list of sitemap matches missing from the history, with their fetch attempts so far."""
    return pages.build_crawl_list(
        _pages(spark, data_dir), read_table(spark, data_dir, "match_history")
    )


def league_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each league season has the parseable pages required for a refresh."""
    return league_pages.coverage(_pages(spark, data_dir))


def ingest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sitemap, pages and history to report loaded, pending, failing and withdrawn matches."""
    return audits.audit_ingest_completeness(
        _pages(spark, data_dir), read_table(spark, data_dir, "match_history")
    )


def table_history_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the refresh and return the league values it would insert, delete or update."""
    latest = pages.get_latest_per_url(
        league_pages.Competitions().pages(_pages(spark, data_dir))
    )
    refreshed = league_pages.team_rows(league_pages.parsed(latest))
    return changes.diff_league_values(
        read_table(spark, data_dir, "table_history"), refreshed
    )
