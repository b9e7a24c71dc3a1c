"""Classify and deduplicate fetched pages, and parse sitemaps and embedded payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.functions import markup, payloads, urls
from formguide.functions.numbers import JSON_NUMBER
from formguide.operators.joins import lookup_join, split_by_bitmap
from formguide.operators.ordering import greatest_per_key
from formguide.schemas import RAW_PAGES
from formguide.site import PLAYERS_MARKER, ROSTERS_MARKER, TEAMS_MARKER
from formguide.sources.scratch import materialize

# Break fetched_at ties on the HTML so the result does not depend on input order.
RECENCY_ORDER = ("fetched_at", "html")


def with_url_keys(pages: DataFrame) -> DataFrame:
    """Add the page kind and the keys parsed from its URL: match_id, league and season."""
    url = F.col("url")
    return pages.withColumns(
        {
            "kind": urls.kind(url),
            "match_id": urls.match_id(url),
            "league": urls.league(url),
            "season": urls.season(url),
        }
    )


def filter_by_kind(pages: DataFrame, kind: str) -> DataFrame:
    """Return pages of the given ``kind`` ('match', 'league' or 'sitemap'), with their URL keys."""
    # The second predicate implies the first, but only the first can be pushed down to a Parquet scan.
    return with_url_keys(pages.filter(F.col("url").contains(f"/{kind}"))).filter(
        F.col("kind") == kind
    )


def get_latest_per_url(pages: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest page for each URL, even if it is an error page."""
    extra_cols = [name for name in pages.columns if name not in RAW_PAGES.names]
    return greatest_per_key(pages, ["url"], [*RECENCY_ORDER, *extra_cols], *aggregates)


def get_latest_per_match(pages: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Return each match's latest page across all its URLs, optionally limited to the distinct ids in ``among``."""
    match_pages = filter_by_kind(pages, "match").select(
        "match_id", "url", *RECENCY_ORDER
    )
    if among is not None:
        match_pages, _ = split_by_bitmap(match_pages, among, "match_id")
    latest_pages = greatest_per_key(match_pages, ["match_id"], [*RECENCY_ORDER, "url"])
    return latest_pages if among is None else latest_pages.join(among, "match_id")


def extract_match_ids(sitemap: Column) -> Column:
    """Extract the match ids listed in a sitemap page, including duplicates."""
    return F.array_compact(
        F.transform(markup.sitemap_locations(sitemap), urls.match_id)
    )


def get_listed_matches(pages: DataFrame) -> DataFrame:
    """Return the match ids in the latest sitemaps, with the number of times each is listed."""
    sitemaps = get_latest_per_url(
        filter_by_kind(pages, "sitemap").select("url", *RECENCY_ORDER)
    )
    listings = sitemaps.select(
        F.explode(extract_match_ids(F.col("html"))).alias("match_id")
    )
    return listings.groupBy("match_id").agg(F.count("*").alias("listings"))


def exclude_stored_matches(df: DataFrame, match_history: DataFrame) -> DataFrame:
    """Return the rows whose match_id is not in the match history."""
    return lookup_join(
        df, match_history.select("match_id").distinct(), ["match_id"], "left_anti"
    )


def find_unloaded_matches(pages: DataFrame, match_history: DataFrame) -> DataFrame:
    """Return the match ids listed in the sitemaps but missing from the match history."""
    return exclude_stored_matches(
        get_listed_matches(pages).select("match_id"), match_history
    )


def build_crawl_list(pages: DataFrame, match_history: DataFrame) -> DataFrame:
    """Return the URLs still to be fetched, with their attempt count and last attempt time."""
    fetch_attempts = (
        filter_by_kind(pages, "match")
        .groupBy("match_id")
        .agg(
            F.count_distinct("fetched_at").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
        )
    )
    return (
        find_unloaded_matches(pages, match_history)
        .join(fetch_attempts, "match_id", "left")
        .fillna({"attempts": 0})
        .select(
            "match_id",
            urls.match_url(F.col("match_id")).alias("url"),
            "attempts",
            "last_attempt",
        )
    )


def decode_latest_payloads(pages: DataFrame) -> DataFrame:
    """Extract each expected payload from the latest league and match pages as text, with a parse status."""
    data_pages = pages.filter(urls.kind(F.col("url")).isin("league", "match"))
    is_match = urls.kind(F.col("url")) == "match"
    markers = F.when(is_match, F.lit([ROSTERS_MARKER])).otherwise(
        F.lit([TEAMS_MARKER, PLAYERS_MARKER])
    )
    payload = F.col("payload")
    status = (
        F.when(payload.isNull(), "no_payload")
        .when(payloads.is_json(payload), "ok")
        .otherwise("bad_json")
    )
    return (
        get_latest_per_url(data_pages)
        .select("url", markup.scripts(F.col("html")).alias("scripts"))
        .withColumn("marker", F.explode(markers))
        .withColumn(
            "payload", payloads.extract_embedded_json(F.col("scripts"), F.col("marker"))
        )
        .select("url", "marker", status.alias("status"), "payload")
    )


def _extract_records(marker: Column, payload: Column) -> Column:
    """Extract a payload's records as JSON strings: team history entries, players or roster entries."""

    def flatten_non_null(arrays: Column) -> Column:
        return F.flatten(F.array_compact(arrays))

    payload_fields = payloads.fields(payload)
    histories = F.transform(
        F.map_values(payload_fields),
        lambda team: payloads.elements(payloads.fields(team)["history"]),
    )
    sides = F.map_values(
        F.map_filter(payload_fields, lambda name, _: name.isin("h", "a"))
    )
    rosters = F.transform(sides, lambda side: F.map_values(payloads.fields(side)))
    return (
        F.when(marker == TEAMS_MARKER, flatten_non_null(histories))
        .when(marker == ROSTERS_MARKER, flatten_non_null(rosters))
        .otherwise(payloads.elements(payload))
    )


def profile_fields(decoded_payloads: DataFrame) -> DataFrame:
    """Count the records in which each payload field is present, absent, null or numeric.

    A field that appears, disappears or stops being numeric indicates schema drift on the source site.
    """
    records = F.when(
        F.col("status") == "ok", _extract_records(F.col("marker"), F.col("payload"))
    )
    # Append a null sentinel entry to each record so records can be counted in the same pass.
    entries = F.array_append(F.map_entries(payloads.fields(F.col("record"))), None)
    counts = (
        decoded_payloads.select("marker", F.explode(records).alias("record"))
        .select("marker", F.inline(entries).alias("field", "value"))
        .groupBy("marker", "field")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(F.col("value").rlike(JSON_NUMBER)).alias("numeric_values"),
        )
    )
    counts = materialize(counts)
    record_counts = counts.filter(F.col("field").isNull()).select(
        "marker", F.col("present").alias("records")
    )
    absent = F.col("records") - F.col("present")
    return (
        counts.filter(F.col("field").isNotNull())
        .join(record_counts, "marker")
        .select(
            "marker",
            "field",
            "present",
            absent.alias("absent"),
            "null_values",
            "numeric_values",
        )
    )
