"""Streaming jobs that process incoming pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.operators.joins import split_by_bitmap
from formguide.operators.ordering import greatest_per_key
from formguide.plans import league_pages, match_pages, pages
from formguide.plans.league_pages import Competitions
from formguide.schemas import (
    BIGINT,
    BOOLEAN,
    EXTRA_FIELDS,
    RAW_PAGES,
    STRING,
    TABLE_HISTORY,
    TIMESTAMP,
    schema,
)
from formguide.sources.scratch import materialize
from formguide.sources.store import Store
from formguide.streaming.batches import (
    process_available_batches,
    upsert_streaming_aggregate,
)


def _deduplicate_fetches(parsed: DataFrame) -> DataFrame:
    """Keep the earliest valid fetch of each match and one row per failed fetch."""
    dedup_keys = {
        "usable": match_pages.has_entries(),
        "failure": F.when(
            F.isnotnull("reason"), F.struct("url", "fetched_at", "reason")
        ),
    }
    ranked = parsed.withColumns(
        {**dedup_keys, "earliness": F.expr("TIMESTAMP_NTZ '1970-01-01' - fetched_at")}
    )
    return greatest_per_key(
        ranked, ["match_id", *dedup_keys], ["earliness", "html"]
    ).select(*parsed.columns)


def _get_stored_match_ids(matches: DataFrame, store: Store) -> DataFrame:
    """Prefilter the stored IDs to those in ``matches`` without shuffling the rest. May include false positives."""
    return materialize(
        split_by_bitmap(store.stored_match_ids(), matches, "match_id")[0]
    )


def append_new_matches(arriving: DataFrame, store: Store) -> DataFrame:
    """Append each new sitemap-listed match once, from its earliest valid fetch, and return the rows from all runs.

    A listing and its page may arrive in either order with any delay, so each is buffered in a state
    table until the other arrives. Stored matches are evicted, which bounds both tables by the backlog.
    """
    history = store.history("match_history")
    pending_listings = store.table("waiting/listings", schema(match_id=BIGINT))
    fetch_columns = ("match_id", *RAW_PAGES.names)
    parsed_schema = match_pages.parsed(
        pages.filter_by_kind(arriving, "match").select(*fetch_columns)
    ).schema
    pending_pages = store.table("waiting/pages", parsed_schema)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        listings = pages.filter_by_kind(batch_df, "sitemap").select(
            F.explode(pages.extract_match_ids(F.col("html")))
        )
        listings = materialize(pending_listings.read().union(listings).distinct())
        fetches = pages.filter_by_kind(batch_df, "match").select(*fetch_columns)
        fetched_ids = fetches.select("match_id").union(
            pending_pages.read().select("match_id")
        )
        stored_ids = _get_stored_match_ids(listings.union(fetched_ids), store)
        new_listings = materialize(pages.exclude_stored_matches(listings, stored_ids))
        parsed = match_pages.parsed(pages.exclude_stored_matches(fetches, stored_ids))
        deduped = materialize(
            _deduplicate_fetches(
                parsed.union(
                    pages.exclude_stored_matches(pending_pages.read(), stored_ids)
                )
            )
        )
        valid_pages = deduped.filter(match_pages.has_entries())

        # Update the state tables last, so a batch that fails partway through replays from the same state.
        store.rejected_pages("match").upsert(match_pages.rejected(deduped))
        history.append(
            match_pages.roster_rows(
                valid_pages.join(new_listings, "match_id", "left_semi")
            ),
            tag,
        )
        pending_pages.replace(valid_pages.join(new_listings, "match_id", "left_anti"))
        pending_listings.replace(
            new_listings.join(valid_pages, "match_id", "left_anti")
        )

    process_available_batches(arriving, store, "new_matches", process_batch)
    return history.appended("new_matches_")


def follow_league_pages(
    arriving: DataFrame, store: Store, competitions: Competitions = Competitions()
) -> DataFrame:
    """Upsert the league history from the latest valid fetch of each URL and return the resulting table.

    The current page for each URL is tracked in a separate table, because a valid page may produce no rows.
    """
    row_schema = schema(
        schema(url=STRING, fetched_at=TIMESTAMP), TABLE_HISTORY, EXTRA_FIELDS
    )
    history = store.table("table_history_by_page", row_schema, key=("url",))
    current_pages = store.table("league_pages_in_use", RAW_PAGES, key=("url",))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        parsed = materialize(
            league_pages.parsed(competitions.pages(batch_df)).drop("players")
        )
        store.rejected_pages("league").upsert(
            parsed.filter(F.isnull("teams")).withColumn("reason", F.lit("bad_teams"))
        )
        current_versions = current_pages.read().select(
            "url", F.struct(*pages.RECENCY_ORDER).alias("current")
        )
        updated_pages = materialize(
            pages.get_latest_per_url(parsed.filter(F.isnotnull("teams")))
            .join(current_versions, "url", "left")
            .filter(
                F.isnull("current")
                | (F.struct(*pages.RECENCY_ORDER) > F.col("current"))
            )
            .drop("current")
        )
        history.upsert(
            league_pages.team_rows(updated_pages, "url", "fetched_at"),
            delete=updated_pages,
            tag=tag,
        )
        current_pages.upsert(updated_pages, tag=tag)

    process_available_batches(arriving, store, "league_pages", process_batch)
    return history.read()


def _with_reject_reason(arriving: DataFrame) -> DataFrame:
    """Add URL keys and a rejection ``reason`` to all pages. The reason is only meaningful for match pages."""
    keyed = pages.with_url_keys(arriving).withColumn("text", F.col("html"))
    return match_pages.parsed(
        keyed.withColumn("html", F.when(F.col("kind") == "match", F.col("text")))
    )


def track_backlog(arriving: DataFrame, store: Store) -> DataFrame:
    """Track listed matches that are not yet stored: whether each still awaits a valid page, or how long it waited."""
    is_sitemap = F.col("kind") == "sitemap"
    match_ids = F.when(is_sitemap, pages.extract_match_ids(F.col("text"))).when(
        F.isnull("reason"), F.array("match_id")
    )
    wait_seconds = F.timestamp_diff(
        "SECOND", F.least("first_listed_at", "first_accepted_at"), "first_accepted_at"
    )
    event_conditions = {"first_listed_at": is_sitemap, "first_accepted_at": ~is_sitemap}
    seen_schema = schema(match_id=BIGINT, **dict.fromkeys(event_conditions, TIMESTAMP))
    # Also track pages that no sitemap lists yet. Taking the minimum keeps batch replays idempotent.
    first_seen = store.table("match_sightings", seen_schema, key=("match_id",))
    backlog = store.table(
        "match_backlog",
        schema(seen_schema, waiting=BOOLEAN, wait_seconds=BIGINT),
        key=("match_id",),
    )

    def aggregate_first_seen(df: DataFrame) -> DataFrame:
        return materialize(
            df.groupBy("match_id").agg(
                *(F.min(name).alias(name) for name in event_conditions)
            )
        )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        times = (
            F.when(condition, F.col("fetched_at")).alias(name)
            for name, condition in event_conditions.items()
        )
        events = aggregate_first_seen(
            _with_reject_reason(batch_df).select(
                F.explode(match_ids).alias("match_id"), *times
            )
        )
        events = pages.exclude_stored_matches(
            events, _get_stored_match_ids(events, store)
        )
        merged = aggregate_first_seen(
            events.union(first_seen.read().join(events, "match_id", "left_semi"))
        )
        first_seen.upsert(merged)
        listed = merged.filter(F.isnotnull("first_listed_at"))
        backlog.upsert(
            listed.withColumns(
                {"waiting": F.isnull("first_accepted_at"), "wait_seconds": wait_seconds}
            )
        )

    process_available_batches(arriving, store, "match_backlog", process_batch)
    return backlog.read()


def count_weekly_fetches(arriving: DataFrame, store: Store) -> DataFrame:
    """Maintain a table of fetch and character counts by week, page kind and status."""
    fetch_date = F.to_date("fetched_at")
    char_count = F.coalesce(F.char_length("text"), F.lit(0))
    status = (
        F.when(F.col("kind") == "match", F.coalesce("reason", F.lit("accepted")))
        .when(char_count == 0, "empty")
        .otherwise("fetched")
    )
    weekly_counts = (
        _with_reject_reason(arriving)
        .groupBy(
            F.date_sub(fetch_date, F.weekday(fetch_date)).alias("week_start"),
            "kind",
            status.alias("status"),
        )
        .agg(F.count("*").alias("fetches"), F.sum(char_count).alias("characters"))
    )
    return upsert_streaming_aggregate(
        weekly_counts, store, "weekly_fetches", ("week_start", "kind", "status")
    )
