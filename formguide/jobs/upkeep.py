"""Maintenance jobs that correct match history (ingestion is append-only) and link league history to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.functions import payloads
from formguide.jobs.ingest import extract_rosters
from formguide.operators.joins import lookup_join, split_by_bitmap
from formguide.plans import changes, linking, pages
from formguide.schemas import MATCH_HISTORY
from formguide.sources.scratch import materialize
from formguide.sources.store import Store


def merge_revisions(raw_pages: DataFrame, store: Store) -> DataFrame:
    """Update each fetched match from its latest page and return the action taken per match.

    Only changed matches are written, in a single upsert.
    """
    history = store.history("match_history")
    extracted_df = materialize(
        extract_rosters(pages.get_latest_per_match(raw_pages), store)
    )
    revisions = store.report(
        "match_revisions", changes.match_revisions(history.read(), extracted_df)
    )
    changed_ids = revisions.filter(F.col("action") != "keep").select("match_id")
    if not changed_ids.isEmpty():
        history.upsert(
            lookup_join(extracted_df, changed_ids, ["match_id"], "left_semi")
        )
    return revisions


def deduplicate_match_history(store: Store) -> DataFrame:
    """Remove duplicate rows from match history and return the affected matches.

    Row hashes identify the few matches that may contain duplicates, so full rows are shuffled only for those.
    """
    history = store.history("match_history")
    history_df = history.read()
    hash_counts = history_df.groupBy("match_id", F.hash(*MATCH_HISTORY.names)).count()
    candidate_ids = materialize(
        hash_counts.filter(F.col("count") > 1).select("match_id").distinct()
    )
    candidate_df, clean_df = split_by_bitmap(history_df, candidate_ids, "match_id")
    # Maps are not comparable, so when duplicates differ in their extra fields, keep the greatest JSON string.
    extra = payloads.fields(F.max(F.to_json("extra"))).alias("extra")
    deduplicated_df = materialize(
        candidate_df.groupBy(*MATCH_HISTORY.names).agg(
            extra, F.count("*").alias("copies")
        )
    )
    repaired_matches = store.report(
        "repaired_matches", changes.find_matches_with_duplicates(deduplicated_df)
    )
    if not repaired_matches.isEmpty():
        history.replace(clean_df.union(deduplicated_df.drop("copies")))
    return repaired_matches


def link_league_history(store: Store) -> DataFrame:
    """Save and return league history with a ``status`` per row and, where unambiguous, a ``match_id``."""
    histories = (
        store.history(table_name).read()
        for table_name in ("table_history", "match_history")
    )
    return store.keep("linked_table_history", linking.with_match_ids(*histories))
