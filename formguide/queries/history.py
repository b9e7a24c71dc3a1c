"""Queries on the history tables: audits, repairs, standings and ratings."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.jobs import forecast, ingest, upkeep
from formguide.models import outlook
from formguide.plans import audits, linking, standings
from formguide.schemas import HISTORY_TABLES
from formguide.sources.inputs import read_table, read_tables
from formguide.sources.scratch import materialize
from formguide.sources.store import Store


def match_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed matches that would distort fixtures, ranks or totals, with one row per issue."""
    return audits.find_match_faults(read_table(spark, data_dir, "match_history"))


def repair_double_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the match history and return the matches that had rows removed."""
    return upkeep.deduplicate_match_history(
        Store.scratch(spark).start_from(data_dir, "match_history")
    )


def link_league_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct league history entry with its match id, or the reason it could not be linked."""
    linked = upkeep.link_league_history(
        Store.scratch(spark).start_from(data_dir, "table_history", "match_history")
    )
    return linked.select(*linking.ENTRY_KEY, "status", "match_id").distinct()


def unmatched_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names with no matching league rows, and therefore no form, and suggest the likely name."""
    return audits.find_unmatched_names(
        *read_tables(spark, data_dir, "match_history", "table_history")
    )


def label_score_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find goals labels that differ from the official score and flag whether own goals explain the difference."""
    return audits.find_label_mismatches(
        *read_tables(spark, data_dir, "match_history", "table_history")
    )


def league_mirror_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches with inconsistent home and away league rows, which produce incorrect form features."""
    return audits.find_mirror_mismatches(
        *read_tables(spark, data_dir, "match_history", "table_history")
    )


def player_season_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published season totals with stored roster entries to detect missing or duplicate matches."""
    return audits.reconcile_players(
        *read_tables(spark, data_dir, "player_history", "match_history")
    )


def approx_history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct matches, teams and players per year and overall, as a cheap post-load check."""
    return audits.estimate_distinct_counts(read_table(spark, data_dir, "match_history"))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standings for each league season, with points, expected goals and pressing metrics."""
    return standings.build_league_tables(read_table(spark, data_dir, "table_history"))


def expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's xG-based expected points with its actual points per season."""
    return standings.compute_expected_points(
        read_table(spark, data_dir, "table_history")
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers of each league season, including ties."""
    return standings.get_top_scorers(read_table(spark, data_dir, "player_history"))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's attack and defence, adjusted for opponent strength and home advantage."""
    return forecast.rate_teams(
        Store.scratch(spark).start_from(data_dir, "match_history")
    ).teams


def upcoming_match_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for each upcoming match."""
    store = Store.scratch(spark).start_from(data_dir, "match_history")
    return forecast.publish_odds(
        read_table(spark, data_dir, "upcoming_fixtures"), store
    )


def season_points_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each team's expected points from its scheduled matches, with a 90% prediction interval."""
    return outlook.forecast_points(upcoming_match_odds(spark, data_dir))


def settle_match_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each newly fetched match with the odds predicted from stored history, its result and the Brier score."""
    store = Store.scratch(spark).start_from(data_dir, "match_history")
    return forecast.update_odds_scorecard(
        read_table(spark, data_dir, "raw_pages"), store
    )


def query_history_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history table's size per season, queried through the catalog before and after a weekly ingest."""
    store = Store.scratch(spark).start_from(data_dir, *HISTORY_TABLES)
    database = f"history_{uuid4().hex}"

    def snapshot_counts(stage: str) -> DataFrame:
        return materialize(
            audits.summarize_history_by_season(spark, database).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    store.name_history(database)
    counts_before = snapshot_counts("before")
    ingest.weekly_ingest(read_table(spark, data_dir, "raw_pages"), store)
    return counts_before.union(snapshot_counts("after"))
