"""Queries that derive team form and the training table from the history tables."""

from pyspark.sql import DataFrame, SparkSession

from formguide.jobs import features, ingest
from formguide.plans import form, lineups, totals
from formguide.plans.lookups import Lookup, build_fixture_lookups
from formguide.plans.training_table import FeatureBuild, OpponentLookup, league_fixtures
from formguide.schemas import HISTORY_TABLES, LEAGUE_METRICS, MEASURES, RATES
from formguide.session import run_concurrently
from formguide.site import DEFAULT_LEAGUE
from formguide.sources.inputs import read_table, read_tables
from formguide.sources.store import Store

_INPUT_TABLES = ("match_history", "table_history")
_RANKED_MATCH_COLUMNS = ("team", "match_rank", "match_id", "match_date")
DEFAULT_LOOKUPS = (
    *(
        Lookup("totals", measure, lag, opponent=True)
        for measure in ("xg", "goals")
        for lag in (1, 2, 3)
    ),
    Lookup("totals", "shots", 10),
    Lookup("league", "missed", 0),
    Lookup("league", "xga", 1),
    Lookup("league", "xga", 1, opponent=True),
    Lookup("league", "missed", 2, opponent=True),
)


def _create_feature_build(spark: SparkSession, data_dir: str) -> FeatureBuild:
    return FeatureBuild(*read_tables(spark, data_dir, *_INPUT_TABLES), DEFAULT_LEAGUE)


def _create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    return Store.scratch(spark).start_from(data_dir, *_INPUT_TABLES)


def build_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default league's training table: each team's pre-match form and goals scored per match."""
    return features.export_training_table(_create_scratch_store(spark, data_dir))


def build_training_data_own_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table as in legacy exports, looking up opponents by the team's own match rank."""
    return features.export_training_table(
        _create_scratch_store(spark, data_dir), opponent_lookup=OpponentLookup.OWN_RANK
    )


def build_training_data_all_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training tables for all leagues in one pass."""
    return features.rebuild_leagues(_create_scratch_store(spark, data_dir))


def update_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures inserted, updated or deleted in the stored training table after a weekly ingest."""
    store = Store.scratch(spark).start_from(data_dir, *HISTORY_TABLES)
    run_concurrently(
        spark,
        lambda: features.merged_training_table(store).replace(
            _create_feature_build(spark, data_dir).training_table()
        ),
        lambda: ingest.weekly_ingest(read_table(spark, data_dir, "raw_pages"), store),
    )
    return features.update_training_table(store)


def fixture_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matches of the default league's teams, with one row per side."""
    return league_fixtures(
        *read_tables(spark, data_dir, *_INPUT_TABLES), DEFAULT_LEAGUE
    )


def team_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's totals per match, ranked most recent first."""
    ranked = totals.with_match_rank(
        totals.team_totals(read_table(spark, data_dir, "match_history"))
    )
    return ranked.select(*_RANKED_MATCH_COLUMNS, "h_a", *MEASURES)


def team_stat_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure per team and match, with its values from the previous five matches."""
    return totals.compute_stat_lags(team_match_totals(spark, data_dir))


def match_league_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league teams' ranked matches with results and pressing metrics joined by date."""
    matches = features.start_build(
        _create_scratch_store(spark, data_dir), DEFAULT_LEAGUE
    ).league_matches
    return matches.select(*_RANKED_MATCH_COLUMNS, "variants", *LEAGUE_METRICS)


def form_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each league team's win, draw and loss rates over the five matches before each match."""
    return form.with_pre_match_form(
        _create_feature_build(spark, data_dir).league_matches
    ).select(*_RANKED_MATCH_COLUMNS, *RATES)


def opponent_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per year how often the own-rank opponent lookup reads a stale match, the same match or a future one."""
    return _create_feature_build(spark, data_dir).lookup_audit()


def current_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's form ahead of its next match."""
    return form.compute_current_form(*read_tables(spark, data_dir, *_INPUT_TABLES))


def upcoming_fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build model features for both sides of each upcoming match."""
    return form.build_upcoming_features(
        read_table(spark, data_dir, "upcoming_fixtures"),
        current_team_form(spark, data_dir),
    )


def fixture_stat_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the default league's fixtures with lagged stats, including the opponent's goals and expected goals."""
    return build_fixture_lookups(
        *read_tables(spark, data_dir, *_INPUT_TABLES), DEFAULT_LEAGUE, DEFAULT_LOOKUPS
    )


def lineup_form_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lineup's recent minutes, goals, expected goals and expected assists per match and side."""
    return lineups.compute_lineup_form(read_table(spark, data_dir, "match_history"))
