"""Streaming queries that process all available rows of an input table and return the output table."""

from pyspark.sql import DataFrame, SparkSession

from formguide.jobs.modelling import Experiment, train_knn
from formguide.models import rows
from formguide.sources.inputs import read_table, stream_table
from formguide.sources.store import Store
from formguide.streaming import pages, rosters, scoring


def stream_new_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roster rows appended to the match history as sitemap listings and match pages arrive."""
    store = Store.scratch(spark).start_from(data_dir, "match_history")
    return pages.append_new_matches(
        stream_table(spark, data_dir, "raw_pages"), store
    ).drop("extra")


def stream_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league history from the latest valid fetch of each league page."""
    return pages.follow_league_pages(
        stream_table(spark, data_dir, "raw_pages"), Store.scratch(spark)
    ).drop("extra")


def stream_match_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed match missing from the history has a valid page yet and, if so, its wait time."""
    store = Store.scratch(spark).start_from(data_dir, "match_history")
    return pages.track_backlog(stream_table(spark, data_dir, "raw_pages"), store)


def stream_weekly_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches per weekly crawl by page kind and status."""
    return pages.count_weekly_fetches(
        stream_table(spark, data_dir, "raw_pages"), Store.scratch(spark)
    )


def stream_team_match_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update team totals per match as roster rows arrive."""
    return rosters.follow_team_totals(
        stream_table(spark, data_dir, "match_history"), Store.scratch(spark)
    )


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each team's goals and expected goals in its last three matches as roster rows arrive."""
    return rosters.follow_team_form(
        stream_table(spark, data_dir, "match_history"), Store.scratch(spark)
    )


def stream_goal_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a k-NN model on the training split, then use it to score incoming feature rows."""
    store = Store.scratch(spark)
    experiment = Experiment.on(
        rows.model_rows(read_table(spark, data_dir, "training_rows"))
    )
    model_path = train_knn(experiment, store)
    return scoring.score_arriving_rows(
        stream_table(spark, data_dir, "training_rows"), model_path, store
    )
