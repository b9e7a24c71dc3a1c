"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formguide import site
from formguide.commands import Arguments, run_command
from formguide.jobs import (
    features,
    forecast,
    ingest,
    modelling,
    typed_history,
    upkeep,
    weekly,
)
from formguide.models.forest import ForestSettings
from formguide.models.pipelines import goal_chances
from formguide.plans import audits, csv_tables
from formguide.plans.league_pages import Competitions
from formguide.plans.training_table import OpponentLookup
from formguide.queries.catalog import QUERIES
from formguide.schemas import HISTORY_TABLES
from formguide.sources.csv_files import read_fields
from formguide.sources.inputs import read_files, stream_files
from formguide.sources.store import Store
from formguide.streaming import pages, rosters, scoring

# Stream name -> (input table, streaming job).
_STREAMS = {
    "new-matches": ("raw_pages", pages.append_new_matches),
    "league-pages": ("raw_pages", pages.follow_league_pages),
    "backlog": ("raw_pages", pages.track_backlog),
    "fetches": ("raw_pages", pages.count_weekly_fetches),
    "team-totals": ("match_history", rosters.follow_team_totals),
    "team-form": ("match_history", rosters.follow_team_form),
}


def _open_store(spark: SparkSession, args: Arguments) -> Store:
    store = Store(spark, args.store)
    return (
        store.start_from(args.start_from, *HISTORY_TABLES) if args.start_from else store
    )


def _pages(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_files(spark, args.pages, "raw_pages")


def _import_training_export(store: Store, args: Arguments) -> DataFrame:
    return modelling.import_training_csv(
        args.export or features.export_path(store), store
    )


def _competitions_from_args(args: Arguments) -> Competitions:
    return Competitions(tuple(args.leagues), tuple(args.seasons))


def _forest_settings_from_args(args: Arguments) -> ForestSettings:
    return ForestSettings(
        trees=args.trees, max_depth=args.max_depth, min_leaf=args.min_leaf
    )


def run_weekly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest the pages, export the training table, then train and evaluate both models."""
    return weekly.weekly_run(
        _pages(spark, args),
        _open_store(spark, args),
        args.league,
        _competitions_from_args(args),
        _forest_settings_from_args(args),
    )


def _raise_if_stopped(summary_df: DataFrame, args: Arguments) -> DataFrame:
    action_by_table = dict(summary_df.select("table_name", "action").collect())
    if stopped_tables := [
        table for table in HISTORY_TABLES if action_by_table[table] == "stopped"
    ]:
        raise SystemExit(
            f"{', '.join(stopped_tables)} left as before; see {args.store}/reports/{stopped_tables[0]}_problems"
        )
    return summary_df


def run_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Refresh league and player history and append new matches. Fails if a league page blocks the refresh."""
    return _raise_if_stopped(
        ingest.weekly_ingest(
            _pages(spark, args), _open_store(spark, args), _competitions_from_args(args)
        ),
        args,
    )


def run_ingest_crawl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Ingest a crawl directory and report the status of every URL. Fails if a league page blocks the refresh."""
    result = ingest.ingest_crawl(
        args.crawl, _open_store(spark, args), _competitions_from_args(args)
    )
    _raise_if_stopped(result.summary, args)
    return result.account


def run_type_fields(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write history tables with a typed column for every payload field, and list the added columns."""
    store = _open_store(spark, args)
    typed_history.write_typed_history(
        _pages(spark, args), store, _competitions_from_args(args)
    )
    return typed_history.list_added_fields(store)


def run_link(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the league history enriched with match ids, and count the rows by status."""
    return (
        upkeep.link_league_history(_open_store(spark, args)).groupBy("status").count()
    )


def run_revise(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge revisions from the latest pages into the stored matches."""
    return upkeep.merge_revisions(_pages(spark, args), _open_store(spark, args))


def run_repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Deduplicate the roster rows in match history."""
    return upkeep.deduplicate_match_history(_open_store(spark, args))


def run_features(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build a league's training table and export it as CSV."""
    return features.export_training_table(
        _open_store(spark, args), args.league, args.opponent_lookup
    )


def run_train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train and evaluate both models on a CSV export."""
    store = _open_store(spark, args)
    return modelling.train_and_evaluate(
        _import_training_export(store, args),
        store,
        _forest_settings_from_args(args),
        args.tune,
    ).errors


def run_save_models(spark: SparkSession, args: Arguments) -> DataFrame:
    """Fit both models on the training split of a CSV export, and save them with their scalers."""
    store = _open_store(spark, args)
    experiment = modelling.Experiment.on(
        modelling.prepare(_import_training_export(store, args), store)
    )
    _, forest_path = modelling.train_forest(
        experiment, store, _forest_settings_from_args(args)
    )
    return store.report_figures(
        "saved_models", forest=forest_path, knn=modelling.train_knn(experiment, store)
    )


def run_forecast(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on a CSV export and publish predictions for upcoming fixtures."""
    store = _open_store(spark, args)
    fixtures_df = read_files(spark, args.fixtures, "upcoming_fixtures")
    return forecast.predict_fixtures(
        fixtures_df,
        _import_training_export(store, args),
        store,
        _forest_settings_from_args(args),
    )


def run_score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Score the feature rows that have arrived since the last run with a saved k-NN model."""
    stream_df = stream_files(spark, args.source, "training_rows", args.files_per_batch)
    return scoring.score_arriving_rows(stream_df, args.model, _open_store(spark, args))


def run_chances(spark: SparkSession, args: Arguments) -> DataFrame:
    """Predict the probability of each goal count for unscaled feature rows using a saved random forest."""
    return goal_chances(args.model, read_files(spark, args.rows, "training_rows"))


def run_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Process the files that have arrived since the stream last ran."""
    table, job = _STREAMS[args.stream]
    return job(
        stream_files(spark, args.source, table, args.files_per_batch),
        _open_store(spark, args),
    )


def run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run Spark SQL on the three history tables or their typed_NAME views, which include every payload field."""
    store = _open_store(spark, args)
    for table in HISTORY_TABLES:
        store.history(table).read().createOrReplaceTempView(table)
        typed_history.read_typed_history(store, table).createOrReplaceTempView(
            f"typed_{table}"
        )
    return spark.sql(args.statement)


def run_name_tables(spark: SparkSession, args: Arguments) -> DataFrame:
    """Register the three history tables in the catalog and summarize them by season."""
    _open_store(spark, args).name_history(args.database)
    return audits.summarize_history_by_season(spark, args.database)


def run_settle(spark: SparkSession, args: Arguments) -> DataFrame:
    """Evaluate predicted odds against actual results for the matches that the next ingest would append."""
    return forecast.update_odds_scorecard(_pages(spark, args), _open_store(spark, args))


def run_inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report the inferred type and maximum value of the columns in any CSV file with a header."""
    return csv_tables.describe_columns(*read_fields(spark, args.path), args.column)


def run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return QUERIES[args.query](spark, args.data)


# Argument name -> add_argument() options, shared by all subcommands.
_ARGUMENTS = {
    "stream": {"choices": _STREAMS},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a SELECT statement"},
    "path": {"help": "a CSV file or a folder of them"},
    "--column": {"help": "by default, all columns"},
    "--database": {
        "default": "default",
        "help": "the catalog database that gets the names",
    },
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--store": {
        "required": True,
        "help": "the folder of the stored tables, reports and models",
    },
    "--start-from": {
        "metavar": "DATA",
        "help": "a folder of history tables to begin an empty store with",
    },
    "--pages": {"required": True, "help": "Parquet files of fetched pages"},
    "--crawl": {
        "required": True,
        "help": "a folder of fetched files, with the logs of the fetches in log/",
    },
    "--rows": {
        "required": True,
        "help": "Parquet files of feature rows, which need no label",
    },
    "--fixtures": {"required": True, "help": "Parquet files of announced matches"},
    "--source": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--files-per-batch": {
        "type": int,
        "help": "by default, all waiting files form one batch",
    },
    "--model": {"required": True, "help": "the folder of a saved model"},
    "--export": {"help": "a CSV training table; by default the store's latest"},
    "--leagues": {
        "nargs": "+",
        "default": site.LEAGUES,
        "help": "the leagues that a refresh must find",
    },
    "--seasons": {
        "nargs": "+",
        "default": site.SEASONS,
        "help": "the seasons that a refresh must find",
    },
    "--league": {
        "default": site.DEFAULT_LEAGUE,
        "help": "the league of the training table",
    },
    "--opponent-lookup": {
        "choices": list(OpponentLookup),
        "default": OpponentLookup.PREVIOUS,
    },
    "--trees": {"type": int, "default": ForestSettings.trees},
    "--max-depth": {"type": int, "default": ForestSettings.max_depth},
    "--min-leaf": {"type": int, "default": ForestSettings.min_leaf},
    "--tune": {
        "action": "store_true",
        "help": "also run, or resume, the parameter searches and report them",
    },
}
_STORE_ARGS = ("--store", "--start-from")
_COMPETITION_ARGS = ("--leagues", "--seasons")
_FOREST_ARGS = ("--trees", "--max-depth", "--min-leaf")
_STREAM_SOURCE_ARGS = ("--source", "--files-per-batch")
_COMMANDS = {
    "weekly": (
        run_weekly,
        *_STORE_ARGS,
        "--pages",
        *_COMPETITION_ARGS,
        "--league",
        *_FOREST_ARGS,
    ),
    "ingest": (run_ingest, *_STORE_ARGS, "--pages", *_COMPETITION_ARGS),
    "ingest-crawl": (run_ingest_crawl, *_STORE_ARGS, "--crawl", *_COMPETITION_ARGS),
    "type-fields": (run_type_fields, *_STORE_ARGS, "--pages", *_COMPETITION_ARGS),
    "link": (run_link, *_STORE_ARGS),
    "revise": (run_revise, *_STORE_ARGS, "--pages"),
    "repair": (run_repair, *_STORE_ARGS),
    "features": (run_features, *_STORE_ARGS, "--league", "--opponent-lookup"),
    "train": (run_train, *_STORE_ARGS, "--export", *_FOREST_ARGS, "--tune"),
    "save-models": (run_save_models, *_STORE_ARGS, "--export", *_FOREST_ARGS),
    "forecast": (run_forecast, *_STORE_ARGS, "--fixtures", "--export", *_FOREST_ARGS),
    "score": (run_score, *_STORE_ARGS, "--model", *_STREAM_SOURCE_ARGS),
    "chances": (run_chances, "--model", "--rows"),
    "stream": (run_stream, "stream", *_STORE_ARGS, *_STREAM_SOURCE_ARGS),
    "sql": (run_sql, "statement", *_STORE_ARGS),
    "name-tables": (run_name_tables, *_STORE_ARGS, "--database"),
    "settle": (run_settle, *_STORE_ARGS, "--pages"),
    "inspect": (run_inspect, "path", "--column"),
    "query": (run_query, "query", "--data"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, and show or write its result."""
    parser = argparse.ArgumentParser(
        prog="formguide",
        description="Football history, team form and goal predictions.",
    )
    run_command(parser, _COMMANDS, _ARGUMENTS, argv)
