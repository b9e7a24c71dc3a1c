"""Data quality checks on the history tables, for issues that would silently distort features or labels."""

from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.functions.numbers import is_finite, total, sum_or_zero
from formguide.functions.text import folded_name
from formguide.operators.joins import lookup_join
from formguide.plans import match_pages, pages
from formguide.plans.form import get_daily_league_values
from formguide.plans.totals import TOTAL_KEY, aggregate_per_side
from formguide.schemas import HISTORY_TABLES, LEAGUE_METRICS, MEASURES, PLAYER_HISTORY
from formguide.sources.scratch import materialize

SEASON_START_MONTH = 8

# A HyperLogLog sketch with 2^14 registers has a standard error below 1%.
_SKETCH_BITS = 14


def audit_ingest_completeness(
    raw_pages: DataFrame, match_history: DataFrame
) -> DataFrame:
    """Count matches by sitemap presence, match history presence and page parse status."""
    fetched = match_pages.parsed(pages.get_latest_per_match(raw_pages)).select(
        "match_id",
        F.when(F.isnull("reason"), "accepted").otherwise("rejected").alias("page"),
    )
    listed = pages.get_listed_matches(raw_pages).select(
        "match_id", F.lit(True).alias("listed")
    )
    stored = (
        match_history.select("match_id").distinct().withColumn("stored", F.lit(True))
    )
    return (
        listed.join(stored, "match_id", "full")
        .join(fetched, "match_id", "full")
        .fillna({"listed": False, "stored": False, "page": "none"})
        .groupBy("listed", "stored", "page")
        .agg(
            F.count("*").alias("matches"),
            F.min("match_id").alias("min_match_id"),
            F.max("match_id").alias("max_match_id"),
        )
    )


def find_match_faults(match_history: DataFrame) -> DataFrame:
    """Return one row per stored match and failed structural check. Valid matches are omitted."""
    # A single roster entry that fails one of these checks flags the whole match.
    entry_checks = {
        "empty_team": "team = ''",
        "unknown_side": "h_a IS NULL OR h_a NOT IN ('h', 'a')",
        "missing_measure": " OR ".join(
            f"{name} IS NULL OR isnan({name})" for name in MEASURES
        ),
    }
    flags = {**entry_checks, "home": "h_a <=> 'h'", "away": "h_a <=> 'a'"}
    appearances = materialize(
        match_history.groupBy("match_id", "match_date", "team").agg(
            F.count("*").alias("entries"),
            *(F.bool_or(F.expr(check)).alias(name) for name, check in flags.items()),
        )
    )
    team_dates = appearances.groupBy("team", "match_date").agg(
        (F.count("*") > 1).alias("same_day")
    )
    duplicates = (
        match_history.filter(F.col("roster_id").isNotNull())
        .groupBy("match_id", "roster_id")
        .agg((F.count("*") > 1).alias("repeated_entry"))
        .filter("repeated_entry")
        .drop("roster_id")
        .distinct()
    )
    match_checks = {
        "team_count": F.count_distinct("team") != 2,
        "missing_side": ~(F.bool_or("home") & F.bool_or("away")),
        "several_dates": F.min("match_date") != F.max("match_date"),
        **{name: F.bool_or(name) for name in (*entry_checks, "same_day")},
    }
    return (
        lookup_join(appearances, team_dates.filter("same_day"), ["team", "match_date"])
        .groupBy("match_id")
        .agg(
            F.sum("entries").alias("roster_rows"),
            *(check.alias(name) for name, check in match_checks.items()),
        )
        .join(duplicates, "match_id", "left")
        .unpivot(
            ["match_id", "roster_rows"],
            [*match_checks, "repeated_entry"],
            "fault",
            "found",
        )
        .filter("found")
        .select("match_id", "fault", "roster_rows")
    )


def find_unmatched_names(
    match_history: DataFrame, table_history: DataFrame
) -> DataFrame:
    """Return team names missing from the league history, with a suggestion based on the normalized name."""
    known_teams = table_history.select("team").dropna().distinct()
    suggestions = (
        known_teams.withColumn("folded", folded_name(F.col("team")))
        .groupBy("folded")
        .agg(F.count("*").alias("candidates"), F.min("team").alias("suggestion"))
    )
    unmatched = (
        match_history.groupBy("team")
        .agg(
            F.count("*").alias("roster_rows"),
            F.count_distinct("match_id").alias("matches"),
        )
        .join(known_teams, "team", "left_anti")
        .withColumn("folded", folded_name(F.col("team")))
    )
    return (
        lookup_join(unmatched, suggestions, ["folded"], match_nulls=True)
        .fillna({"candidates": 0})
        .drop("folded")
    )


def _own_goals_by_others(sides: DataFrame) -> DataFrame:
    """Compute opponent own goals per match and team, as the match total minus the team's total."""
    own_goals = F.col("own_goals")
    # Infinities cannot be subtracted back out of a sum, so count them separately.
    terms = {
        "finite": F.when(is_finite(own_goals), own_goals).otherwise(0.0),
        "above": (own_goals == inf).cast("int"),
        "below": (own_goals == -inf).cast("int"),
    }
    team_totals = sides.groupBy("match_id", "team").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    match_totals = team_totals.groupBy("match_id").agg(
        *(F.sum(name).alias(f"all_{name}") for name in terms)
    )
    infinity_expr = "if(all_above > above, double('inf'), 0) - if(all_below > below, double('inf'), 0)"
    return lookup_join(team_totals, match_totals, ["match_id"], "inner").selectExpr(
        "match_id",
        "team",
        f"all_finite - finite + {infinity_expr} AS opponent_own_goals",
    )


def find_label_mismatches(
    match_history: DataFrame, table_history: DataFrame
) -> DataFrame:
    """Return team goal totals that differ from the official score, flagging those explained by own goals."""
    official_scores = (
        table_history.groupBy("team", F.to_date("kickoff").alias("match_date"))
        .agg(F.min("scored").alias("scored"), F.max("scored").alias("highest"))
        .filter(F.col("scored") == F.col("highest"))
    )
    sides = materialize(aggregate_per_side(match_history, ["goals", "own_goals"]))
    return (
        lookup_join(
            sides.filter(F.col("h_a").isNotNull()),
            official_scores,
            ["team", "match_date"],
            "inner",
        )
        .filter(F.col("goals") != F.col("scored"))
        .join(_own_goals_by_others(sides), ["match_id", "team"])
        .select(*TOTAL_KEY, "goals", "scored", "opponent_own_goals")
        .withColumn(
            "explained", F.col("goals") + F.col("opponent_own_goals") == F.col("scored")
        )
    )


def find_mirror_mismatches(
    match_history: DataFrame, table_history: DataFrame
) -> DataFrame:
    """Return matches whose home and away league rows have inconsistent results or pressing metrics.

    One side's win must be the other's loss, and its PPDA must equal the other's PPDA allowed. A mismatch
    indicates values recorded under the wrong team or date. Nulls do not count as mismatches.
    """
    sides = match_history.select(*TOTAL_KEY).filter(F.col("h_a").isNotNull()).distinct()
    sides = lookup_join(
        sides, get_daily_league_values(table_history, ["team"]), ["team", "match_date"]
    )
    matches = sides.groupBy("match_id", "match_date").agg(
        F.count("*").alias("sides"),
        *(
            F.max(
                F.when(F.col("h_a") == side[0], F.struct("team", *LEAGUE_METRICS))
            ).alias(side)
            for side in ("home", "away")
        ),
    )

    def has_mismatch(*column_pairs: tuple[str, str]) -> Column:
        conditions = (
            f"home.{left} != away.{right} OR home.{right} != away.{left}"
            for left, right in column_pairs
        )
        return F.expr(f"({' OR '.join(conditions)}) IS TRUE")

    return (
        matches.filter("sides = 2")
        .select(
            "match_id",
            "match_date",
            F.col("home.team").alias("home_team"),
            F.col("away.team").alias("away_team"),
            has_mismatch(("wins", "loses"), ("draws", "draws")).alias("results_differ"),
            has_mismatch(
                ("ppda_att", "ppda_allowed_att"), ("ppda_def", "ppda_allowed_def")
            ).alias("pressing_differs"),
        )
        .filter("results_differ OR pressing_differs")
    )


def _season_of_match() -> Column:
    start_year = F.year("match_date") - (
        F.month("match_date") < SEASON_START_MONTH
    ).cast("int")
    return start_year.cast("string").alias("season")


def summarize_history_by_season(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count, team count and total xG per season for the three history tables in ``database``."""

    def read_table(table: str) -> DataFrame:
        season = _season_of_match() if table == "match_history" else "season"
        return spark.table(f"{database}.{table}").select(
            F.lit(table).alias("table_name"), season, "team", "xg"
        )

    metrics = (
        F.count("*").alias("stored_rows"),
        F.count_distinct("team").alias("teams"),
        total("xg").alias("total_xg"),
    )
    return (
        reduce(DataFrame.union, map(read_table, HISTORY_TABLES))
        .groupBy("table_name", "season")
        .agg(*metrics)
    )


def reconcile_players(player_history: DataFrame, match_history: DataFrame) -> DataFrame:
    """Reconcile each player's published games and goals per season against the roster totals."""
    published_totals = (
        player_history.select(*PLAYER_HISTORY.names)
        .filter(F.col("player_id").isNotNull())
        .distinct()
        .groupBy("player_id", "season")
        .agg(
            sum_or_zero("games").alias("listed_games"),
            sum_or_zero("goals").alias("listed_goals"),
        )
    )
    roster_totals = match_history.groupBy("player_id", _season_of_match()).agg(
        F.count("*").alias("roster_games"), total("goals").alias("roster_goals")
    )
    status = (
        F.when(F.col("roster_games") < F.col("listed_games"), "missing")
        .when(F.col("roster_games") > F.col("listed_games"), "extra")
        .when(F.col("roster_goals") != F.col("listed_goals"), "goals_differ")
        .otherwise("ok")
    )
    return (
        published_totals.join(roster_totals, ["player_id", "season"], "left")
        .fillna(0)
        .withColumn("status", status)
    )


def estimate_distinct_counts(match_history: DataFrame) -> DataFrame:
    """Estimate distinct match, team and player counts per calendar year and overall (period 'all').

    HyperLogLog sketches are built once per year and then merged to get the overall counts.
    """
    # Hash team names because sketches ignore empty strings.
    sketch_inputs = {
        "matches": F.col("match_id"),
        "teams": F.xxhash64("team"),
        "players": F.col("player_id"),
    }
    yearly = match_history.groupBy(F.year("match_date").alias("year")).agg(
        F.count("*").alias("roster_rows"),
        *(
            F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    overall = yearly.agg(
        F.lit("all").alias("period"),
        sum_or_zero("roster_rows").alias("roster_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    # An unmerged sketch's estimate depends on input order, so union each sketch with itself.
    return (
        yearly.select(
            F.format_string("%04d", "year").alias("period"),
            "roster_rows",
            *sketch_inputs,
        )
        .unionByName(overall)
        .withColumns(
            {
                name: F.hll_sketch_estimate(F.hll_union(name, name))
                for name in sketch_inputs
            }
        )
    )


def summarize_crawl(
    latest_pages: DataFrame,
    listings: DataFrame,
    table_history: DataFrame,
    player_history: DataFrame,
    match_history: DataFrame,
) -> DataFrame:
    """Return each crawled URL with its sitemap listing count, or the stored row counts for its match or league season.

    Counts that do not apply to the page kind are null.
    """
    count_specs = {
        "listings": ("sitemap", listings, ["url"]),
        "roster_rows": ("match", match_history, ["match_id"]),
        "team_rows": ("league", table_history, ["league", "season"]),
        "player_rows": ("league", player_history, ["league", "season"]),
    }
    summary = pages.with_url_keys(latest_pages.drop("html"))
    for name, (kind, df, join_keys) in count_specs.items():
        summary = lookup_join(
            summary, df.groupBy(*join_keys).agg(F.count("*").alias(name)), join_keys
        )
        summary = summary.withColumn(
            name, F.when(F.col("kind") == kind, F.coalesce(name, F.lit(0)))
        )
    return summary.select(
        "url", "kind", "copies", "fetched_at", "html_md5", *count_specs
    )
