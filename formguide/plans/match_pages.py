"""Parse match pages into roster rows. An invalid page is rejected in full without affecting other pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.functions import markup, payloads
from formguide.operators.filters import filter_without_pushdown
from formguide.schemas import MATCH_HISTORY, REJECTED_PAGES
from formguide.site import ROSTERS_MARKER

# Maps match history columns to their source fields in a roster entry's payload.
ENTRY_FIELDS = {
    "h_a": "h_a",
    "roster_id": "id",
    "player_id": "player_id",
    "player": "player",
    "minutes_played": "time",
    "own_goals": "own_goals",
    "goals": "goals",
    "shots": "shots",
    "xg": "xG",
    "key_passes": "key_passes",
    "assists": "assists",
    "xa": "xA",
    "xg_chain": "xGChain",
    "xg_buildup": "xGBuildup",
}

_SIDE_SCHEMA = "map<string, map<string, string>>"


def with_header(pages: DataFrame) -> DataFrame:
    """Add each page's title, home_team, away_team and match_date."""
    visible_html = F.col("_visible")
    header_fields = {
        "title": markup.extract_title(visible_html),
        "home_team": markup.extract_label(visible_html, "team-home"),
        "away_team": markup.extract_label(visible_html, "team-away"),
    }
    return (
        pages.withColumn("_visible", markup.strip_scripts_and_comments(F.col("html")))
        # Decode all three fields in one expression so the large HTML entity map appears in the plan only once.
        .withColumn(
            "_texts", F.transform(F.array(*header_fields.values()), markup.plain_text)
        )
        .withColumns(
            {name: F.get("_texts", index) for index, name in enumerate(header_fields)}
        )
        .withColumn("match_date", markup.title_date(F.col("title")))
        .drop("_visible", "_texts")
    )


def _parse_rosters(payload: Column) -> Column:
    options = {**payloads.STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"}
    return F.from_json(
        payload, f"h {_SIDE_SCHEMA}, a {_SIDE_SCHEMA}, misfit string", options
    )


def _has_no_null_entries(side: Column) -> Column:
    return side.isNotNull() & F.forall(
        F.map_values(side), lambda entry: entry.isNotNull()
    )


def parsed(pages: DataFrame) -> DataFrame:
    """Add each page's header columns, parsed ``rosters`` and rejection ``reason`` (null for valid pages)."""
    payload = F.col("_payload")
    rosters = F.col("rosters")
    rosters_valid = (
        rosters["misfit"].isNull()
        & _has_no_null_entries(rosters["h"])
        & _has_no_null_entries(rosters["a"])
    )
    reject_reason = (
        F.when(payload.isNull(), "no_payload")
        .when(~payloads.is_json(payload), "bad_json")
        .when(~rosters_valid, "bad_rosters")
        .when(F.col("match_date").isNull(), "bad_date")
    )
    return (
        with_header(pages)
        .withColumn(
            "_payload",
            payloads.extract_embedded_json(
                markup.scripts(F.col("html")), ROSTERS_MARKER
            ),
        )
        .withColumn("rosters", _parse_rosters(payload))
        .withColumn("reason", reject_reason)
        .drop("_payload")
    )


def has_entries() -> Column:
    """Return whether a parsed page is valid and has at least one roster entry."""
    return F.col("reason").isNull() & (F.size("rosters.h") + F.size("rosters.a") > 0)


def rejected(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that failed validation, in the quarantine table schema."""
    return filter_without_pushdown(parsed_pages, F.isnotnull("reason")).select(
        *REJECTED_PAGES.names
    )


def roster_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one match history row per roster entry, with unknown fields in ``extra``."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("rosters.h").alias("entries")),
        F.struct(F.col("away_team").alias("team"), F.col("rosters.a").alias("entries")),
    )
    entry = F.col("entry")
    return (
        parsed_pages.select(
            "match_id", "match_date", F.inline(F.when(F.col("reason").isNull(), sides))
        )
        .select(
            "match_id",
            "match_date",
            "team",
            F.explode(F.map_values("entries")).alias("entry"),
        )
        .withColumns(payloads.cast_fields(entry, ENTRY_FIELDS, MATCH_HISTORY))
        .select(
            *MATCH_HISTORY.names,
            payloads.extract_unknown_fields(entry, ENTRY_FIELDS.values()).alias(
                "extra"
            ),
        )
    )
