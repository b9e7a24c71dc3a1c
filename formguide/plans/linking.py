"""Record linkage between matches and league history entries, which have no match ids.

An entry and a match side are a candidate pair if they have the same home/away flag and normalized
team name, and their dates are at most a day apart. Pairs with equal scores rank first, then those
with the smallest date difference. A pair is linked if each is the other's unique best candidate.

Many clubs can share a name and a date, so candidate pairs are never enumerated. Instead, each dataset
is aggregated to the min and max id per rank, which are equal if and only if there is one candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.functions.numbers import total
from formguide.functions.text import folded_name
from formguide.operators.joins import lookup_join
from formguide.sources.scratch import materialize

ENTRY_KEY = (
    "league",
    "season",
    "team_id",
    "team",
    "kickoff",
    "h_a",
    "scored",
    "missed",
)

_LINK_COLUMNS = ("h_a", "name", "day", "score")


def with_match_ids(
    table_history: DataFrame, match_history: DataFrame, max_days: int = 1
) -> DataFrame:
    """Add a link ``status`` to every league history row, and a ``match_id`` where the status is 'linked'.

    Unlinked rows are 'unmatched' if they have no candidates and 'ambiguous' otherwise. Rows with the same
    ``ENTRY_KEY`` are treated as one entry. An entry with a null team, kickoff or side has no candidates,
    and a null score never counts as equal. Each match side is linked to at most one entry.
    """
    entries = materialize(
        table_history.select(*ENTRY_KEY)
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    goals = F.struct(
        F.col("scored").cast("double").alias("own"),
        F.col("missed").cast("double").alias("other"),
    )
    score = F.when(F.isnotnull("scored") & F.isnotnull("missed"), goals)
    entry_keys = _build_link_keys(
        entries.withColumns({"date": F.to_date("kickoff"), "score": score})
    )
    side_keys = _build_link_keys(_get_match_sides(match_history))

    best_per_entry = _find_best_candidates(entry_keys, side_keys, max_days).withColumn(
        "has_candidates", F.lit(True)
    )
    best_per_side = _find_best_candidates(side_keys, entry_keys, max_days).selectExpr(
        "best AS id", "id AS best", "id AS match_id"
    )
    links = lookup_join(best_per_entry.drop("h_a"), best_per_side, ["id", "best"])
    status = (
        F.when(F.isnotnull("match_id"), "linked")
        .when(F.col("has_candidates"), "ambiguous")
        .otherwise("unmatched")
    )
    link_results = entries.join(links, "id", "left").select(
        *ENTRY_KEY, status.alias("status"), "match_id"
    )
    return lookup_join(table_history, link_results, ENTRY_KEY, match_nulls=True)


def _get_match_sides(match_history: DataFrame) -> DataFrame:
    """Return one row per match ``id``, side, team and ``date``, with the ``score`` from that side's perspective."""
    rosters = match_history.filter(F.col("h_a").isin("h", "a")).groupBy(
        "match_id", "h_a", "team", "match_date"
    )
    totals = materialize(
        rosters.agg(*(total(name).alias(name) for name in ("goals", "own_goals")))
    )
    scores = totals.groupBy("match_id").agg(
        *(F.expr(f"sum(if(h_a = '{s}', goals, own_goals)) AS {s}") for s in "ha")
    )
    score = "if(h_a = 'h', struct(h AS own, a AS other), struct(a AS own, h AS other)) AS score"
    return lookup_join(totals, scores, ["match_id"]).selectExpr(
        "match_id AS id", "h_a", "team", "match_date AS date", score
    )


def _build_link_keys(df: DataFrame) -> DataFrame:
    valid_rows = df.dropna(subset=["h_a", "team", "date"])
    keys = {"name": folded_name(F.col("team")), "day": F.unix_date("date")}
    return materialize(valid_rows.withColumns(keys).select("id", *_LINK_COLUMNS))


def _find_best_candidates(
    source: DataFrame, target: DataFrame, max_days: int
) -> DataFrame:
    """Return the ``best`` target id for each ``id`` and ``h_a`` in ``source`` with candidates, or null on a tie."""

    def add_wildcard_score(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "score", F.explode(F.array_distinct(F.array("score", F.lit(None))))
        )

    day_offset = F.col("shift")
    candidates = add_wildcard_score(target).withColumn(
        "shift", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
    )
    rank = F.abs(day_offset) + F.isnull("score").cast("int") * (max_days + 1)
    candidates = candidates.withColumn("day", F.col("day") + day_offset).groupBy(
        *_LINK_COLUMNS, rank.alias("rank")
    )
    candidates = candidates.agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    min_id = F.min(F.struct("rank", "least"))["least"]
    max_id = F.max(F.struct(-F.col("rank"), "greatest"))["greatest"]
    joined = lookup_join(
        add_wildcard_score(source), candidates, _LINK_COLUMNS, "inner", match_nulls=True
    )
    return joined.groupBy("id", "h_a").agg(
        F.when(min_id == max_id, min_id).alias("best")
    )
