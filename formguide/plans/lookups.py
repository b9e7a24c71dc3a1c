"""Join arbitrary team and opponent lag features to a league's fixtures."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from formguide.functions.numbers import nan_to_null
from formguide.operators.joins import lookup_join
from formguide.operators.ordering import BLOCK_ROWS, with_lookahead_columns
from formguide.plans import totals
from formguide.plans.training_table import league_fixtures
from formguide.schemas import DOUBLE, MEASURES, TABLE_HISTORY
from formguide.sources.scratch import materialize

_COLUMNS = {
    "totals": (*totals.TOTAL_KEY, *MEASURES),
    "league": tuple(TABLE_HISTORY.names),
}


@dataclass(frozen=True)
class Lookup:
    """A lag feature: ``column`` from the team 'totals' or 'league' history, ``lag`` matches before a fixture."""

    table: str
    column: str
    lag: int
    opponent: bool = False

    def __post_init__(self):
        if self.column not in _COLUMNS.get(self.table, ()) or self.lag < 0:
            raise ValueError(
                f"need a lag of at least 0 and a column of {_COLUMNS}, got {self}"
            )

    @property
    def name(self) -> str:
        """The output column name, such as xg_lag_2_opp."""
        return f"{self.column}_lag_{self.lag}{'_opp' if self.opponent else ''}"


def build_fixture_lookups(
    match_history: DataFrame,
    table_history: DataFrame,
    league: str,
    lookups: Sequence[Lookup],
) -> DataFrame:
    """Return the key columns of the league's training table, plus one column per lookup.

    History is only available for the league's teams. Opponent lags are relative to the opponent's own
    match rank. A match with a missing value or conflicting league values yields null and is not skipped.
    """
    if not lookups or len({spec.name for spec in lookups}) < len(lookups):
        raise ValueError("need at least one lookup, and no two of the same name")
    columns = {
        table: sorted({spec.column for spec in lookups if spec.table == table})
        for table in _COLUMNS
    }
    league_rows = table_history.filter(F.col("league") == league)
    sides = totals.aggregate_for_teams(
        match_history,
        league_rows,
        [name for name in columns["totals"] if name in MEASURES],
    )
    matches = totals.with_match_rank(sides.dropna(subset="h_a"))
    matches = lookup_join(
        matches,
        _get_consistent_values(league_rows, columns["league"]),
        ["team", "match_date"],
    )

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        prefixes = {"totals": "", "league": "league_"}
        return {
            spec.name: F.lead(prefixes[spec.table] + spec.column, spec.lag).over(window)
            for spec in lookups
        }

    max_lag = max(spec.lag for spec in lookups)
    matches = materialize(
        with_lookahead_columns(
            matches,
            ["team"],
            "match_rank",
            max_lag,
            build_lags,
            max(max_lag, BLOCK_ROWS),
        )
    )
    team_lags = matches.select(
        "match_id",
        "team",
        "match_rank",
        *(spec.name for spec in lookups if not spec.opponent),
    )
    fixtures = league_fixtures(match_history, table_history, league).join(
        team_lags, ["match_id", "team"], "left"
    )
    if opponent_aggs := [
        F.max_by(spec.name, "match_rank").alias(spec.name)
        for spec in lookups
        if spec.opponent
    ]:
        opponent_lags = matches.groupBy(
            "match_id", F.col("team").alias("opponent")
        ).agg(*opponent_aggs)
        fixtures = fixtures.join(opponent_lags, ["match_id", "opponent"], "left")
    return fixtures.select(
        "match_id",
        "match_date",
        "team",
        "opponent",
        "match_rank",
        *(spec.name for spec in lookups),
    )


def _get_consistent_values(league_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's value per team and date, or null unless all league rows have the same value."""

    def get_unique_value(name: str) -> Column:
        value = (
            nan_to_null(name) if TABLE_HISTORY[name].dataType == DOUBLE else F.col(name)
        )
        return F.when(
            (F.count(value) == F.count("*")) & (F.min(value) == F.max(value)),
            F.min(value),
        )

    grouped = league_rows.groupBy("team", F.to_date("kickoff").alias("match_date"))
    return grouped.agg(
        F.count("*").alias("candidates"),
        *(get_unique_value(c).alias(f"league_{c}") for c in columns),
    )
