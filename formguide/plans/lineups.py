"""Lineup form features, based on each player's recent appearances across all clubs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from formguide.functions.numbers import total
from formguide.operators.joins import lookup_join
from formguide.operators.ordering import with_lookahead_columns, with_row_number
from formguide.plans.form import FORM_MATCHES
from formguide.plans.totals import TOTAL_KEY
from formguide.sources.scratch import materialize

# Maps each feature to the roster column it sums.
FORM_MEASURES = {
    "form_minutes": "minutes_played",
    "form_goals": "goals",
    "form_xg": "xg",
    "form_xa": "xa",
}


def compute_lineup_form(
    match_history: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """For each side of a match, aggregate its players' last ``window_size`` appearances before the match date.

    Sums are always divided by ``window_size``. ``newcomers`` counts players with no earlier appearance.
    """
    grouped = match_history.dropna(subset=["player_id", "h_a"]).groupBy(
        "player_id", *TOTAL_KEY
    )
    appearances = materialize(
        grouped.agg(
            *(total(column).alias(name) for name, column in FORM_MEASURES.items())
        )
    )
    ranked = with_row_number(
        appearances,
        ["player_id"],
        [F.desc("match_date"), "match_id", "team", "h_a"],
        "rank",
    )

    def build_rolling_sums(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.sum(name).over(window.rowsBetween(1, window_size))
            for name in FORM_MEASURES
        }

    # Use the last-ranked appearance per player and date, since its window covers only earlier dates.
    keys = ["player_id", "match_date"]
    player_form = with_lookahead_columns(
        ranked, ["player_id"], "rank", window_size, build_rolling_sums
    ).groupBy(*keys)
    player_form = player_form.agg(
        *(F.max_by(name, "rank").alias(name) for name in FORM_MEASURES)
    )
    return (
        lookup_join(appearances.drop(*FORM_MEASURES), player_form, keys)
        .groupBy(*TOTAL_KEY)
        .agg(
            F.count("*").alias("players"),
            F.count_if(F.isnull("form_minutes")).alias("newcomers"),
            *(
                (F.coalesce(F.sum(name), F.lit(0.0)) / window_size).alias(name)
                for name in FORM_MEASURES
            ),
        )
    )
