"""Streaming aggregations over roster rows. A match's rows may arrive out of order and across micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.operators.joins import split_by_bitmap
from formguide.operators.ordering import top_n_per_group
from formguide.plans.form import LAGGED_MEASURES
from formguide.plans.totals import TOTAL_KEY, latest_first, team_totals
from formguide.schemas import LAGS, MEASURES
from formguide.sources.scratch import materialize
from formguide.sources.store import Store
from formguide.streaming.batches import process_available_batches

_MAX_LAG = max(lag for _, lag in LAGS.values())
_TOTAL_COLUMNS = (*TOTAL_KEY, *LAGGED_MEASURES)


def follow_team_totals(arriving: DataFrame, store: Store) -> DataFrame:
    """Incrementally update and return the table of totals per team and match.

    The streaming query is stateless. Each micro-batch is aggregated and added to the stored totals
    with matching keys. A bitmap filter selects those rows without shuffling the rest of the table.
    """
    table = store.table(
        "team_match_totals", team_totals(arriving).schema, key=TOTAL_KEY
    )

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        totals_df = team_totals(batch_df)
        if table.locations():
            updates_df = materialize(totals_df)
            existing_df = split_by_bitmap(table.read(), updates_df, "match_id")[0].join(
                updates_df, list(TOTAL_KEY), "left_semi"
            )
            sum_exprs = (F.sum(name).alias(name) for name in ("entries", *MEASURES))
            totals_df = (
                updates_df.unionByName(existing_df).groupBy(*TOTAL_KEY).agg(*sum_exprs)
            )
        table.upsert(totals_df, tag=tag)

    process_available_batches(arriving, store, "team_match_totals", upsert_batch)
    return table.read()


def _compute_team_form(df: DataFrame) -> DataFrame:
    """Return each team's latest match totals as a ``recent`` array, with the lag features derived from it."""
    latest_df = top_n_per_group(
        team_totals(df, LAGGED_MEASURES),
        ["team"],
        latest_first(),
        _MAX_LAG,
        "match_rank",
    )
    recent_totals = F.sort_array(
        F.collect_list(F.struct("match_rank", *_TOTAL_COLUMNS))
    )
    lag_specs = {
        "last_match_id": ("match_id", 1),
        "last_match_date": ("match_date", 1),
        **LAGS,
    }
    return (
        latest_df.groupBy("team")
        .agg(recent_totals.alias("recent"))
        .withColumns(
            {
                name: F.get("recent", lag - 1)[field]
                for name, (field, lag) in lag_specs.items()
            }
        )
    )


def follow_team_form(arriving: DataFrame, store: Store) -> DataFrame:
    """Incrementally update and return the table of goals and expected goals in each team's last three matches.

    A match that falls outside the three-match window can never re-enter it. The only state needed is
    therefore those three totals, which are stored in the table itself and merged with each micro-batch.
    """
    table = store.table("team_form", _compute_team_form(arriving).schema, key=("team",))

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        existing_df = table.read().join(
            batch_df.select("team").distinct(), "team", "left_semi"
        )
        stored_totals_df = existing_df.select(F.inline("recent")).select(
            *_TOTAL_COLUMNS
        )
        table.upsert(
            _compute_team_form(
                batch_df.select(*_TOTAL_COLUMNS).union(stored_totals_df)
            ),
            tag=tag,
        )

    process_available_batches(arriving, store, "team_form", upsert_batch)
    return table.read().drop("recent")
