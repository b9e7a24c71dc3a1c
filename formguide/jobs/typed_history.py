"""Build history tables with every payload field as a typed column, so analysts can query new fields."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from formguide.jobs import ingest
from formguide.plans import league_pages, pages
from formguide.plans.league_pages import Competitions
from formguide.plans.typed_fields import (
    get_added_columns,
    nested_fields,
    with_typed_fields,
)
from formguide.schemas import HISTORY_TABLES, INPUT_TABLES, STRING, schema
from formguide.session import run_concurrently
from formguide.sources.inputs import create_small_dataframe
from formguide.sources.scratch import materialize
from formguide.sources.store import Store
from formguide.sources.tables import StoredTable


def write_typed_history(
    raw_pages: DataFrame, store: Store, competitions: Competitions = Competitions()
) -> None:
    """Rebuild the three history tables under ``typed/`` from the latest pages, skipping unparseable pages."""
    leagues = ingest.read_league_pages(raw_pages, competitions, "teams", "players")
    extractors = {
        "table_history": lambda: league_pages.team_rows(leagues),
        "player_history": lambda: league_pages.player_rows(leagues),
        "match_history": lambda: ingest.extract_rosters(
            pages.get_latest_per_match(raw_pages), store
        ),
    }

    def rebuild_table(table_name: str) -> None:
        extracted_df = materialize(extractors[table_name]())
        typed_df = with_typed_fields(
            extracted_df,
            nested_fields(table_name),
            earlier=read_typed_history(store, table_name).schema,
        )
        _typed_table(store, table_name, typed_df.schema).replace(typed_df)

    run_concurrently(
        store.spark, *(partial(rebuild_table, table_name) for table_name in extractors)
    )


def read_typed_history(store: Store, table_name: str) -> DataFrame:
    """Read the last complete version of a typed history table, taking added columns from its Parquet schema."""
    base_table = _typed_table(store, table_name, INPUT_TABLES[table_name])
    if not base_table.read().inputFiles():
        return base_table.read()
    added_schema = StructType(
        get_added_columns(store.spark.read.parquet(*base_table.locations()).schema)
    )
    return _typed_table(
        store, table_name, schema(INPUT_TABLES[table_name], added_schema)
    ).read()


def list_added_fields(store: Store) -> DataFrame:
    """Return the column name and data type of each undeclared field in the typed history tables."""
    rows = [
        (
            table_name,
            column.metadata["field"],
            column.name,
            column.dataType.simpleString(),
        )
        for table_name in HISTORY_TABLES
        for column in get_added_columns(read_typed_history(store, table_name).schema)
    ]
    return create_small_dataframe(
        store.spark,
        rows,
        schema(table_name=STRING, field=STRING, column_name=STRING, kind=STRING),
    )


def _typed_table(
    store: Store, table_name: str, table_schema: StructType
) -> StoredTable:
    return store.table(
        f"typed/{table_name}",
        table_schema,
        partition_by=store.history(table_name).partition_by,
    )
