"""Storage layout for the jobs' tables, quarantined records, reports and models."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formguide import schemas
from formguide.schemas import EXTRA_FIELDS, schema
from formguide.sources import folders, views
from formguide.sources.formats import CSV_WITH_HEADER
from formguide.sources.inputs import table_path
from formguide.sources.scratch import new_scratch_path
from formguide.sources.tables import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Store:
    """A collection of tables under one root directory. A table that has never been written reads as empty."""

    spark: SparkSession
    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """An empty store in a new folder under ``spark.checkpoint.dir``."""
        return cls(spark, new_scratch_path(spark, "store"))

    def start_from(self, data_dir: str, *table_names: str) -> "Store":
        """Initialize the named history tables as shallow clones of the input tables in ``data_dir``."""
        for name in table_names:
            self.history(name).start_from(table_path(data_dir, name))
        return self

    def table(self, name: str, table_schema: StructType, **options) -> StoredTable:
        """Return the named table; ``options`` are passed to ``StoredTable``."""
        return StoredTable(self.spark, f"{self.folder}/{name}", table_schema, **options)

    def history(self, name: str) -> StoredTable:
        """Return match_history, table_history or player_history.

        match_history is keyed by ``match_id`` for upserts; the others are partitioned by league and season.
        """
        layout = (
            {"key": ("match_id",)}
            if name == "match_history"
            else {"partition_by": ("league", "season")}
        )
        table_schema = schema(schemas.INPUT_TABLES[name], EXTRA_FIELDS)
        return self.table(name, table_schema, after_write=views.refresh_views, **layout)

    def name_history(self, database: str) -> None:
        """Register the three history tables in ``database`` as catalog views that refresh after every write."""
        location = folders.qualify_path(self.spark, f"{self.folder}/catalog")
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [database, location],
        )
        for name in schemas.HISTORY_TABLES:
            views.register_view(self.history(name), f"{database}.{name}")

    def stored_match_ids(self) -> DataFrame:
        """Return every stored ``match_id`` from an ID table that is incrementally synced with the match history."""
        id_table = self.table("stored_match_ids", schema(match_id=schemas.BIGINT))
        return id_table.follow(
            self.history("match_history"),
            lambda rosters: rosters.select("match_id").distinct(),
        )

    def rejected_pages(self, page_kind: str) -> StoredTable:
        """Return the quarantine table for pages of the given kind that failed to load."""
        return self.table(
            f"quarantine/{page_kind}_pages",
            schemas.REJECTED_PAGES,
            key=("url", "fetched_at", "reason"),
        )

    @property
    def training_export(self) -> StoredTable:
        """The CSV export of the training table, consumed by the modelling job."""
        return self.table(
            "training_export", schemas.TRAINING_DATA, file_format=CSV_WITH_HEADER
        )

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and return the stored rows."""
        stored_df = self.table(name, df.schema).replace(df)
        log.info("wrote %s/%s", self.folder, name)
        return stored_df

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Save ``df`` as the latest version of the named report and return the stored rows."""
        return self.keep(f"reports/{name}", df)

    def report_figures(self, name: str, **figures: float | str) -> DataFrame:
        """Log the given metrics and save them as a single-row report."""
        log.info("%s: %s", name, figures)
        return self.report(
            name, self.spark.createDataFrame(pa.Table.from_pylist([figures]))
        )

    def new_model_path(self, name: str) -> str:
        """Return a timestamped path for a new version of the named model."""
        return f"{self.folder}/models/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
