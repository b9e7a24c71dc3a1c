"""Jobs that import the CSV roster archive and append newly fetched matches to it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.jobs.ingest import extract_rosters
from formguide.plans import csv_lines, pages
from formguide.schemas import MATCH_HISTORY
from formguide.sources.formats import CSV_WITHOUT_HEADER
from formguide.sources.scratch import materialize
from formguide.sources.store import Store
from formguide.sources.tables import StoredTable

# Records may contain quoted newlines, so the line separator also includes a Unicode noncharacter.
_RESTORED_LINE_END = "\ufdd0\n"


def import_lines(lines_df: DataFrame, store: Store) -> DataFrame:
    """Parse archive lines, store the valid rows, quarantine the rejected rows and return both."""
    parsed_df = materialize(csv_lines.parse_lines(lines_df))
    store.keep("imported_rosters", csv_lines.accepted(parsed_df))
    rejected_df = parsed_df.filter(F.isnotnull("reject_reason"))
    store.keep(
        "quarantine/csv_lines", rejected_df.select(*lines_df.columns, "reject_reason")
    )
    return parsed_df


@dataclass(frozen=True)
class CsvArchive:
    """A CSV archive made up of read-only files under ``legacy_path`` and appended files in ``store``.

    Legacy files are split on ``line_end`` (any newline by default), so an unbalanced quote corrupts
    only one record. Appended files are known to be well formed and are read as CSV.
    """

    legacy_path: str
    store: Store
    line_end: str | None = None

    @classmethod
    def restore(cls, lines_df: DataFrame, store: Store) -> "CsvArchive":
        """Write archive lines back to text files in line order, partitioned by file name."""
        path = f"{store.folder}/csv_archive/legacy"
        sorted_df = lines_df.orderBy("file_name", "line_id").select(
            "file_name", "line_text"
        )
        sorted_df.write.partitionBy("file_name").text(path, lineSep=_RESTORED_LINE_END)
        return cls(path, store, _RESTORED_LINE_END)

    def append_fetched(self, raw_pages_df: DataFrame) -> DataFrame:
        """Append fetched matches that are not yet in the archive.

        Returns all records as read back from the files; ``appended`` flags those written by this call.
        """
        existing_df = materialize(self.records())
        new_pages_df = pages.get_latest_per_match(raw_pages_df).join(
            existing_df.select("match_id").distinct(), "match_id", "anti"
        )
        appended_df = self._appended.append(extract_rosters(new_pages_df, self.store))
        return existing_df.withColumn("appended", F.lit(False)).union(
            appended_df.withColumn("appended", F.lit(True))
        )

    def records(self) -> DataFrame:
        """Read the archive's valid records using the match history schema."""
        lines_df = self.store.spark.read.text(
            self.legacy_path, lineSep=self.line_end, recursiveFileLookup=True
        )
        return csv_lines.accepted(
            csv_lines.parse_lines(lines_df.toDF("line_text"))
        ).union(self._appended.read())

    @property
    def _appended(self) -> StoredTable:
        return self.store.table(
            "csv_archive/appended", MATCH_HISTORY, file_format=CSV_WITHOUT_HEADER
        )
