"""Queries on the CSV archive of roster entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.functions.numbers import total
from formguide.jobs.archive import CsvArchive, import_lines
from formguide.plans import csv_lines
from formguide.sources.inputs import read_table
from formguide.sources.store import Store


def import_match_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line of the archive into typed columns, with a reject reason for invalid lines."""
    return import_lines(
        read_table(spark, data_dir, "match_csv"), Store.scratch(spark)
    ).drop("file_name", "line_text")


def match_csv_column_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archive file's valid record count and maximum match id, date, goals and expected goals."""
    return csv_lines.compute_column_maxima(
        read_table(spark, data_dir, "match_csv"),
        ["match_id", "match_date", "goals", "xg"],
    )


def append_match_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append fetched matches missing from the archive, then read it back and aggregate per match and team."""
    archive = CsvArchive.restore(
        read_table(spark, data_dir, "match_csv"), Store.scratch(spark)
    )
    records = archive.append_fetched(read_table(spark, data_dir, "raw_pages"))
    return records.groupBy("match_id", "team").agg(
        F.count("*").alias("records"),
        F.bool_or("appended").alias("appended"),
        total("goals").alias("goals"),
        total("xg").alias("xg"),
    )
