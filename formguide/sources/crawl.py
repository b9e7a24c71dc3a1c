"""Read a crawler's output directory in place: one file per response, plus logs that map fetches to files.

The logs are stored in the ``log`` subdirectory and contain one JSON line per fetch::

    {"url": "https://scores.example/match/7", "fetched_at": "2021-10-04T03:00:00", "file": "week-40/0001.html"}

``file`` is relative to the crawl directory and contains only the UTF-8 response. The log is needed
because not every URL can be stored in a file name, and because Spark scans skip empty files. A fetch
whose file is empty or missing is treated as an empty page.

Files are listed and read on the executors. Spark's file source is only a fallback for directories that
Arrow cannot open, as it needs enough driver memory to hold the entire listing.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formguide.functions import markup, urls
from formguide.operators.joins import lookup_join, split_by_bitmap
from formguide.operators.ordering import greatest_per_key
from formguide.schemas import STRING, TIMESTAMP, schema
from formguide.sources import folders
from formguide.sources.file_trees import FileTree
from formguide.sources.scratch import materialize

FETCH_LOG = schema(url=STRING, fetched_at=TIMESTAMP, file=STRING)

_SITEMAPS_PER_SCAN = 10_000


def _input_file_path() -> Column:
    """Return the decoded path of each row's source file. Spark reports a URI, so ``+`` must not decode to a space."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )


def read_sitemap_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Return ``path`` and ``location`` for each complete loc element in the ``*.xml`` files at or under ``paths``.

    The XML source streams each file, so a valid sitemap is never loaded as a single string. For a
    truncated or malformed file, it returns the raw text as a corrupt record, and all complete
    elements are extracted from that text instead.
    """
    options = {
        "rowTag": "loc",
        "valueTag": "location",
        "columnNameOfCorruptRecord": "damaged",
    }
    reader = (
        spark.read.format("xml")
        .schema("location STRING, damaged STRING")
        .options(**options)
    )
    records = reader.load(
        list(map(folders.glob_literal, paths)),
        recursiveFileLookup=True,
        pathGlobFilter="*.xml",
    )
    records = materialize(records.withColumn("path", _input_file_path()))
    corrupt = (
        records.filter(F.isnotnull("damaged"))
        .select("path", "damaged")
        .dropDuplicates(["path"])
    )
    valid = lookup_join(
        records.select("path", "location").dropna(),
        corrupt.select("path"),
        ["path"],
        "left_anti",
    )
    return valid.union(
        corrupt.select("path", F.explode(markup.sitemap_locations(F.col("damaged"))))
    )


@dataclass(frozen=True)
class Crawl:
    """A directory of crawled files and their fetch logs."""

    spark: SparkSession
    folder: str

    def fetches(self) -> DataFrame:
        """Return ``url``, ``fetched_at`` and ``file`` for every logged fetch. A missing field fails the read."""
        log_df = self.spark.read.json(
            f"{folders.glob_literal(self.folder)}/log", FETCH_LOG, mode="FAILFAST"
        )
        errors = {
            name: F.raise_error(f"a fetch logged in {self.folder} has no {name}")
            for name in FETCH_LOG.names
        }
        return log_df.withColumns(
            {name: F.coalesce(name, error) for name, error in errors.items()}
        )

    def files(self) -> DataFrame:
        """Return the relative path (``file``) and ``content`` of each non-empty file, excluding logs."""
        return (
            self._tree.with_contents(self._listed_files())
            if self._tree
            else self._scanned_files()
        )

    def unlogged_files(self) -> DataFrame:
        """Return the files that have no log entry and are therefore never loaded."""
        files = self._listed_files() if self._tree else self._scanned_files()
        return files.select("file").join(
            self.fetches().hint("merge"), "file", "left_anti"
        )

    def newest_pages(self) -> DataFrame:
        """Return the latest ``fetched_at``, ``file``, ``html_md5`` and ``html`` for each ``url``.

        ``copies`` is the URL's total fetch count. Only files with the URL's latest timestamp are
        shuffled, and ties are broken by the greatest content.
        ``html`` is null for sitemaps stored as XML files, which :meth:`sitemap_locations` reads instead.
        """
        fetches = materialize(self.fetches())
        latest = fetches.groupBy("url").agg(
            F.max("fetched_at").alias("fetched_at"), F.count("*").alias("copies")
        )
        latest = materialize(
            lookup_join(
                fetches, latest.hint("merge"), ["url", "fetched_at"], "inner"
            ).distinct()
        )
        # Add an empty fallback row for each fetch; any non-empty content ranks above it.
        candidates = self._with_contents(latest).unionByName(
            latest.withColumn("content", F.lit(b""))
        )
        is_xml = (urls.kind(F.col("url")) == "sitemap") & F.col("file").endswith(".xml")
        html = F.when(~is_xml, F.make_valid_utf8(F.col("content").cast("string")))
        latest_pages = greatest_per_key(candidates, ["url"], ["content", "file"])
        return latest_pages.withColumns(
            {"html_md5": F.md5("content"), "html": html}
        ).drop("content")

    def sitemap_locations(self, latest_pages: DataFrame) -> DataFrame:
        """Return a (``url``, ``location``) row for each sitemap entry in ``latest_pages``, including duplicates."""
        sitemaps = latest_pages.filter(urls.kind(F.col("url")) == "sitemap")
        result = sitemaps.select(
            "url", F.explode(markup.sitemap_locations(F.col("html"))).alias("location")
        )
        xml_files = sitemaps.filter(
            F.isnull("html") & (F.col("html_md5") != F.md5(F.lit(b"")))
        ).select("url", "file")
        xml_files = materialize(xml_files)
        # Pass explicit sitemap paths; otherwise the XML source would list every page to find them.
        for files in batched(
            xml_files.select("file").distinct().toLocalIterator(), _SITEMAPS_PER_SCAN
        ):
            entries = read_sitemap_files(
                self.spark, *(f"{self.folder}/{file}" for (file,) in files)
            )
            entries = entries.select(self._relative(F.col("path")), "location")
            result = result.union(
                lookup_join(entries, xml_files.hint("merge"), ["file"], "inner").select(
                    "url", "location"
                )
            )
        return result

    @cached_property
    def _tree(self) -> FileTree | None:
        return FileTree.at(self.spark, self.folder)

    def _listed_files(self) -> DataFrame:
        return self._tree.listing().filter(~F.col("file").startswith("log/"))

    def _scanned_files(self) -> DataFrame:
        files = self.spark.read.load(
            folders.glob_literal(self.folder), "binaryFile", recursiveFileLookup=True
        )
        return files.select(self._relative(_input_file_path()), "content").filter(
            ~F.col("file").startswith("log/")
        )

    def _with_contents(self, fetches: DataFrame) -> DataFrame:
        """Add the file ``content`` to each fetch, dropping fetches whose file is missing or empty."""
        if self._tree:
            return self._tree.with_contents(
                lookup_join(
                    fetches, self._listed_files().hint("merge"), ["file"], "inner"
                )
            )
        return lookup_join(
            split_by_bitmap(self._scanned_files(), fetches, "file")[0],
            fetches,
            ["file"],
            "inner",
        )

    def _relative(self, path: Column) -> Column:
        root = folders.qualify_path(self.spark, self.folder).split(":", 1)[1].strip("/")
        return F.substr(
            F.regexp_replace(path, "^[^:]*:/*", ""), F.lit(len(root) + 2)
        ).alias("file")
