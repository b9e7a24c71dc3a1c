"""Tables with atomic overwrite, append and upsert.

Each write goes to a new versioned subdirectory and is committed once Spark adds its ``_SUCCESS`` marker.
Incomplete writes are therefore ignored, and readers get snapshot isolation. Nothing is renamed or
deleted, so these guarantees also hold on object stores. Concurrent writers are not supported.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formguide.operators.joins import split_by_bitmap
from formguide.schemas import BOOLEAN, schema
from formguide.sources import folders
from formguide.sources.formats import PARQUET, FileFormat
from formguide.sources.inputs import create_small_dataframe


class Commit(NamedTuple):
    """A completed write; its ``kind`` is 'link', 'replace', 'append' or 'upsert'."""

    number: int
    kind: str
    tag: str
    path: str


@dataclass(frozen=True)
class StoredTable:
    """A table stored in ``folder``. An upsert replaces all rows that match on the ``key`` columns.

    Appends and upserts accept an optional ``tag`` as an idempotency key. They are skipped if the tag
    is already committed, so a micro-batch can safely be replayed. The table is compacted once a read
    would have to merge more than ``compact_after`` commits. Above ``sift_after`` upserted rows, reads
    use a bitmap prefilter to avoid shuffling unaffected rows. The ``after_write`` callback is
    invoked with the table after each commit.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: FileFormat = PARQUET
    compact_after: int = 64
    sift_after: int = 1_000_000
    after_write: Callable[["StoredTable"], None] | None = None

    def start_from(self, path: str) -> "StoredTable":
        """Initialize the table as a shallow clone of the files at ``path``, unless it already has commits.

        The source files are referenced, not copied, and are never modified. They must remain in place
        until the table is first overwritten.
        """
        if not self._writes():
            link_path = self._next_path("link")
            folders.write_text(
                self.spark,
                f"{link_path}/target",
                folders.qualify_path(self.spark, path),
            )
            folders.write_text(self.spark, f"{link_path}/_SUCCESS", "")
            self._announce()
        return self

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        active_commits = self.live_writes()
        if not active_commits:
            return self._empty()
        upserts = [commit for commit in active_commits if commit.kind == "upsert"]
        if not upserts:
            return reduce(
                DataFrame.union, (self._scan(commit.path) for commit in active_commits)
            )
        df = self._scan_numbered(active_commits).filter(F.col("_deleted").isNull())
        if len(active_commits) > 1:
            df = self._without_outdated(df, self._scan_numbered(upserts))
        return df.select(*self.schema.names)

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self._scan(self._write(df.select(*self.schema.names), "replace", tag))

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append ``df`` and return the appended rows. Nothing is written if ``df`` is empty."""
        if self.has(tag) or df.isEmpty():
            return self._empty()
        path = self._write(df.select(*self.schema.names), "append", tag)
        self._compact_if_due()
        return self._scan(path)

    def upsert(
        self, df: DataFrame, delete: DataFrame | None = None, tag: str = ""
    ) -> None:
        """Delete the existing rows whose key appears in ``df`` or ``delete``, then insert ``df``."""
        if not self.key:
            raise ValueError(f"{self.folder} has no key to upsert by")
        if self.has(tag):
            return
        changes = df.select(*self.schema.names)
        if delete is not None:
            tombstones = delete.select(*self.key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, "upsert", tag)
        self._compact_if_due()

    def appended(self, tag_prefix: str) -> DataFrame:
        """Return the rows of every append whose tag starts with ``tag_prefix``, as originally written."""
        commits = (
            commit
            for commit in self._writes()
            if commit.kind == "append" and commit.tag.startswith(tag_prefix)
        )
        return reduce(
            DataFrame.union,
            (self._scan(commit.path) for commit in commits),
            self._empty(),
        )

    def follow(
        self, source: "StoredTable", transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Refresh this table by applying ``transform`` to ``source``, incrementally if all new commits are appends."""
        synced_version = max(
            (int(commit.tag) for commit in self._writes() if commit.tag), default=0
        )
        new_commits = [
            commit for commit in source._writes() if commit.number > synced_version
        ]
        if any(commit.kind != "append" for commit in new_commits):
            self.replace(transform(source.read()), str(new_commits[-1].number))
        elif new_commits:
            appended_df = reduce(
                DataFrame.union, (source._scan(commit.path) for commit in new_commits)
            )
            self.append(transform(appended_df), str(new_commits[-1].number))
        return self.read()

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists."""
        return bool(tag) and any(commit.tag == tag for commit in self._writes())

    def locations(self) -> list[str]:
        """Return the data paths of the current snapshot; after an overwrite there is exactly one."""
        return [commit.path for commit in self.live_writes()]

    def superseded(self) -> list[str]:
        """Return the paths of commits before the last overwrite. New readers do not need their data files."""
        active_commits = self.live_writes()
        return [
            commit.path
            for commit in self._writes()
            if commit.number < active_commits[0].number
        ]

    def _writes(self) -> list[Commit]:
        commits = []
        for name in folders.list_completed_subfolders(self.spark, self.folder):
            version, kind, _, *tag = name.split("-", 3)
            commits.append(
                Commit(int(version), kind, "".join(tag), f"{self.folder}/{name}")
            )
        return commits

    def live_writes(self) -> list[Commit]:
        """Return the last overwrite or link and all subsequent commits, oldest first."""
        active_commits: list[Commit] = []
        for commit in self._writes():
            if commit.kind == "link":
                active_commits = [
                    commit._replace(
                        path=folders.read_text(self.spark, f"{commit.path}/target")
                    )
                ]
            elif commit.kind == "replace":
                active_commits = [commit]
            else:
                active_commits.append(commit)
        return active_commits

    def _next_path(self, kind: str, tag: str = "") -> str:
        version = max((commit.number for commit in self._writes()), default=0) + 1
        # The random component prevents a retry from colliding with files left by a failed attempt.
        parts = (f"{version:08d}", kind, uuid4().hex[:8], tag)
        return f"{self.folder}/{'-'.join(filter(None, parts))}"

    def _write(self, df: DataFrame, kind: str, tag: str = "") -> str:
        expected_dtypes = [
            (field.name, field.dataType.simpleString()) for field in self.schema
        ]
        mismatches = [
            actual
            for actual, expected in zip(df.dtypes, expected_dtypes)
            if actual != expected
        ]
        if mismatches:
            raise TypeError(f"{mismatches} do not fit the schema of {self.folder}")
        path = self._next_path(kind, tag)
        writer = self.file_format.writer(
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.save(path, partitionBy=list(self.partition_by) or None)
        self._announce()
        return path

    def _announce(self) -> None:
        if self.after_write:
            self.after_write(self)

    def _without_outdated(self, df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        """Drop rows superseded by a later upsert of the same key."""
        df, upserts_df = (
            side.withColumn("_key", F.struct(*self.key)) for side in (df, upserts_df)
        )
        upserted_keys = upserts_df.selectExpr(
            "_key AS _rewritten", "_write AS _rewritten_by"
        ).distinct()
        is_superseded = F.expr("_key = _rewritten AND _write < _rewritten_by")
        if upserts_df.count() <= self.sift_after:
            return df.join(upserted_keys, is_superseded, "left_anti")
        candidates, unaffected = split_by_bitmap(df, upserts_df, "_key")
        return unaffected.union(
            candidates.join(upserted_keys, is_superseded, "left_anti")
        )

    def _compact_if_due(self) -> None:
        if len(self.live_writes()) > self.compact_after:
            self.replace(self.read())

    def _empty(self) -> DataFrame:
        return create_small_dataframe(self.spark, [], self.schema)

    def _scan(self, path: str) -> DataFrame:
        return self.file_format.read(self.spark, path, self.schema).select(
            *self.schema.names
        )

    def _scan_numbered(self, commits: list[Commit]) -> DataFrame:
        read_schema = schema(self.schema, _deleted=BOOLEAN)
        scans = (
            self.file_format.read(self.spark, commit.path, read_schema).withColumn(
                "_write", F.lit(commit.number)
            )
            for commit in commits
        )
        return reduce(DataFrame.unionByName, scans)
