"""Distributed listing and reading of directories with many small files.

Spark's file sources keep every file's status in the driver JVM, which runs out of memory with millions
of files. This module keeps the listing in a DataFrame instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from math import ceil
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from formguide.schemas import schema
from formguide.session import register_pickle_by_value
from formguide.sources import folders
from formguide.sources.scratch import materialize

_NAMES_PER_BATCH = 10_000
_BATCH_BYTES = 8 * 2**20
_TASK_BYTES = 64 * 2**20


def _is_hidden(name: str) -> bool:
    """Return whether Spark's file sources ignore a file or directory with this name."""
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )


@dataclass(frozen=True)
class FileTree:
    """A directory tree on a file system that Arrow can open."""

    spark: SparkSession
    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "FileTree | None":
        """Return the tree rooted at ``folder``, or None if Arrow cannot open it as a directory."""
        uri = quote(folders.qualify_path(spark, folder), safe="/:@")
        try:
            file_system, root = FileSystem.from_uri(uri)
            return (
                cls(spark, uri)
                if file_system.get_file_info(root).type == FileType.Directory
                else None
            )
        except (pa.ArrowException, OSError):
            return None

    def listing(self) -> DataFrame:
        """Recursively list the relative path (``file``) and ``length`` of each non-hidden, non-empty file."""
        uri = self.uri

        def list_directories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for folder in (
                name for batch in batches for name in batch["file"].to_pylist()
            ):
                entries = (
                    {
                        "file": f"{folder}{entry.base_name}{'' if entry.is_file else '/'}",
                        "length": entry.size or 0,
                    }
                    for entry in file_system.get_file_info(
                        FileSelector(f"{root}/{folder}")
                    )
                    if entry.type in (FileType.File, FileType.Directory)
                    and not _is_hidden(entry.base_name)
                )
                yield from (
                    pa.RecordBatch.from_pylist(list(chunk))
                    for chunk in batched(entries, _NAMES_PER_BATCH)
                )

        levels = []
        pending_dirs = self.spark.range(1).select(F.lit("").alias("file"))
        while num_dirs := pending_dirs.count():
            partitioned = pending_dirs.repartition(
                min(num_dirs, 2 * self.spark.sparkContext.defaultParallelism)
            )
            levels.append(
                materialize(
                    partitioned.mapInArrow(
                        list_directories, "file STRING, length BIGINT"
                    )
                )
            )
            pending_dirs = levels[-1].filter(F.col("file").endswith("/"))
        return reduce(DataFrame.union, levels).filter(F.col("length") > 0)

    def with_contents(self, files_df: DataFrame) -> DataFrame:
        """Read the files in a :meth:`listing`, replacing ``length`` with ``content`` and keeping any other columns."""
        uri = self.uri

        def read_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for batch in batches:
                buffer, size = [], 0
                for end, file in enumerate(batch["file"].to_pylist(), 1):
                    with file_system.open_input_stream(
                        f"{root}/{file}", compression=None
                    ) as stream:
                        buffer.append(stream.read())
                    if (size := size + len(buffer[-1])) >= _BATCH_BYTES or end == len(
                        batch
                    ):
                        yield batch[end - len(buffer) : end].append_column(
                            "content", pa.array(buffer, pa.binary())
                        )
                        buffer, size = [], 0

        files_df = materialize(files_df)
        total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
        num_partitions = max(
            ceil(total_bytes / _TASK_BYTES), self.spark.sparkContext.defaultParallelism
        )
        partitioned = files_df.drop("length").repartition(num_partitions, "file")
        return partitioned.mapInArrow(
            read_contents, schema(partitioned.schema, content=BinaryType())
        )


register_pickle_by_value(__name__)
