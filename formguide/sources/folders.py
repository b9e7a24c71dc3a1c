"""File operations that the DataFrame API does not provide, for any Hadoop file system."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def glob_literal(text: str) -> str:
    """Escape glob metacharacters so that ``text`` is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", text)


def list_completed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve(spark, f"{glob_literal(folder)}/*/_SUCCESS")
    markers = file_system.globStatus(pattern) or []
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file. Fails if it already exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_head(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Return the first ``num_bytes`` bytes of a file, after decompression if its extension indicates a codec."""
    file_system, path = _resolve(spark, spark._jvm.java.net.URI(uri))
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(path)
    with closing(file_system.open(path)) as stream:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(num_bytes)
        )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory. Fails if the target already exists."""
    if exists(spark, target):
        raise FileExistsError(target)
    file_system, path = _resolve(spark, source)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        file_system, path, *_resolve(spark, target), False, file_system.getConf()
    )


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted when the application exits. Fails if it already exists."""
    file_system, path = _resolve(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)


@contextmanager
def short_lived(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a randomly named temporary directory under ``parent`` and delete it recursively on exit."""
    folder = f"{parent}/{uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)
