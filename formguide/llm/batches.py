"""Utilities for processing Arrow batches of text inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from formguide.session import register_pickle_by_value

BLOCK_BYTES = 4 * 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to ``BLOCK_BYTES`` unless it is already configured.

    Each batch is buffered off-heap by both the JVM and Python. The batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of about ``size`` bytes of text to bound a task's memory usage.

    Texts are never split, so a batch can exceed ``size`` by at most the length of its last text.
    """
    release_memory()
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        for row_slice in run_slices((lengths.cumsum() - lengths) // size):
            yield batch[row_slice]
            release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def utf8_texts(texts: pa.Array) -> list[bytes]:
    """Convert a text column to UTF-8 byte strings. Their ``split`` and ``lower`` methods handle ASCII only."""
    return texts.cast(pa.large_binary()).to_pylist()


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a text column's concatenated bytes and its offsets: the start of each text, then the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each n in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


register_pickle_by_value(__name__)
