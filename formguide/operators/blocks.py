"""Arrow and NumPy conversions for blocks of feature rows inside Spark tasks."""

import numpy as np
import pyarrow as pa

from formguide.session import register_pickle_by_value


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return group_into_lists(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def group_into_lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Group consecutive ``values`` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def pack_block(table: pa.Table) -> pa.Array:
    """Serialise a table to a column with one Arrow IPC binary value, which Spark moves without per-row overhead."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table.combine_chunks())
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def unpack_block(block: pa.BinaryScalar) -> pa.Table:
    """Deserialise a binary value produced by :func:`pack_block` into a table."""
    return pa.ipc.open_stream(block.as_py()).read_all()


register_pickle_by_value(__name__)
