"""Shuffling sorted hash arrays as compressed packets.

One Spark row per n-gram costs about twenty bytes in a shuffle. Sorting a task's hashes and sending
each receiver one delta-encoded packet cuts this to three or four. This only holds for large packets, so
beyond a few hundred receivers the shuffle adds intermediate stages that merge and repartition them.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from formguide.llm.batches import release_memory, run_starts, run_slices
from formguide.session import register_pickle_by_value

FAN_OUT = 256
PACKET_SCHEMA = "part BIGINT, lane BIGINT, keys BINARY, values BINARY"
_PACKET_ARROW_SCHEMA = pa.schema(
    {"part": pa.int64(), "lane": pa.int64(), "keys": pa.binary(), "values": pa.binary()}
)


def pack(numbers: np.ndarray) -> bytes:
    """Compress 64-bit integers one byte plane at a time, so that small values compress well."""
    planes = np.ascontiguousarray(numbers, "<i8").reshape(-1, 1).view(np.uint8).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    chunks = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join(chunks) + compressor.flush()


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into a flat integer array."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Delta-encode and compress ascending integers."""
    return pack(np.diff(keys, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_sorted` into the original integers."""
    return unpack(packed).cumsum()


def group_indices_by_partition(
    partition_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value of ``partition_ids`` with the ascending indices at which it occurs."""
    order = np.argsort(partition_ids, kind="stable")
    return (
        (int(partition_ids[order[run.start]]), order[run])
        for run in run_slices(partition_ids[order])
    )


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sums of their values. ``values`` has one row per measure."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(values[:, order], starts, axis=1)


@dataclass(frozen=True)
class ShuffleStage:
    """One stage of a multi-stage shuffle, in which each receiver covers ``width`` adjacent partitions.

    A receiver is salted across one task (``lane``) per partition it covers, plus extra lanes for
    skewed partitions. ``crowded`` maps each skewed partition to the number of lanes it needs.
    """

    width: int = 1
    crowded: Mapping[int, int] = field(default_factory=dict)

    def addresses(
        self, partition_ids: np.ndarray, salt_data: np.ndarray
    ) -> Iterator[tuple[dict[str, int], np.ndarray]]:
        """Yield each receiver's ``part`` and ``lane`` (hashed from ``salt_data``) with the indices routed to it."""
        salt = xxh3_64_intdigest(np.ascontiguousarray(salt_data))
        lane_counts = {}
        for partition_id, num_lanes in self.crowded.items():
            lane_counts[partition_id // self.width] = (
                lane_counts.get(partition_id // self.width, self.width) + num_lanes - 1
            )
        for receiver, indices in group_indices_by_partition(
            partition_ids // self.width
        ):
            yield {
                "part": receiver,
                "lane": salt % lane_counts.get(receiver, self.width),
            }, indices


def plan_shuffle_stages(
    num_partitions: int,
    fan_out: int,
    skewed_partitions: Mapping[int, int] | None = None,
) -> list[ShuffleStage]:
    """Plan the fewest stages that reach ``num_partitions`` partitions with at most ``fan_out`` packets per sender."""
    num_stages = next(
        count for count in range(1, 64) if fan_out**count >= num_partitions
    )
    balanced_fan_out = next(
        size for size in range(1, fan_out + 1) if size**num_stages >= num_partitions
    )
    return [
        ShuffleStage(balanced_fan_out**remaining, skewed_partitions or {})
        for remaining in reversed(range(num_stages))
    ]


def shuffle_in_stages(
    packets: DataFrame,
    stages: list[ShuffleStage],
    reroute: Callable[[pa.Table, ShuffleStage], pa.Table],
) -> DataFrame:
    """Shuffle ``packets``, already addressed for the first of ``stages``, calling ``reroute`` for each later stage."""

    def make_router(stage: ShuffleStage) -> Callable[[pa.Table], pa.Table]:
        return lambda received: reroute(received, stage)

    for stage in stages[1:]:
        packets = packets.groupBy("part", "lane").applyInArrow(
            make_router(stage), packets.schema
        )
    return packets


def scatter(
    partition_ids: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    stage: ShuffleStage = ShuffleStage(),
) -> pa.Table:
    """Build one packet per receiver, holding its subset of the ascending ``keys`` and of each row of ``values``."""
    routes = stage.addresses(partition_ids, np.append(keys, values[0]))
    packets = [
        address
        | {"keys": pack_sorted(keys[indices]), "values": pack(values[:, indices])}
        for address, indices in routes
    ]
    return pa.Table.from_pylist(packets, _PACKET_ARROW_SCHEMA)


def shuffle_and_sum(
    packets: DataFrame,
    stages: list[ShuffleStage],
    partitioner: Callable[[np.ndarray], np.ndarray],
    measures: int,
) -> DataFrame:
    """Shuffle the packets from :func:`scatter`, summing values by key at each intermediate stage."""

    def reroute(received: pa.Table, stage: ShuffleStage) -> pa.Table:
        keys, values = gather(received, measures)
        return scatter(partitioner(keys), keys, values, stage)

    return shuffle_in_stages(packets, stages, reroute)


def gather(packets: pa.Table, measures: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Decompress packets and sum their values by key."""
    release_memory()
    keys = np.hstack(
        [
            np.empty(0, np.int64),
            *(unpack_sorted(packed.as_py()) for packed in packets["keys"]),
        ]
    )
    values = [
        unpack(packed.as_py()).reshape(measures, -1) for packed in packets["values"]
    ]
    values = np.hstack([np.empty((measures, 0), np.int64), *values])
    release_memory()
    return sum_by_key(keys, values)


register_pickle_by_value(__name__)
