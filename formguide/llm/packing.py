"""Pack tokenised documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Chunks are hash-partitioned into groups of
bounded size, and each group is packed independently, so the tokens are shuffled exactly once.
"""

import math
import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.llm.batches import (
    concat_ranges,
    configure_arrow_batch_size,
    rebatch_by_text_size,
)
from formguide.llm.tables import select_id_and_text
from formguide.llm.tokens import ID_TYPE, Encoder, parse_merge_ranks
from formguide.session import register_pickle_by_value

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Target text size per group: enough for over a thousand sequences, of which only the last few are underfilled.
GROUP_BYTES = 8 * 2**20
# Above this many groups, each task packs several groups sequentially.
MAX_PARTITIONS = 100_000

_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
)


class CapacityTree:
    """A tournament tree over the remaining capacity of bins: each node holds the maximum in its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Allocate ``length`` in the first bin with enough capacity and return the bin index and offset."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(f"no bin has room for {length}")
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return the bin index and offset of each length, using first-fit packing in input order."""
    tree = CapacityTree(len(lengths), capacity)
    return [tree.place(length) for length in lengths]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and pack them into sequences of up to ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start`` (token offset within the document), ``length``,
    ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.
    ``tokenizer_file`` is a ``tokenizers`` JSON file and defaults to one in the ``TOKENIZER_DIR`` directory.

    ``end_id`` is appended to each document, so null or empty text yields a one-token chunk. Long text
    is split into full chunks and a remainder. Duplicate rows are packed once per occurrence, and null
    ids are preserved. Ties in length are broken by id, start and tokens, so the result is independent
    of the input partitioning unless there are duplicate rows. Empty input yields no chunks. Extra
    columns are ignored regardless of their names.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    configure_arrow_batch_size(documents.sparkSession)
    texts = select_id_and_text(documents)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_groups = math.ceil(total_bytes / group_bytes)
    group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start", "ids", "copy"), F.lit(num_groups)
    ).cast("int")

    def pack_group(chunks: pa.Table) -> pa.Table:
        order = [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")),
        ]
        chunks = chunks.sort_by(order)
        bins, offsets = np.array(
            first_fit(chunks["length"].to_pylist(), capacity), np.int64
        ).T
        seq_ids = (chunks["group"][0].as_py() << 32) + bins
        return (
            chunks.drop_columns("group")
            .append_column("sequence_id", [seq_ids])
            .append_column("offset", [offsets])
        )

    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    chunks = _split_into_pieces(
        texts, path.read_text(encoding="utf-8"), capacity, end_id
    )
    partitioned = (
        chunks.withColumn("group", group_id)
        .drop("copy")
        .repartitionById(min(num_groups, MAX_PARTITIONS), "group")
    )
    return partitioned.groupBy("group").applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id BIGINT, offset BIGINT"
    )


def _split_into_pieces(
    texts: DataFrame, tokenizer_json: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise and chunk each text. ``copy`` numbers duplicate rows per batch, as a salt to spread them over groups."""
    tokenizer = texts.sparkSession.sparkContext.broadcast(
        (tokenizer_json, parse_merge_ranks(tokenizer_json))
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*tokenizer.value)
        for batch in rebatch_by_text_size(batches):
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], end_id)
            doc_tokens = np.diff(doc_offsets) + 1
            chunk_counts = -(-doc_tokens // capacity)
            row_idx = np.repeat(np.arange(len(batch)), chunk_counts)
            start = concat_ranges(chunk_counts) * capacity
            length = np.minimum(doc_tokens[row_idx] - start, capacity)
            byte_offsets = np.append(0, length.cumsum() * ID_TYPE.itemsize).astype(
                np.int32
            )
            row_hashes = batch["row_hash"].to_pandas()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": doc_tokens[row_idx],
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(row_idx),
                        [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
                    ),
                    "copy": row_hashes.groupby(row_hashes)
                    .cumcount()
                    .to_numpy()[row_idx],
                }
            )

    return texts.withColumn("row_hash", F.xxhash64("doc_id", "text")).mapInArrow(
        chunk_batches, f"{_PIECE_SCHEMA}, copy BIGINT"
    )


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    A sequence is padded to ``capacity`` with ``pad_id``, unless its length is a power of two.
    ``offsets`` holds each chunk's start position and can be used to build attention masks.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    tokens = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(capacity)
        * ID_TYPE.itemsize
    )
    ids = F.rpad(
        tokens, padded_length.cast("int"), F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )


register_pickle_by_value(__name__)
