"""Near-duplicate detection with SimHash fingerprints, bucketed by the anchors (codewords) of a covering code.

Two fingerprints that differ in at most d bits differ in at most t = d // 2 bits of one half. The
anchors of a half are the codewords of the Hamming code on its upper 31 bits, with either lowest bit:
2^27 anchors of covering radius 1. A fingerprint is indexed under the anchor nearest to its half (as a
"resident") and probes every anchor within 1 + t (as a "visitor"), so every near-duplicate pair shares
a bucket as a resident and a visitor. For d = 3 this takes 34 probes, whereas a code of the same
radius on all 64 bits would take over 10,000.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from formguide.llm.batches import rebatch_by_text_size, utf8_texts
from formguide.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_GROUP,
    connected_components,
    contract_to_stars,
)
from formguide.llm.selection import (
    deduplicate_listed_documents,
    text_hash,
    exclude_documents,
)
from formguide.llm.tables import select_id_and_text
from formguide.operators.joins import lookup_join
from formguide.session import register_pickle_by_value
from formguide.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Number of residents, and of visitors, compared at once. Larger anchor buckets are split into tiles of this size.
TILE_SIZE = 1024

_HALF_BITS = 32


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash as a signed integer: the bits set in more than half of its shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view("<i8").item()


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Reads ``doc_id`` and ``text``, and returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``,
    ``root`` (the group's smallest fingerprint) and ``component_id`` (the group's smallest id).

    Words are split on ASCII whitespace and only A to Z are lowercased. A text shorter than a
    shingle forms one shingle. A text that is null or has no words gets fingerprint zero and is grouped
    like any other. A bit set in exactly half the hashes is zero. Texts are never truncated. Duplicate
    rows share a group, a group with only null ids has a null ``component_id``, and empty input
    returns no rows. Extra columns are ignored, regardless of their names.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            fingerprints = [
                fingerprint(text, shingle_words) for text in utf8_texts(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = select_id_and_text(documents, text_hash())
    df = materialize(
        texts.mapInArrow(
            add_fingerprints, "doc_id BIGINT, text_hash BIGINT, fingerprint BIGINT"
        )
    )
    df = lookup_join(
        df, find_fingerprint_roots(df, max_distance).hint("merge"), ["fingerprint"]
    )
    df = df.withColumn("root", F.coalesce("root", "fingerprint"))
    return lookup_join(
        df,
        df.groupBy("root").agg(F.min("doc_id").alias("component_id")).hint("merge"),
        ["root"],
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`group_near_duplicates`, with all its columns.

    Null ids sort last. Ties are broken by the smallest text hash, and then by
    the hash of the whole row.
    """
    df = materialize(group_near_duplicates(documents, shingle_words, max_distance))
    df = df.groupBy("root", "component_id", "doc_id", "text_hash").agg(
        F.count("*").alias("copies")
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    kept_hashes = (
        df.filter(has_min_id).groupBy("root").agg(F.min("text_hash").alias("kept_hash"))
    )
    df = lookup_join(df, kept_hashes.hint("merge"), ["root"])
    df = df.withColumn("stays", has_min_id & (F.col("text_hash") == F.col("kept_hash")))
    affected_keys = materialize(
        df.filter(~F.col("stays") | (F.col("copies") > 1)).select(
            "doc_id", "text_hash", "stays"
        )
    )
    unaffected = exclude_documents(documents, affected_keys)
    duplicate_keys = affected_keys.filter("stays")
    return (
        unaffected
        if duplicate_keys.isEmpty()
        else unaffected.union(deduplicate_listed_documents(documents, duplicate_keys))
    )


def find_fingerprint_roots(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
    edges_per_group: int = EDGES_PER_GROUP,
) -> DataFrame:
    """Map each distinct non-root ``fingerprint`` to its ``root``, the smallest in its connected component."""
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must be from 0 to 5")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_edges = [
                _find_tile_edges(*tile, max_distance)
                for tile in zip(batch["residents"], batch["visitors"])
            ]
            yield pa.record_batch(contract_to_stars(*np.hstack(tile_edges)))

    # Each fingerprint is about to be exploded into many rows, so the partitions must not be coalesced by size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, F.xxhash64("fingerprint"))
    )
    edges = _build_tiles(assign_anchors(distinct, max_distance), tile_side).mapInArrow(
        find_edges, EDGE_SCHEMA
    )
    return connected_components(edges, edges_per_group).withColumnRenamed(
        "node", "fingerprint"
    )


def assign_anchors(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return a row per ``anchor`` a ``fingerprint`` probes, plus a ``resides`` row per anchor it is indexed under.

    Bit 32 distinguishes the anchors of the upper half from those of the lower half.
    """
    lower = F.col("fingerprint").bitwiseAND(2**_HALF_BITS - 1)
    upper = F.shiftrightunsigned("fingerprint", _HALF_BITS) + 2**_HALF_BITS
    halves = fingerprints.select(
        "fingerprint", F.explode(F.array(lower, upper)).alias("half")
    )
    halves = halves.withColumn("syndrome", _syndrome(F.col("half")))

    def nearest_anchor(flip_mask: Column, mask_syndrome: Column) -> Column:
        error_bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.col("syndrome").bitwiseXOR(mask_syndrome),
        )
        return F.col("half").bitwiseXOR(flip_mask).bitwiseXOR(error_bit.bitwiseAND(~1))

    flip_positions = [
        bits
        for count in range(max_distance // 2 + 1)
        for bits in combinations(range(_HALF_BITS), count)
    ]
    flip_masks = F.lit([sum(1 << bit for bit in bits) for bits in flip_positions]).cast(
        "array<long>"
    )
    probe_anchors = F.zip_with(
        flip_masks,
        F.lit([reduce(xor, bits, 0) for bits in flip_positions]),
        nearest_anchor,
    )
    all_anchors = F.concat(
        F.array(nearest_anchor(F.lit(0), F.lit(0))), F.array_distinct(probe_anchors)
    )
    assignments = halves.select(
        "fingerprint", F.posexplode(all_anchors).alias("stop", "anchor")
    )
    return assignments.select(
        "fingerprint", "anchor", (F.col("stop") == 0).alias("resides")
    )


def _syndrome(half: Column) -> Column:
    """Return the XOR of the set bit positions: the bit to flip to get a codeword, or 0 for a codeword."""
    parity_masks = [
        sum(1 << bit for bit in range(_HALF_BITS) if bit >> digit & 1)
        for digit in range(5)
    ]
    return sum(
        F.bit_count(half.bitwiseAND(mask)) % 2 * 2**digit
        for digit, mask in enumerate(parity_masks)
    )


def _build_tiles(assignments: DataFrame, tile_side: int) -> DataFrame:
    """Tile each anchor's cross product of ``residents`` and ``visitors``, with up to about ``tile_side`` of each."""
    is_resident = F.col("resides")
    bucket_sizes = assignments.groupBy("anchor").agg(
        F.count_if(is_resident).alias("residing"),
        F.count_if(~is_resident).alias("visiting"),
    )
    grids = bucket_sizes.filter(
        (F.col("residing") > 0) & (F.col("visiting") > 1)
    ).select(
        "anchor",
        F.ceil(F.col("residing") / tile_side).alias("rows"),
        F.ceil(F.col("visiting") / tile_side).alias("columns"),
    )
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(is_resident, F.col("rows")).otherwise(F.col("columns")),
    )
    replica_indices = F.sequence(
        F.lit(0), F.when(is_resident, F.col("columns")).otherwise(F.col("rows")) - 1
    )
    # Force a sort-merge join: Spark estimates both sides from their pre-explode size and would broadcast millions of rows.
    salted = lookup_join(assignments, grids.hint("merge"), ["anchor"], "inner")
    salted = salted.withColumn("own", salt).withColumn(
        "other", F.explode(replica_indices)
    )
    tile_row = F.when(is_resident, F.col("own")).otherwise(F.col("other"))
    tile_column = F.when(is_resident, F.col("other")).otherwise(F.col("own"))
    tiles = salted.groupBy(
        "anchor", tile_row.alias("row"), tile_column.alias("column")
    ).agg(
        F.collect_list(F.when(is_resident, F.col("fingerprint"))).alias("residents"),
        F.collect_list(F.when(~is_resident, F.col("fingerprint"))).alias("visitors"),
    )
    return tiles.select("residents", "visitors")


def _find_tile_edges(
    residents: pa.ListScalar, visitors: pa.ListScalar, max_distance: int
) -> np.ndarray:
    """Return the endpoints of edges connecting all near-duplicate pairs in a tile; never more edges than fingerprints."""
    left = residents.values.to_numpy()
    right = visitors.values.to_numpy()
    rows, columns = np.nonzero(
        np.bitwise_count((left[:, None] ^ right).view(np.uint64)) <= max_distance
    )
    if len(rows) > len(left) + len(right):
        return np.stack(list(contract_to_stars(left[rows], right[columns]).values()))
    return np.stack([left[rows], right[columns]])


register_pickle_by_value(__name__)
