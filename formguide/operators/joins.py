"""Joins for wide rows with skewed keys, and a bitmap prefilter that keeps most such rows out of the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in a bitmap, regardless of the number of keys. Each row holds one 64-bit word.
BITMAP_WORDS = 2**21


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits skewed partitions
    of ``df``. However, skew handling only applies when both sides come directly from a shuffle, which is
    not the case for a table just grouped by the same keys. Null-safe equality partitions by expressions
    other than the bare keys, so it forces that shuffle. For the same reason, no downstream step
    inherits a partitioning on the skewed key.
    """
    if not match_nulls:
        lookup_df = lookup_df.dropna(subset=list(join_keys))
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def split_by_bitmap(
    df: DataFrame, lookup_df: DataFrame, key: str, num_words: int = BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``lookup_df`` and all other rows.

    The lookup keys are hashed into a bitmap of bounded size (a single-hash Bloom filter), which can be broadcast
    even when the key set is too large. With ten million keys, the false positive rate is about 7%.
    """
    word_idx = F.expr(f"pmod(shiftright(xxhash64(`{key}`), 6), {num_words})")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64(`{key}`) & 63))")
    bitmap_df = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    may_match = (F.col("_word") == word_idx) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return df.join(F.broadcast(bitmap_df), may_match, "left_semi"), df.join(
        F.broadcast(bitmap_df), may_match, "left_anti"
    )
