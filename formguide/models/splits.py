"""Train/test splits and cross-validation folds that are independent of input partitioning and order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formguide.operators.ordering import with_row_number
from formguide.schemas import LABEL
from formguide.sources.scratch import materialize

TEST_PERCENT = 33
SEED = 42

_DIGITS_PER_PASS = 3
_MAX_SORT_ROWS = 100_000


def _nth_smallest(hashed_keys: DataFrame, n: int, sort_rows: int) -> tuple[str, int]:
    """Return the ``n``-th smallest (digest, key) pair by radix selection, avoiding a full sort or shuffle.

    Digests are uniformly distributed, so counting by prefix narrows the search to one of a few thousand
    buckets. This repeats until the target is within the first ``sort_rows`` remaining rows.
    """
    prefix_len = 0
    while n > sort_rows and prefix_len < 32:
        prefix_len += _DIGITS_PER_PASS
        for prefix, bucket_size in sorted(
            hashed_keys.groupBy(F.substring("digest", 1, prefix_len)).count().collect()
        ):
            if n <= bucket_size:
                hashed_keys = hashed_keys.filter(F.col("digest").startswith(prefix))
                break
            n -= bucket_size
    smallest_df = hashed_keys.orderBy("digest", "key").limit(min(n, sort_rows))
    return smallest_df.agg(F.max(F.struct("digest", "key"))).first()[0]


def with_split(
    df: DataFrame,
    key: str = "row_id",
    test_percent: int = TEST_PERCENT,
    seed: int = SEED,
    sort_rows: int = _MAX_SORT_ROWS,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_percent`` percent of the rows (rounded up) and 'train' for the rest.

    The test rows are those with the smallest MD5 hash of the seed and their unique ``key``. The cutoff
    is computed from the keys alone, and rows are then assigned by a comparison that needs no shuffle.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    keys = materialize(df.select(key))
    test_count = -(-keys.count() * test_percent // 100)
    if test_count == 0:
        return df.withColumn("split", F.lit("train"))
    hashed_keys = keys.select(digest.alias("digest"), F.col(key).alias("key"))
    cutoff_digest, cutoff_key = _nth_smallest(hashed_keys, test_count, sort_rows)
    is_test = (digest < cutoff_digest) | (
        (digest == cutoff_digest) & (F.col(key) <= cutoff_key)
    )
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def get_train_split(df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return df.filter(F.col("split") == "train")


def get_test_split(df: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return df.filter(F.col("split") == "test")


def with_folds(
    df: DataFrame,
    num_folds: int,
    fold_col: str = "fold",
    strata: Sequence[str] = (LABEL,),
) -> DataFrame:
    """Assign the rows of each stratum to ``num_folds`` folds round-robin, in ascending row_id order."""
    numbered_df = with_row_number(df, strata, ["row_id"], fold_col)
    return numbered_df.withColumn(
        fold_col, ((F.col(fold_col) - 1) % num_folds).cast("int")
    )
