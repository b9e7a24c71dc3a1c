"""Row numbering, ranking and lookahead over ordered groups that are too large for one task.

A standard window sends each whole group to one task. These operators give the same results, but split
groups across partitions and exchange only counts or a few boundary rows between them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formguide.operators.joins import lookup_join
from formguide.sources.scratch import materialize

BLOCK_ROWS = 50_000

_SLICE_GROUP_KEY = ("_slice", "_group")


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort into evenly sized range partitions. The result is materialized because the boundaries are sampled."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return materialize(
        sorted_df.withColumns(
            {
                "_group": F.struct(*keys) if keys else F.lit(0),
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def _slice_offset(size_col: str) -> Column:
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(size_col).over(preceding_slices), F.lit(0))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group of ``keys``, ordered by ``order_by``."""
    partitioned_df = _range_partition(df, keys, order_by)
    stats_df = partitioned_df.groupBy(*_SLICE_GROUP_KEY).agg(
        F.min("_position").alias("_start"), F.count("*").alias("_size")
    )
    offsets_df = stats_df.select(
        *_SLICE_GROUP_KEY,
        (_slice_offset("_size") - F.col("_start") + 1).alias("_shift"),
    )
    row_number = F.col("_position") + F.col("_shift")
    return partitioned_df.join(offsets_df, list(_SLICE_GROUP_KEY)).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the cumulative sum of ``value_col`` within each group, including the current row."""
    partitioned_df = _range_partition(df, keys, order_by)
    subtotals_df = partitioned_df.groupBy(*_SLICE_GROUP_KEY).agg(
        F.sum(value_col).alias("_size")
    )
    offsets_df = subtotals_df.select(
        *_SLICE_GROUP_KEY, _slice_offset("_size").alias("_shift")
    )
    window = (
        Window.partitionBy(*_SLICE_GROUP_KEY)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_shift") + F.sum(value_col).over(window)
    return partitioned_df.join(offsets_df, list(_SLICE_GROUP_KEY)).select(
        *df.columns, running_total.alias(output_col)
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the rank by descending ``score_cols``. Ties share a rank and leave a gap.

    Only the distinct scores of a group are sorted, so this suits low-cardinality scores,
    such as points or goals, regardless of the row count.
    """
    df = materialize(df)
    score_counts_df = df.groupBy(*keys, *score_cols).agg(F.count("*").alias("_tied"))
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, score_cols))
    rank = F.sum("_tied").over(window) - F.col("_tied") + 1
    ranks_df = score_counts_df.select(
        *keys, *score_cols, rank.cast("int").alias(output_col)
    )
    return lookup_join(df, ranks_df, [*keys, *score_cols], "inner", match_nulls=True)


def with_lookahead_columns(
    df: DataFrame,
    keys: Sequence[str],
    row_number_col: str,
    max_lookahead: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the window columns from ``build_columns``, which may read at most ``max_lookahead`` rows ahead.

    ``row_number_col`` must number each group from 1 without gaps. The window is partitioned into blocks of
    rows, and each block also gets a copy of the first ``max_lookahead`` rows of the next block.
    """
    if max_lookahead > block_rows:
        raise ValueError(
            f"cannot look {max_lookahead} rows ahead in blocks of {block_rows}"
        )
    primary_block = F.expr(f"(`{row_number_col}` - 1) div {block_rows}")
    overlap_block = F.expr(
        f"greatest(`{row_number_col}` - 1 - {max_lookahead}, 0) div {block_rows}"
    )
    window = Window.partitionBy(*keys, "_block").orderBy(row_number_col)
    return (
        df.withColumn("_block", F.explode(F.sequence(overlap_block, primary_block)))
        .repartition(*keys, "_block")
        .withColumns(build_columns(window))
        .filter(F.col("_block") == primary_block)
        .drop("_block")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, numbered from 1 in ``output_col``.

    Spark limits each partition to ``n`` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the greatest row of each group by ``order_by`` (nulls sort lowest), plus any group ``aggregates``.

    This is an aggregation, so each partition shuffles only one row per key regardless of duplicates.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    max_row = (
        F.max_by(F.struct(*order_by, *value_cols), F.struct(*order_by))
        if value_cols
        else F.max(F.struct(*order_by))
    )
    aggregated_df = df.groupBy(*keys).agg(max_row.alias("_greatest"), *aggregates)
    return aggregated_df.select("*", "_greatest.*").drop("_greatest")
