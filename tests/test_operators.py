"""Tests that skew-resistant operators match native windows and joins without sending each key to a single task."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from formguide.operators import ordering
from formguide.operators.filters import filter_without_pushdown
from formguide.operators.joins import lookup_join, split_by_bitmap
from tests.compare import assert_same_rows, get_final_plan, collect_tuples


def latest_turn_window():
    return Window.partitionBy("key").orderBy(F.desc("turn"))


@pytest.fixture
def skewed(spread_out):
    """Return a skewed DataFrame where half of the rows share a hot key and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 31) END AS key"
    return spread_out.range(0, 1000, 1, 4).selectExpr(
        key_expr, "id * 7919 % 1009 AS turn", "id % 5 AS points"
    )


def max_partition_size(df):
    return max(
        Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        ).values()
    )


def test_row_number_matches_native_window(skewed):
    numbered_df = ordering.with_row_number(skewed, ["key"], [F.desc("turn")], "n")
    assert_same_rows(
        numbered_df, skewed.withColumn("n", F.row_number().over(latest_turn_window()))
    )


def test_row_number_is_global_without_partition_keys(skewed):
    numbered_df = ordering.with_row_number(skewed, [], ["turn"], "n")
    assert [n for _, n in collect_tuples(numbered_df, "turn", "n")] == list(
        range(1, 1001)
    )


def test_running_total_matches_native_window(skewed):
    totals_df = ordering.with_running_total(
        skewed, ["key"], [F.desc("turn")], "points", "total"
    )
    assert_same_rows(
        totals_df,
        skewed.withColumn("total", F.sum("points").over(latest_turn_window())),
    )


def test_rank_matches_native_window(skewed):
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("points")))
    assert_same_rows(
        ordering.with_rank(skewed, ["key"], ["points"], "place"),
        skewed.withColumn("place", rank),
    )


@pytest.mark.parametrize("block_rows", [5, 7])
def test_lookahead_crosses_block_boundaries_and_splits_hot_key(skewed, block_rows):
    def build_lookahead_columns(window):
        return {
            "next": F.lead("turn", 5).over(window),
            "soon": F.sum("points").over(window.rowsBetween(1, 5)),
        }

    numbered_df = skewed.withColumn("n", F.row_number().over(latest_turn_window()))
    result_df = ordering.with_lookahead_columns(
        numbered_df, ["key"], "n", 5, build_lookahead_columns, block_rows
    )
    assert_same_rows(
        result_df,
        numbered_df.withColumns(build_lookahead_columns(latest_turn_window())),
    )
    assert max_partition_size(result_df) < 300 < max_partition_size(numbered_df)


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_n_df = ordering.top_n_per_group(skewed, ["key"], [F.desc("turn")], 2, "n")
    assert collect_tuples(top_n_df.filter("key = 'hot'"), "n") == [(1,), (2,)]
    assert "row_number(), 2, Partial" in get_final_plan(top_n_df)


def test_greatest_per_key_treats_nulls_as_lowest(spark):
    df = spark.sql(
        "VALUES (1, 1, 'z', 'old'), (1, 2, NULL, 'blank'), (1, 2, 'a', 'new'), (2, NULL, NULL, 'only')"
    )
    greatest_df = ordering.greatest_per_key(
        df, ["col1"], ["col2", "col3"], F.count("*").alias("n")
    )
    assert collect_tuples(greatest_df, "col4", "n") == [("new", 3), ("only", 1)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_equi_join(skewed, how):
    lookup_df = skewed.filter("points = 0 AND turn < 200").groupBy("key").count()
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 100_000, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = session.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    assert "skew=true" in get_final_plan(lookup_join(df, lookup_df, ["key"]))
    assert "skew=true" not in get_final_plan(df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize(("words", "most_strays"), [(4, 400), (2**21, 0)])
def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(
    spread_out, words, most_strays
):
    split_dfs = split_by_bitmap(
        spread_out.range(1000), spread_out.range(0, 1000, 10), "id", words
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in df.collect()] for df in split_dfs
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert (
        set(range(0, 1000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= 100 + most_strays
    )


def test_filter_without_pushdown_evaluates_derived_column_once(spark):
    df = spark.range(10).selectExpr("reverse(concat(id, 'x')) AS costly")
    filtered_df = filter_without_pushdown(
        df, F.col("costly").endswith("1") | F.col("costly").endswith("2")
    )
    assert collect_tuples(filtered_df) == [("x1",), ("x2",)]
    assert get_final_plan(filtered_df).count("reverse(") == 1
