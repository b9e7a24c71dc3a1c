"""Depth-first ordering of reply trees.

A small tree is collected into one row, where its messages are sorted by their paths from the root. Large
trees are never collected. They use an Euler tour, which enters and exits each message once. Each step
points to its predecessor, and pointer jumping ranks the steps in O(log n) passes for a tree of size n.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formguide.operators.joins import lookup_join
from formguide.operators.ordering import with_lookahead_columns, with_row_number
from formguide.sources.scratch import materialize

SMALL_TREE_THRESHOLD = 64


def order_depth_first(
    replies: DataFrame, small_tree_threshold: int = SMALL_TREE_THRESHOLD
) -> DataFrame:
    """Return ``conv_id``, ``message``, and each message's zero-based ``position`` and ``depth``.

    ``replies`` must be materialized. Its ``message`` numbers start at 1 in each conversation, and ``parent``
    is a lower number or null. Positions follow a pre-order traversal that visits replies in ascending order.
    """
    large_conv_ids = materialize(
        replies.filter(F.col("message") == small_tree_threshold + 1).select("conv_id")
    )
    if large_conv_ids.isEmpty():
        return _order_by_paths(replies)
    small_trees, large_trees = (
        lookup_join(replies, large_conv_ids, ["conv_id"], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    return _order_by_paths(small_trees).union(
        _order_by_pointer_jumping(materialize(large_trees))
    )


def _order_by_paths(replies: DataFrame) -> DataFrame:
    def append_path(paths: Column, reply: Column) -> Column:
        parent_path = F.coalesce(
            F.get(paths, (reply["parent"] - 1).cast("int")), F.array()
        )
        return F.concat(
            paths, F.array(F.concat(parent_path, F.array(reply["message"])))
        )

    trees = replies.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("message", "parent"))).alias("tree")
    )
    paths = F.sort_array(
        F.aggregate("tree", F.array().cast("array<array<bigint>>"), append_path)
    )
    return trees.select(
        "conv_id", F.posexplode(paths).alias("position", "path")
    ).selectExpr(
        "conv_id",
        "element_at(path, -1) AS message",
        "bigint(position) AS position",
        "size(path) - 1L AS depth",
    )


def _order_by_pointer_jumping(replies: DataFrame) -> DataFrame:
    steps = materialize(_build_euler_tour(replies))
    finished = []
    has_predecessor = F.col("before").isNotNull()
    is_entry = F.col("step") > 0
    while True:
        finished.append(steps.filter(is_entry & ~has_predecessor & F.col("moved")))
        pending = steps.filter(is_entry & has_predecessor)
        if pending.isEmpty():
            break
        steps = lookup_join(
            steps,
            pending.select("conv_id").distinct(),
            ["conv_id"],
            "left_semi",
            match_nulls=True,
        )
        steps = materialize(_jump_pointers(steps))
    return reduce(DataFrame.union, finished).select(
        "conv_id",
        F.col("step").alias("message"),
        (F.col("entered") - 1).alias("position"),
        (F.col("entered") - F.col("left") - 1).alias("depth"),
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list, where step +m enters message m and step -m exits it."""
    sibling_keys = ["conv_id", "parent"]
    ranked_siblings = with_row_number(
        replies.select(*sibling_keys, "message"),
        sibling_keys,
        [F.desc("message")],
        "birth",
    )
    nodes = with_lookahead_columns(
        ranked_siblings,
        sibling_keys,
        "birth",
        1,
        lambda window: {"elder": F.lead("message").over(window)},
    )
    by_parent = replies.groupBy("conv_id", F.col("parent").alias("message"))
    last_replies = by_parent.agg(F.max("message").alias("last_reply"))
    nodes = lookup_join(nodes, last_replies, ["conv_id", "message"], match_nulls=True)
    message = F.col("message")
    entry_step = F.struct(
        message.alias("step"), F.coalesce(-F.col("elder"), "parent").alias("before")
    )
    exit_step = F.struct(
        (-message).alias("step"),
        F.coalesce(-F.col("last_reply"), message).alias("before"),
    )
    return nodes.select(
        "conv_id", F.inline(F.array(entry_step, exit_step))
    ).withColumns(
        {
            "entered": (F.col("step") > 0).cast("long"),
            "left": (F.col("step") < 0).cast("long"),
            "moved": F.lit(True),
        }
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Point each step at its predecessor's predecessor, and add the predecessor's counts to its own."""
    predecessors = steps.selectExpr(
        "conv_id", "step AS before", "struct(before, entered, `left`) AS there"
    )
    return lookup_join(
        steps, predecessors, ["conv_id", "before"], match_nulls=True
    ).select(
        "conv_id",
        "step",
        F.col("there.before").alias("before"),
        *(
            (F.col(count_col) + F.coalesce(f"there.{count_col}", F.lit(0))).alias(
                count_col
            )
            for count_col in ("entered", "left")
        ),
        F.col("before").isNotNull().alias("moved"),
    )
