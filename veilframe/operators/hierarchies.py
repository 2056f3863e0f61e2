"""Traverse child-to-parent edges of any depth, including cycles, without building the transitive closure.

Pointer doubling doubles every node's jump distance on each pass, so a depth of d takes about log2(d)
passes, each over one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.operators.lookups import Lookup, look_up, with_group_size
from veilframe.sources.folders import materialize


def resolve_hierarchy(edges: DataFrame) -> DataFrame:
    """Compute the root, cycle membership and descendant count of every node.

    `edges` has one row per `node` with its `parent`, if any. Every parent must also be a node.

    The result has these columns:
        node
        root: the node's topmost ancestor, or itself if it has no parent; null if its path enters a cycle
        on_cycle: whether the node is part of a cycle
        descendants: the number of other nodes that have this node as an ancestor
    """
    node = F.col("node")
    jump = F.col("jump")
    target_state = F.col("ahead")
    # For paths of the current length: `jump` is the node just past the end, `top` the last node,
    # `lowest` the minimum node on the path, and `walkers` the number of paths through this node.
    state = edges.select(
        node,
        F.col("parent").alias("jump"),
        node.alias("top"),
        node.alias("lowest"),
        F.lit(1).cast("bigint").alias("walkers"),
    )
    prev_reached_count = None
    while True:
        incoming = (
            state.filter(jump.isNotNull())
            .groupBy(jump.alias("node"))
            .agg(F.try_sum("walkers").alias("landed"))
        )
        min_node = F.least("lowest", target_state["lowest"])
        next_state = (
            look_up(
                state,
                {
                    "ahead": Lookup.into(
                        "jump", state, "node", F.struct("jump", "top", "lowest")
                    )
                },
            )
            .join(incoming, "node", "left")
            .select(
                node,
                target_state["jump"].alias("jump"),
                F.coalesce(target_state["top"], "top").alias("top"),
                min_node.alias("lowest"),
                F.try_add("walkers", F.coalesce("landed", F.lit(0))).alias("walkers"),
                F.col("landed").isNotNull().alias("reached"),
                (min_node != F.col("lowest")).alias("lowered"),
                target_state["lowest"].alias("cycle"),
            )
        )
        state = materialize(next_state)
        reached_count, changed_count = (
            state.filter("reached").agg(F.count("*"), F.count_if("lowered")).first()
        )
        # Once the set of jump targets stops changing, only cycle nodes remain. A cycle's ID is its minimum node.
        if reached_count in (0, prev_reached_count) and not changed_count:
            break
        prev_reached_count = reached_count

    if reached_count:
        # Paths revisit cycle nodes, which inflates their counts. Count all nodes that lead into the cycle instead.
        state = with_group_size(state, F.col("cycle"), "members")
        state = state.withColumn(
            "walkers",
            F.when(F.col("reached"), F.col("members")).otherwise(F.col("walkers")),
        )
    return state.select(
        node,
        F.when(jump.isNull(), F.col("top")).alias("root"),
        F.col("reached").alias("on_cycle"),
        (F.col("walkers") - 1).alias("descendants"),
    )


def count_reports(df: DataFrame, key: str, manager_column: str) -> DataFrame:
    """Add `direct_reports` and `all_reports` to a table whose `manager_column` is null or one of its own keys."""
    edges = df.select(
        F.col(key).alias("node"),
        F.nullif(F.col(manager_column), F.col(key)).alias("parent"),
    )
    direct_counts = (
        edges.dropna()
        .groupBy(F.col("parent").alias(key))
        .agg(F.count("*").alias("direct_reports"))
    )
    total_counts = resolve_hierarchy(edges).select(
        F.col("node").alias(key), F.col("descendants").alias("all_reports")
    )
    joined = df.join(direct_counts, key, "left").join(total_counts, key)
    return joined.select(
        *df.columns,
        F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
        "all_reports",
    )
