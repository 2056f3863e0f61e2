"""Generate candidate node pairs within groups of any size, and compute connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.staging import (
    lookup_structs,
    ensure_file_backed,
    stored,
    stores_result,
    join_group_aggregates,
)
from veilframe.llm.workers import ship_library

TILE_ROWS = 512


def tile_count(group_size: Column) -> Column:
    """Return the number of tiles a group is split into."""
    return F.ceil(group_size / TILE_ROWS)


def tile_id(group_size: Column) -> Column:
    """Assign a row to one of its group's tiles by hashing `node`."""
    return F.pmod(F.xxhash64("node"), tile_count(group_size))


def explode_tiles(group_size: Column) -> Column:
    """Return a generator column that replicates a row once per tile of a group."""
    return F.explode(F.sequence(F.lit(0), tile_count(group_size) - 1))


def candidate_pairs(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Join both sides on `group` and return the distinct `node` pairs (a, b) that satisfy a condition on `a.*` and `b.*`.

    Both inputs must have the group size columns `n_left` and `n_right`. To handle skew, a large group is split
    into a grid of tiles, so its comparisons are spread across tasks and no task holds the entire group.
    """
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    left_tiled = left.select(
        "*", tile_id(n_left).alias("row"), explode_tiles(n_right).alias("column")
    ).alias("a")
    right_tiled = right.select(
        "*", explode_tiles(n_left).alias("row"), tile_id(n_right).alias("column")
    ).alias("b")
    matches = left_tiled.join(right_tiled, ["group", "row", "column"]).filter(condition)
    return matches.select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b")
    ).distinct()


@stores_result
def connected_components(edges: DataFrame, max_task_links: int = 1 << 19) -> DataFrame:
    """Label each node of the edge list (a, b) with its `component`, identified by one of the component's nodes.

    Each iteration contracts every node into the neighbour with the lowest random rank, which shrinks any graph by a
    constant factor (Bögeholz et al., "In-database connected component analysis", 2020). Once at most
    `max_task_links` edges remain, they are processed in a single executor task.
    """
    edges = ensure_file_backed(edges)
    contractions = []
    while edges.count() > max_task_links:
        contractions.append(_elect_leaders(edges, seed=len(contractions)))
        endpoints = lookup_structs(
            edges, contractions[-1], of_a=F.col("a"), of_b=F.col("b")
        )
        edges = _normalize_edges(
            endpoints.selectExpr("of_a.leader AS a", "of_b.leader AS b")
        )
    ship_library(edges.sparkSession)
    components = edges.coalesce(1).mapInArrow(
        _compute_local_components, "node long, component long"
    )
    for leaders in reversed(contractions):
        joined = lookup_structs(leaders, stored(components), above=F.col("leader"))
        components = joined.select(
            "node", F.coalesce("above.component", "leader").alias("component")
        )
    return components


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the `component` of each row's `node`. An isolated node forms its own component."""
    joined = lookup_structs(nodes, components, _linked=F.col("node"))
    return joined.withColumn("component", F.coalesce("_linked.component", "node")).drop(
        "_linked"
    )


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in the connected component of each row's `node`."""
    labeled_nodes = stored(with_component(nodes, connected_components(edges)))
    components = labeled_nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    return join_group_aggregates(labeled_nodes, components, "members").drop("members")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return stored(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    lower_ranked = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), lower_ranked.alias("leader")
    )
    return stored(
        candidates.groupBy("node").agg(
            F.min_by("leader", rank("leader")).alias("leader")
        )
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: attach each edge's higher root to its lower root and compress paths until convergence."""
    endpoints = np.hstack(
        [
            np.empty((2, 0), np.int64),
            *(np.stack([batch["a"], batch["b"]]) for batch in batches),
        ]
    )
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    (a, b), root = node_indices.reshape(2, -1), np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})
