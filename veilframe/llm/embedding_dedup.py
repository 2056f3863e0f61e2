"""Link embeddings by cosine similarity: list-decode into spherical-cap filters, join on filter id, and verify.

A large cluster of near-duplicates would produce a quadratic number of candidate pairs in every filter. To avoid
this, vectors are first grouped into *balls* with a radius of half the threshold angle, so the triangle inequality
guarantees that all members are linked. The balls are then joined on their members' filters. Most contain a single
vector. The angle between two ball centres usually decides all of their member pairs at once; otherwise, the
members are compared in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.llm.cap_filters import CapFilters, design_filters
from veilframe.llm.graphs import (
    candidate_pairs,
    explode_tiles,
    tile_id,
    with_component_id,
)
from veilframe.llm.staging import (
    lookup_structs,
    skew_safe_join,
    ensure_file_backed,
    stored,
    stores_result,
    join_group_aggregates,
)
from veilframe.llm.workers import map_slices, lengths_to_offsets

# Safety margin on angle bounds, larger than any floating-point rounding error.
_TOLERANCE = 1e-6


@stores_result
def link_embeddings(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.99, seed: int = 0
) -> DataFrame:
    """Link near-duplicates, returning (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    `n_links` counts the other rows found with a double-precision cosine similarity of at least `cosine`.
    `component_id` is the smallest vec_id in the connected component, and `kept` is true if that is the row's own.
    Vectors that are null, zero, or contain a null or non-finite element are never linked, nor are vectors of
    different dimensions. Duplicate rows are linked to each other. A row with a null vec_id is linked like any
    other, but never supplies the component_id.

    Args:
        recall: the probability of finding a pair exactly at the threshold. Pairs below it are never linked.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("cosine and recall must lie between 0 and 1")
    input_df = ensure_file_backed(
        vectors.select("vec_id", F.col("embedding").alias("vector"))
    )
    norm = F.sqrt(_dot(F.col("vector"), F.col("vector")))
    points = input_df.groupBy("vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    points = points.withColumn("norm", norm).filter(
        (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )
    points = stored(points.withColumn("node", F.monotonically_increasing_id()))

    build_filters = partial(
        design_filters,
        n_vectors=points.count(),
        cosine=cosine,
        recall=recall,
        seed=seed,
    )
    schema = f"{points.schema.toDDL()}, cell long, filters array<long>"
    members = _assign_balls(
        stored(
            map_slices(
                points, partial(_assign_cells_and_filters, build_filters), schema
            )
        ),
        math.acos(cosine),
    )
    centre = F.max(F.when(F.col("node") == F.col("ball"), F.struct("vector", "norm")))
    size_aggs = [
        F.max("angle").alias("radius"),
        F.sum("copies").alias("weight"),
        F.max("crowd").alias("crowd"),
    ]
    balls = stored(
        members.groupBy("ball").agg(
            centre.alias("centre"), *size_aggs, F.min("first_id").alias("first_id")
        )
    )

    ball_pairs = _prune_ball_pairs(_find_candidate_ball_pairs(members), balls, cosine)
    full_matches = ball_pairs.filter("is_whole")
    partial_matches = _compare_members(
        ball_pairs.filter("NOT is_whole"), members, cosine
    )
    edges = full_matches.select("a", "b").union(partial_matches.select("a", "b"))
    components = with_component_id(
        balls.select(F.col("ball").alias("node"), "weight", "first_id"), edges
    )

    neighbor_weights = full_matches.selectExpr(
        "stack(2, a, weight_b, b, weight_a) AS (node, weight)"
    )
    ball_link_counts = (
        neighbor_weights.union(components.select("node", F.col("weight") - 1))
        .groupBy("node")
        .agg(F.sum("weight").alias("whole"))
    )
    ball_stats = components.join(ball_link_counts, "node").select(
        F.col("node").alias("ball"), "whole", "component_id"
    )
    member_link_counts = partial_matches.groupBy("node").agg(
        F.sum("links").alias("own")
    )
    totals = skew_safe_join(
        members.select("node", "vector", "ball"), stored(ball_stats)
    ).join(member_link_counts, "node", "left")
    totals = totals.selectExpr(
        "vector", "whole + coalesce(own, 0) AS n_links", "component_id"
    )
    return lookup_structs(input_df, stored(totals), found=F.col("vector")).selectExpr(
        "vec_id",
        "coalesce(found.n_links, 0) AS n_links",
        "coalesce(found.component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(found.component_id, vec_id) AS kept",
    )


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _cosine(left: Column, right: Column) -> Column:
    return _dot(left["vector"], right["vector"]) / (left["norm"] * right["norm"])


def _angle(cosine: Column) -> Column:
    return F.acos(F.least(F.greatest(cosine, F.lit(-1.0)), F.lit(1.0)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def _assign_cells_and_filters(
    build_filters: Callable[[int], CapFilters], batch: pa.RecordBatch
) -> pa.RecordBatch:
    dimensions = batch["vector"].value_lengths().to_numpy()
    cells = np.zeros(batch.num_rows, np.int64)
    matches = []
    for dimension in np.unique(dimensions).tolist():
        filters = build_filters(dimension)
        row_indices = np.flatnonzero(dimensions == dimension)
        for chunk in np.array_split(
            row_indices, math.ceil(len(row_indices) / filters.batch_size)
        ):
            vectors = _to_matrix(batch["vector"].take(chunk))
            cells[chunk] = filters.cell(vectors)
            rows, filter_ids = filters.passed(vectors)
            matches.append([chunk[rows], filter_ids])
    rows, filter_ids = np.hstack(matches)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=batch.num_rows)).astype(
        np.int32
    )
    filters_per_row = pa.ListArray.from_arrays(
        offsets, filter_ids[np.argsort(rows, kind="stable")]
    )
    return batch.append_column("cell", pa.array(cells)).append_column(
        "filters", filters_per_row
    )


def _assign_balls(points: DataFrame, threshold_angle: float) -> DataFrame:
    """Add each point's `ball`, its `angle` from the ball's centre, and `crowd`, an upper bound on the member count."""
    leader = F.min_by(F.struct("node", "vector", "norm"), F.xxhash64("vector"))
    cells = (
        points.groupBy("cell")
        .agg(leader.alias("leader"), F.count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    with_leader_df = lookup_structs(points, stored(cells), shared=F.col("cell"))
    with_leader_df = with_leader_df.withColumn(
        "angle", _angle(_cosine(F.struct("vector", "norm"), F.col("shared.leader")))
    )
    is_close = F.col("angle") < threshold_angle / 2 - _TOLERANCE
    ball_cols = {
        "ball": F.when(is_close, F.col("shared.leader.node")).otherwise(F.col("node")),
        "angle": F.when(is_close, F.col("angle")).otherwise(0.0),
        "crowd": F.when(is_close, F.col("shared.crowd")).otherwise(1),
    }
    return stored(with_leader_df.withColumns(ball_cols).drop("shared", "cell"))


def _find_candidate_ball_pairs(members: DataFrame) -> DataFrame:
    """Return the pairs of balls whose members share at least one filter."""
    ball_filters = members.select(
        F.col("ball").alias("node"), F.explode("filters").alias("group"), "crowd"
    )
    ball_filters = (
        stored(ball_filters.filter("crowd > 1").distinct())
        .union(ball_filters.filter("crowd = 1"))
        .drop("crowd")
    )
    shared_filters = (
        ball_filters.groupBy("group")
        .agg(F.count("*").alias("n_left"))
        .filter("n_left > 1")
    )
    ball_filters = stored(
        join_group_aggregates(ball_filters, shared_filters, "n_left")
    ).withColumn("n_right", F.col("n_left"))
    return stored(
        candidate_pairs(ball_filters, ball_filters, F.col("a.node") < F.col("b.node"))
    )


def _prune_ball_pairs(pairs: DataFrame, balls: DataFrame, cosine: float) -> DataFrame:
    """Keep the ball pairs that may contain linked members. `is_whole` flags pairs in which all members are linked."""
    joined_df = lookup_structs(
        pairs, balls.drop("first_id"), x=F.col("a"), y=F.col("b")
    )
    joined_df = joined_df.withColumn(
        "cosine", _cosine(F.col("x.centre"), F.col("y.centre"))
    )
    excess_angle = _angle(F.col("cosine")) - math.acos(cosine)
    margin = F.col("x.radius") + F.col("y.radius") + _TOLERANCE
    singleton_case = F.when(
        F.greatest("x.crowd", "y.crowd") == 1, F.col("cosine") >= cosine
    )
    pruned_df = joined_df.filter(
        singleton_case.otherwise(excess_angle <= margin)
    ).withColumn("is_whole", singleton_case.otherwise(excess_angle <= -margin))
    size_exprs = [
        "x.weight AS weight_a",
        "y.weight AS weight_b",
        "x.crowd AS crowd_a",
        "y.crowd AS crowd_b",
    ]
    return stored(pruned_df.selectExpr("a", "b", "is_whole", *size_exprs))


def _compare_members(pairs: DataFrame, members: DataFrame, cosine: float) -> DataFrame:
    """For each ball pair (a, b), count each `node`'s `links` per tile of the other ball, omitting zero counts."""
    paired_balls = (
        pairs.select(F.explode(F.array("a", "b")).alias("ball")).groupBy("ball").count()
    )
    tile_key = named_struct(ball=F.col("ball"), tile=tile_id(F.col("crowd")))
    tiles = skew_safe_join(members.drop("filters"), stored(paired_balls)).groupBy(
        tile_key.alias("tile")
    )
    tiles = stored(
        tiles.agg(
            F.collect_list(F.struct("node", "copies", "norm", "vector")).alias("points")
        )
    )
    tile_rows = pairs.select(
        "a", "b", "crowd_b", explode_tiles(F.col("crowd_a")).alias("row")
    ).repartition("a", "b", "row")
    tile_grid = stored(
        tile_rows.select(
            "a", "b", "row", explode_tiles(F.col("crowd_b")).alias("column")
        )
    )
    join_keys = {
        "x": named_struct(ball=F.col("a"), tile=F.col("row")),
        "y": named_struct(ball=F.col("b"), tile=F.col("column")),
    }
    tile_pairs = (
        lookup_structs(tile_grid, tiles, **join_keys)
        .selectExpr("a", "b", "x.points AS x", "y.points AS y")
        .dropna()
    )
    return stored(
        map_slices(
            tile_pairs,
            partial(_compare_tiles, cosine),
            "a long, b long, node long, links long",
        )
    )


def _compare_tiles(cosine: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    matches = []
    for row in range(batch.num_rows):
        x = batch["x"][row].values
        y = batch["y"][row].values
        dot_products = _to_matrix(x.field("vector")) @ _to_matrix(y.field("vector")).T
        is_linked = dot_products / np.outer(x.field("norm"), y.field("norm")) >= cosine
        for tile, other_tile, adjacency in ((x, y, is_linked), (y, x, is_linked.T)):
            link_counts = adjacency @ other_tile.field("copies").to_numpy()
            matches.append(
                np.stack([np.full(len(tile), row), tile.field("node"), link_counts])[
                    :, link_counts > 0
                ]
            )
    rows, nodes, link_counts = np.hstack(matches)
    return pa.record_batch(
        {
            "a": batch["a"].take(rows),
            "b": batch["b"].take(rows),
            "node": nodes,
            "links": link_counts,
        }
    )
