"""Exact Jaccard similarity self-join using prefix filtering with multiple global orderings.

Two sets with an overlap of o share an element among the first n - o + 1 of each, under any common ordering
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013). The first ordering generates
candidate pairs, which must also share a prefix element under every other ordering before their sets are compared.

The result has the same connected components as the full similarity graph, without enumerating all pairs in a group.
The first pass compares each set with the hub (most central set) of each of its prefix groups. The second pass
compares the sets within a group that are still in different components.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.llm.expressions import let
from veilframe.llm.graphs import candidate_pairs, connected_components, with_component
from veilframe.llm.staging import stored, stores_result, join_group_aggregates


@stores_result
def similar_set_links(
    sets: DataFrame, threshold: Fraction, orders: int = 3
) -> DataFrame:
    """Return enough edges (a, b) to connect every pair of sets that meets the similarity threshold.

    `sets` must be materialized rows of (node, elements). Duplicate rows are allowed.
    """
    profiles = _build_prefix_profiles(sets, threshold, orders)
    entries = profiles.select("node", "size", F.inline("groups"))
    centrality = F.struct(F.col("reach") / F.col("size"), -F.col("node"))
    groups = entries.groupBy("group").agg(
        F.max_by(F.struct("node", "size", "reach"), centrality).alias("hub"),
        F.min("size").alias("smallest"),
        F.count("*").alias("members"),
    )
    could_match = F.col("reach") >= _required_pair_overlap(
        F.col("size") + F.col("smallest"), threshold
    )
    entries = stored(
        join_group_aggregates(entries, groups.filter("members > 1"), "members").filter(
            could_match
        )
    )

    hub_pairs = entries.select(
        F.struct("node", "size", "reach").alias("a"), F.col("hub").alias("b")
    )
    hub_pairs = (
        hub_pairs.filter(_passes_positional_filter(threshold))
        .selectExpr("a.node AS a", "b.node AS b")
        .filter("a != b")
    )
    hub_edges = _verify_candidates(hub_pairs.distinct(), profiles, threshold)

    entries = with_component(
        entries.drop("hub", "smallest", "members"), connected_components(hub_edges)
    )
    return hub_edges.union(
        _verify_candidates(
            _find_cross_component_candidates(stored(entries), threshold),
            profiles,
            threshold,
        )
    )


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap between a set of this size and any set that meets the similarity threshold."""
    return _ceil_multiply(size, threshold)


def _required_pair_overlap(combined_size: Column, threshold: Fraction) -> Column:
    return _ceil_multiply(combined_size, threshold / (1 + threshold))


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    scaled = value.cast("long") * factor.numerator + (factor.denominator - 1)
    return F.call_function("div", scaled, F.lit(factor.denominator))


def _passes_positional_filter(threshold: Fraction) -> Column:
    """Check that both sets have enough elements left, assuming this group contains their first common element."""
    return F.least("a.reach", "b.reach") >= _required_pair_overlap(
        F.col("a.size") + F.col("b.size"), threshold
    )


@stores_result
def _build_prefix_profiles(
    sets: DataFrame, threshold: Fraction, orders: int
) -> DataFrame:
    """Compute each set's size, shared elements, prefix `groups` (first ordering) and `prefixes` (other orderings).

    Elements unique to one set come first in every ordering and can be omitted. The first ordering then sorts by
    ascending frequency and keeps elements that occur in exactly the same sets adjacent, so one group represents
    them all. The others sort by increasingly coarse frequency bands, then by a hash specific to the ordering.
    """
    exploded = sets.select(
        "node", F.size("elements").alias("size"), F.explode("elements").alias("element")
    )
    group_id = F.bit_xor(F.xxhash64("node")).alias("group")
    element_stats = exploded.groupBy("element").agg(
        F.count("*").alias("frequency"), group_id
    )
    with_stats = join_group_aggregates(
        exploded, element_stats.filter("frequency > 1"), "frequency"
    )
    by_node = with_stats.groupBy("node", "size").agg(
        F.collect_set(F.struct("frequency", "group", "element")).alias("all")
    )
    shared = F.col("all")
    prefix_length = (F.size(shared) - min_overlap(F.col("size"), threshold) + 1).cast(
        "int"
    )

    def deduplicate_groups(groups: Column) -> Column:
        entries = F.transform(
            groups, lambda group, i: named_struct(group=group, reach=F.size(shared) - i)
        )
        return F.filter(
            entries, lambda entry, i: ~entry["group"].eqNullSafe(F.get(groups, i - 1))
        )

    def build_prefix(ordering: int) -> Column:
        def sort_key(entry: Column) -> Column:
            band = F.floor(F.length(F.bin(entry["frequency"])) / ordering)
            return named_struct(
                band=band, code=F.xxhash64(F.lit(ordering), entry["element"])
            )

        return F.slice(F.sort_array(F.transform(shared, sort_key)), 1, prefix_length)[
            "code"
        ]

    return by_node.filter(prefix_length > 0).select(
        "node",
        "size",
        shared["element"].alias("shared"),
        F.size(shared).alias("n_shared"),
        let(
            F.slice(F.sort_array(shared), 1, prefix_length)["group"], deduplicate_groups
        ).alias("groups"),
        F.array(*map(build_prefix, range(1, orders)))
        .cast("array<array<long>>")
        .alias("prefixes"),
    )


def _find_cross_component_candidates(
    entries: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate pairs that span components. A group's largest component is never joined with itself."""
    component_sizes = entries.groupBy("group", "component").count()
    group_stats = component_sizes.groupBy("group").agg(
        F.max_by("component", "count").alias("largest"),
        (F.sum("count") - F.max("count")).alias("n_left"),
        F.sum("count").alias("n_right"),
    )
    members = join_group_aggregates(
        entries, group_stats.filter("n_left > 0"), "n_right"
    )
    is_canonical = (F.col("b.component") == F.col("b.largest")) | (
        F.col("a.component") < F.col("b.component")
    )
    return candidate_pairs(
        members.filter("component != largest"),
        members,
        is_canonical & _passes_positional_filter(threshold),
    )


@stores_result
def _verify_candidates(
    candidates: DataFrame, profiles: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidates that pass the prefix filter of every other ordering and then the exact overlap check.

    A hub may appear in most pairs. Each join here is between two plain shuffles, so Spark can split skewed partitions.
    """
    required_overlap = _required_pair_overlap(
        F.col("x.size") + F.col("y.size"), threshold
    )

    def truncate(prefix: Column, side: str) -> Column:
        return F.slice(
            prefix,
            1,
            F.greatest(F.col(f"{side}.n_shared") - required_overlap + 1, F.lit(0)).cast(
                "int"
            ),
        )

    def join_profiles(pairs: DataFrame, *fields: str) -> DataFrame:
        projected = profiles.select("node", F.struct(*fields))
        return pairs.join(projected.toDF("a", "x"), "a").join(
            projected.toDF("b", "y"), "b"
        )

    prefix_overlaps = F.zip_with(
        "x.prefixes",
        "y.prefixes",
        lambda x, y: _overlap(truncate(x, "x"), truncate(y, "y")),
    )
    filtered = join_profiles(candidates, "size", "n_shared", "prefixes").filter(
        ~F.array_contains(prefix_overlaps, 0)
    )
    with_sets = join_profiles(filtered.select("a", "b"), "size", "shared")
    return with_sets.filter(
        _overlap(F.col("x.shared"), F.col("y.shared")) >= required_overlap
    ).select("a", "b")


def _overlap(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left, right))
