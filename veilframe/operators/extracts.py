"""Extract a database subset from seed records and all records they reference, preserving referential integrity.

Tables are processed in reverse topological order (children first), with one pass over each. Only tables with
self-references or circular references need multiple passes, and those passes read only their edges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.frames import union_all
from veilframe.functions.columns import named, named_struct
from veilframe.operators.cascades import topological_levels, build_record_edges
from veilframe.operators.lookups import Lookup, look_up
from veilframe.plans.policy import ColumnRef
from veilframe.session import run_concurrently
from veilframe.sources.folders import materialize
from veilframe.sources.tables import Tables, get_session

DISTANCE = "veil_distance"


def extract_subset(
    tables: Tables,
    keys: Mapping[str, str],
    references: Mapping[ColumnRef, str],
    seed_keys: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Return all rows of each reachable record, with `DISTANCE`: the minimum number of hops from a seed record.

    Null and dangling foreign keys are ignored. See `cascades.find_cascade_deletes` for `keys` and `references`.

    Args:
        seed_keys: for each starting table, a single-column DataFrame with the keys of its seed records.
    """
    candidates = {
        table: [_candidate_distances(df.limit(0), keys[table], 0)]
        for table, df in tables.items()
    }
    for table, seed_df in seed_keys.items():
        candidates[table].append(_candidate_distances(seed_df, seed_df.columns[0], 0))

    def extract_component(component: frozenset[str]) -> dict[str, DataFrame]:
        nodes = [
            df.select(named_struct(table=table, id=F.col("id")).alias("node"), DISTANCE)
            for table in component
            for df in candidates[table]
        ]
        distances = materialize(
            union_all(nodes).groupBy("node").agg(F.min(DISTANCE).alias(DISTANCE))
        )
        if internal_refs := {
            child: parent
            for child, parent in references.items()
            if {child.table, parent} <= component
        }:
            distances = _propagate_distances(
                distances, materialize(build_record_edges(tables, keys, internal_refs))
            )
        distances_by_table = {
            table: distances.filter(F.col("node.table") == table) for table in component
        }
        return {
            table: _select_reached_rows(
                tables[table], keys[table], distances_by_table[table]
            )
            for table in component
        }

    extracted: dict[str, DataFrame] = {}
    for level in reversed(list(topological_levels(keys, references))):
        for subset in run_concurrently(get_session(tables), extract_component, level):
            extracted |= subset
            for child, parent in references.items():
                if child.table in subset:
                    candidates[parent].append(
                        _candidate_distances(
                            subset[child.table], child.column, F.col(DISTANCE) + 1
                        )
                    )
    return {table: extracted[table] for table in keys}


def _candidate_distances(
    df: DataFrame, column: str, distance: Column | int
) -> DataFrame:
    return df.select(
        named(column).alias("id"), F.lit(distance).alias(DISTANCE)
    ).dropna()


def _select_reached_rows(df: DataFrame, key: str, distances: DataFrame) -> DataFrame:
    pairs = distances.select(
        F.col("node.id").alias("fromvalue"), F.col(DISTANCE).alias("tovalue")
    )
    return materialize(
        look_up(df, {DISTANCE: Lookup(named(key), pairs)}).dropna(subset=DISTANCE)
    )


def _propagate_distances(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate minimum distances to ancestors until convergence. Use pointer doubling if no out-degree exceeds one."""
    use_doubling = edges.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
    hops = 1
    while True:
        propagated = distances.join(edges, "node").selectExpr(
            "ancestor AS node", f"{DISTANCE} + {hops} AS new"
        )
        grouped = distances.unionByName(propagated, allowMissingColumns=True).groupBy(
            "node"
        )
        state = materialize(
            grouped.agg(
                F.min(DISTANCE).alias("old"),
                F.min(F.least(DISTANCE, "new")).alias(DISTANCE),
            )
        )
        if state.filter(~F.col("old").eqNullSafe(F.col(DISTANCE))).isEmpty():
            return distances
        distances = state.drop("old")
        if use_doubling:
            next_hop = look_up(
                edges, {"above": Lookup.into("ancestor", edges, "node", "ancestor")}
            )
            edges = materialize(
                next_hop.select("node", F.col("above").alias("ancestor")).dropna()
            )
            hops = 2 * hops
