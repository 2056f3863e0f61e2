"""Compute the cascading deletes needed to preserve referential integrity in a copy of the data.

A record is the set of rows in a table that share a key value. It is deleted in round 1 if one of its
foreign keys has no parent, and in round r + 1 if a parent was deleted in round r. The round is a
shortest-path distance, so tables are processed in topological order, with one pass each. Only tables
with self-references or circular references need multiple passes, which read only their foreign key edges.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.frames import union_all
from veilframe.functions.columns import named, named_struct
from veilframe.operators.lookups import Lookup, look_up
from veilframe.plans.policy import ColumnRef, PolicyError
from veilframe.session import run_concurrently
from veilframe.sources.folders import materialize
from veilframe.sources.tables import Tables


def record_references(
    tables: Tables, foreign_keys: Mapping[ColumnRef, ColumnRef]
) -> tuple[dict[str, str], dict[ColumnRef, str]]:
    """Build `keys` and `references` for `find_cascade_deletes`, using each table's first column as its key."""
    keys = {table: df.columns[0] for table, df in tables.items()}
    if non_key_refs := sorted(
        str(parent)
        for parent in foreign_keys.values()
        if parent.column != keys[parent.table]
    ):
        raise PolicyError(
            f"foreign keys refer to {', '.join(non_key_refs)} instead of a table's first column"
        )
    return keys, {child: parent.table for child, parent in foreign_keys.items()}


def find_cascade_deletes(
    tables: Tables, keys: Mapping[str, str], references: Mapping[ColumnRef, str]
) -> DataFrame:
    """Return the records to delete as (table_name, record_id, lost_in_round).

    Args:
        keys: the key column of each table to check. All keys must have the same type.
        references: maps each foreign key column to its parent table. Null foreign keys are ignored.
    """
    spark = tables[next(iter(keys))].sparkSession
    resolved: dict[str, DataFrame] = {}

    def resolve_component(component: frozenset[str]) -> dict[str, DataFrame]:
        cyclic_refs = {
            child: parent
            for child, parent in references.items()
            if child.table in component and parent in component
        }
        parents = resolved | {
            table: _with_deletion_round(tables[table], keys[table], [])
            for table in cyclic_refs.values()
        }
        rounds = {}
        for table in component:
            outgoing = [
                (child.column, parents[parent])
                for child, parent in references.items()
                if child.table == table
            ]
            rounds[table] = _with_deletion_round(
                tables[table],
                keys[table],
                outgoing,
                only_lost=table not in references.values(),
            )
        if cyclic_refs:
            return _propagate_deletes(
                rounds, build_record_edges(tables, keys, cyclic_refs)
            )
        return {
            table: materialize(df) if table in references.values() else df
            for table, df in rounds.items()
        }

    for level in topological_levels(keys, references):
        for records in run_concurrently(spark, resolve_component, level):
            resolved.update(records)
    all_records = union_all(
        df.select(F.lit(table).alias("table_name"), "*")
        for table, df in resolved.items()
    )
    return all_records.filter(F.col("lost_in_round").isNotNull())


def apply_cascade_deletes(
    tables: Tables, keys: Mapping[str, str], deletes: DataFrame
) -> dict[str, DataFrame]:
    """Return the tables without the records identified by `find_cascade_deletes`."""
    filtered_tables = dict(tables)
    deletes = materialize(deletes)
    for table, key in keys.items():
        table_deletes = deletes.filter(F.col("table_name") == table)
        flagged = look_up(
            tables[table],
            {
                "_veil_lost": Lookup.into(
                    key, table_deletes, "record_id", "lost_in_round"
                )
            },
        )
        filtered_tables[table] = flagged.filter(F.col("_veil_lost").isNull()).drop(
            "_veil_lost"
        )
    return filtered_tables


def topological_levels(
    keys: Mapping[str, str], references: Mapping[ColumnRef, str]
) -> Iterator[list[frozenset[str]]]:
    """Yield the strongly connected components of the table graph level by level, parents first."""
    ancestors = {
        table: {parent for child, parent in references.items() if child.table == table}
        for table in keys
    }
    for intermediate in keys:
        for reachable in ancestors.values():
            if intermediate in reachable:
                reachable |= ancestors[intermediate]
    components = {
        table: frozenset(
            {table} | {other for other in ancestors[table] if table in ancestors[other]}
        )
        for table in keys
    }
    sorter = TopologicalSorter(
        {
            components[table]: {components[ancestor] for ancestor in ancestors[table]}
            - {components[table]}
            for table in keys
        }
    )
    sorter.prepare()
    while sorter.is_active():
        level = list(sorter.get_ready())
        yield level
        sorter.done(*level)


def _with_deletion_round(
    df: DataFrame,
    key: str,
    references: list[tuple[str, DataFrame]],
    only_lost: bool = False,
) -> DataFrame:
    """Return each record with the deletion round implied by its foreign keys, or null if it is retained.

    Tables without children are never looked up, so `only_lost` can filter out their retained rows before the shuffle.
    """
    lookups = {
        f"_veil_parent_{position}": Lookup.into(
            column, parents, "record_id", F.struct("lost_in_round")
        )
        for position, (column, parents) in enumerate(references)
    }
    candidate_rounds: list[Column] = [F.lit(None).cast("int")]
    for name, lookup in lookups.items():
        parent = F.col(name)
        candidate_rounds.append(
            F.when(lookup.key.isNotNull() & parent.isNull(), 1).otherwise(
                parent["lost_in_round"] + 1
            )
        )
    keys_df = df.select(*map(named, {key, *(column for column, _ in references)}))
    rounds = look_up(keys_df, lookups).select(
        named(key).alias("record_id"),
        F.array_min(F.array(*candidate_rounds)).alias("lost"),
    )
    if only_lost:
        rounds = rounds.filter(F.col("lost").isNotNull())
    return rounds.groupBy("record_id").agg(F.min("lost").alias("lost_in_round"))


def build_record_edges(
    tables: Tables, keys: Mapping[str, str], references: Mapping[ColumnRef, str]
) -> DataFrame:
    """Return the distinct (node, ancestor) foreign key edges, where each endpoint is a (table, id) struct."""
    return union_all(
        tables[child.table]
        .filter(named(child.column).isNotNull())
        .select(
            named_struct(table=child.table, id=named(keys[child.table])).alias("node"),
            named_struct(table=parent, id=named(child.column)).alias("ancestor"),
        )
        for child, parent in references.items()
    ).distinct()


def _propagate_deletes(
    records: Mapping[str, DataFrame], edges: DataFrame
) -> dict[str, DataFrame]:
    """Propagate deletes from parents to children until convergence.

    If every record has at most one parent, as in a management hierarchy, pointer doubling is used.
    Otherwise doubling could multiply the number of edges, so deletes advance one hop per iteration.
    """
    nodes = union_all(
        df.select(
            named_struct(table=table, id=F.col("record_id")).alias("node"),
            "lost_in_round",
        )
        for table, df in records.items()
    )
    state = materialize(nodes.join(edges, "node", "left"))
    use_doubling = state.groupBy("node").count().filter(F.col("count") > 1).isEmpty()
    deletion_round = F.col("lost_in_round")
    ancestor_state = F.col("above")
    hops, changed = 1, True
    while changed:
        node_states = (
            state
            if use_doubling
            else state.groupBy("node").agg(F.min(deletion_round).alias("lost_in_round"))
        )
        lookup_value = (
            F.struct(deletion_round, "ancestor")
            if use_doubling
            else F.struct(deletion_round)
        )
        earliest_round = F.least(deletion_round, ancestor_state["lost_in_round"] + hops)
        next_state = look_up(
            state, {"above": Lookup.into("ancestor", node_states, "node", lookup_value)}
        ).select(
            "node",
            (ancestor_state["ancestor"] if use_doubling else F.col("ancestor")).alias(
                "ancestor"
            ),
            earliest_round.alias("lost_in_round"),
            (~earliest_round.eqNullSafe(deletion_round)).alias("changed"),
        )
        state = materialize(next_state)
        hops = hops * 2 if use_doubling else 1
        changed = not state.filter("changed").isEmpty()
    result = state.groupBy("node").agg(F.min(deletion_round).alias("lost_in_round"))
    return {
        table: result.filter(F.col("node.table") == table).select(
            F.col("node.id").alias("record_id"), deletion_round
        )
        for table in records
    }
