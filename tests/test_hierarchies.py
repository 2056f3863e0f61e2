import random

import pytest

from tests.support import row_multiset, create_df
from veilframe import ColumnRef
from veilframe.operators.cascades import find_cascade_deletes, apply_cascade_deletes
from veilframe.operators.hierarchies import resolve_hierarchy, count_reports


def reference_hierarchy(parents):
    paths = {}
    for node in parents:
        ancestors = []
        current = parents[node]
        while current is not None and current not in ancestors:
            ancestors.append(current)
            current = parents[current]
        paths[node] = (ancestors, current is None)
    return {
        (
            node,
            [node, *ancestors][-1] if reaches_root else None,
            node in ancestors,
            sum(
                node in other_ancestors
                for other, (other_ancestors, _) in paths.items()
                if other != node
            ),
        )
        for node, (ancestors, reaches_root) in paths.items()
    }


def random_parents(seed):
    rng = random.Random(seed)
    return {
        node: None if rng.random() < 0.02 else rng.randrange(150) for node in range(150)
    }


GRAPHS = {
    "empty": {},
    "deep chain": {node: node - 1 if node else None for node in range(70)},
    "cycles of several lengths": {0: 0, 1: 2, 2: 1, 3: 2}
    | {10 + i: 10 + (i + 5) % 16 for i in range(16)},
    "random": random_parents(3),
}


@pytest.mark.parametrize("graph", GRAPHS)
def test_resolve_hierarchy_matches_reference_implementation(spark, graph):
    edges_df = create_df(spark, "node long, parent long", *GRAPHS[graph].items())
    assert row_multiset(resolve_hierarchy(edges_df)) == dict.fromkeys(
        reference_hierarchy(GRAPHS[graph]), 1
    )


def test_count_reports_excludes_self(spark, nothing_is_small):
    staff_df = create_df(
        spark, "id int, boss int", (1, 1), (2, 1), (3, 4), (4, 3), (5, 4)
    )
    counts_df = count_reports(staff_df, "id", "boss").drop("boss")
    assert set(row_multiset(counts_df)) == {
        (1, 1, 1),
        (2, 0, 0),
        (3, 1, 2),
        (4, 2, 2),
        (5, 0, 0),
    }


def reference_cascading_deletes(rows_by_table, foreign_keys):
    """Compute cascading deletes breadth-first, starting from orphans. Each row is (id, foreign key a, foreign key b)."""
    edges = [
        ((child.table, row[0]), (parent, row[1 + "ab".index(child.column)]))
        for child, parent in foreign_keys.items()
        for row in rows_by_table[child.table]
    ]
    records = {
        (table, row[0]) for table in rows_by_table for row in rows_by_table[table]
    }
    frontier = {
        child
        for child, parent in edges
        if parent[1] is not None and parent not in records
    }
    deleted, depth = {}, 1
    while frontier:
        deleted |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            child
            for child, parent in edges
            if parent in frontier and child not in deleted
        }, depth + 1
    return {(*record, depth) for record, depth in deleted.items()}


def random_rows(seed):
    rng = random.Random(seed)
    parent_ids = [rng.randrange(61) if rng.random() < 0.5 else None for _ in range(140)]
    return list(zip([*range(60), *range(10)], parent_ids[:70], parent_ids[70:]))


CASES = {
    "a long chain with a shortcut, and a cycle that loses nobody": (
        {
            "staff": [(i, i - 1, 99 if i == 30 else 1) for i in range(50)]
            + [(60, 61, 1), (61, 60, None)],
            "teams": [(1, None, None)],
            "notes": [(1, 49, None), (1, 60, None), (2, 60, None), (3, None, None)],
        },
        {
            ColumnRef("staff", "a"): "staff",
            ColumnRef("staff", "b"): "teams",
            ColumnRef("notes", "a"): "staff",
        },
    ),
    "tables that refer to each other, with several rows per record": (
        {
            "staff": random_rows(1) + [(5, 77, None)],
            "teams": random_rows(2) + [(8, 77, None)],
        },
        {
            ColumnRef("staff", "a"): "staff",
            ColumnRef("staff", "b"): "teams",
            ColumnRef("teams", "a"): "staff",
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_cascade_deletes_match_reference_implementation(spark, case):
    rows_by_table, foreign_keys = CASES[case]
    tables = {
        table: create_df(spark, "id long, a long, b long", *rows)
        for table, rows in rows_by_table.items()
    }
    keys = dict.fromkeys(tables, "id")
    deletes_df = find_cascade_deletes(tables, keys, foreign_keys)
    assert row_multiset(deletes_df) == dict.fromkeys(
        reference_cascading_deletes(rows_by_table, foreign_keys), 1
    )

    remaining = {
        table: list(row_multiset(df))
        for table, df in apply_cascade_deletes(tables, keys, deletes_df).items()
    }
    assert all(remaining.values()) and not reference_cascading_deletes(
        remaining, foreign_keys
    )
