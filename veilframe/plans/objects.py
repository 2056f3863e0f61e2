"""Specifications and naming conventions for the stored maps and published views that a policy requires."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Container
from dataclasses import dataclass, field, replace

from veilframe.plans.policy import (
    STORED_MAP_STRATEGIES,
    ColumnRef,
    Match,
    Policy,
    PolicyError,
    Rule,
    Strategy,
)

# Placeholder column name for a mapping shared by all columns of a table.
WHOLE_TABLE = "_all_"


@dataclass(frozen=True)
class MapSpec:
    """Specification of a stored map.

    Attributes:
        name: the name the map is stored under.
        rule: one of the rules that use the map.
        users: the columns that the map masks.
        feeds: the source columns that populate the map, each with its scope.
    """

    name: str
    rule: Rule
    users: list[ColumnRef] = field(default_factory=list)
    feeds: dict[ColumnRef, dict[str, str]] = field(default_factory=dict)

    @property
    def is_permutation(self) -> bool:
        return self.rule.strategy is Strategy.PSEUDONYM_FROM_SET

    def fed_by(self, tables: Container[str]) -> bool:
        return any(source_column.table in tables for source_column in self.feeds)

    def fed_by_all_users(self) -> MapSpec:
        """Return a copy that is also populated from a permutation's foreign key columns, not just their parent."""
        return replace(self, feeds=dict.fromkeys(self.users, {}) | self.feeds)


def published_view_name(table: str) -> str:
    """Return the name that the masked table is published under."""
    return _identifier(f"vw_{table.replace('.', '_')}_Anonymized")


def auxiliary_table_name(table: str, suffix: str) -> str:
    """Return the name of a masked table's auxiliary vault table, such as its quarantine table."""
    return f"{published_view_name(table).removeprefix('vw_')}_{suffix}"


def hot_keys_name(table: str) -> str:
    """Return the name of the vault table listing the hot keys that a table's live views exclude from shuffles."""
    return auxiliary_table_name(table, "hot_keys")


def map_name(policy: Policy, column: ColumnRef) -> str:
    """Return a column's map name, based on the declared type for a pseudonym or the domain for a permutation."""
    rule = policy.rule_of(column)
    if rule.strategy is Strategy.PSEUDONYM_FROM_SET:
        prefix = str(policy.domain_of(column)).replace(".", "_")
    else:
        prefix = rule.declared_type.translate(str.maketrans("(,", "__", ") "))
    if rule.match is not Match.EXACT:
        prefix += f"_{rule.match.value}"
    return _identifier(f"{prefix}_{rule.strategy.value}Map")


def map_scope(policy: Policy, column: ColumnRef) -> dict[str, str]:
    """Return the filter values that select a column's mapping within a per-table map; empty for other maps."""
    rule = policy.rule_of(column)
    if rule.strategy is not Strategy.PSEUDONYM_PER_TABLE:
        return {}
    return {
        "tablename": column.table,
        "columnname": WHOLE_TABLE if rule.whole_table else column.column,
    }


def stored_maps(policy: Policy) -> list[MapSpec]:
    """Return the maps that the policy requires, deduplicating those shared by several columns."""
    specs: dict[str, MapSpec] = {}
    for column, rule in policy.rules(STORED_MAP_STRATEGIES):
        name = map_name(policy, column)
        spec = specs.setdefault(name.lower(), MapSpec(name, rule))
        spec.users.append(column)
        spec.feeds[policy.domain_of(column) if spec.is_permutation else column] = (
            map_scope(policy, column)
        )
        if spec.is_permutation and len(spec.feeds) > 1:
            raise PolicyError(
                f"{' and '.join(map(str, spec.feeds))} would both be stored as {name}"
            )
    return list(specs.values())


def published_views(policy: Policy) -> dict[str, str]:
    """Return the view name for each output table."""
    views = {table: published_view_name(table) for table in policy.output_tables()}
    table_by_view: dict[str, str] = {}
    for table, view in views.items():
        if table_by_view.setdefault(view.lower(), table) != table:
            raise PolicyError(
                f"{table_by_view[view.lower()]} and {table} would both be published as {view}"
            )
    return views


def _identifier(name: str) -> str:
    """Sanitize a name for catalogs, which accept only letters, digits and underscores.

    If the name changes, a hash suffix is added to avoid collisions.
    """
    sanitized = re.sub(r"\W", "_", name, flags=re.ASCII)
    return (
        name
        if sanitized == name
        else f"{sanitized}_{hashlib.sha256(name.encode()).hexdigest()[:8]}"
    )
