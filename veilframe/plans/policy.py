"""A masking policy: one rule per column, and the foreign keys between tables.

A policy is an allow-list. Tables and columns that are not listed never appear in the output.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Set
from dataclasses import dataclass, field
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.functions.columns import quoted
from veilframe.functions.declared_types import parse_declared_type


class PolicyError(ValueError):
    """The configuration cannot be applied. Raised before anything is written."""


class Strategy(str, Enum):
    """Column masking strategies. The values are the names used in policy files."""

    KEEP = "None"
    OMIT = "Omit"
    DEFAULT = "Default value"
    SET_NULL = "Set Null"
    RANDOM = "Random"
    PSEUDONYM = "RandomPseudonym"
    PSEUDONYM_PER_TABLE = "RandomPseudonymPerTable"
    FROM_SET = "RandomFromSet"
    PSEUDONYM_FROM_SET = "RandomPseudonymFromSet"


PSEUDONYM_STRATEGIES = frozenset({Strategy.PSEUDONYM, Strategy.PSEUDONYM_PER_TABLE})
PERMUTATION_STRATEGIES = frozenset({Strategy.FROM_SET, Strategy.PSEUDONYM_FROM_SET})
RANDOM_VALUE_STRATEGIES = PSEUDONYM_STRATEGIES | {Strategy.RANDOM}
STORED_MAP_STRATEGIES = PSEUDONYM_STRATEGIES | {Strategy.PSEUDONYM_FROM_SET}
MAPPED_STRATEGIES = PSEUDONYM_STRATEGIES | PERMUTATION_STRATEGIES


class Match(str, Enum):
    """How source values are compared to decide whether they share a pseudonym."""

    EXACT = "Exact"
    # Ignores ASCII case and trailing spaces, like a case-insensitive database collation.
    IGNORE_CASE = "IgnoreCase"
    # Exact match on a digest of the whole value, so that long values are never shuffled or stored.
    DIGEST = "Digest"

    def key(self, column: str) -> Column:
        """Return the join key used to look up a column's value in a map."""
        return F.expr(self.key_sql(column))

    def key_sql(self, column: str) -> str:
        """Return `key` as a SQL expression."""
        column_sql = quoted(column)
        if self is Match.IGNORE_CASE:
            ascii_lower_sql = f"translate({column_sql}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
            return f"rtrim(if(octet_length({column_sql}) = length({column_sql}), lower({column_sql}), {ascii_lower_sql}))"
        return f"unhex(sha2({column_sql}, 256))" if self is Match.DIGEST else column_sql


class ColumnRef(NamedTuple):
    table: str
    column: str

    def __str__(self) -> str:
        return f"{self.table}.{self.column}"


@dataclass(frozen=True)
class Rule:
    """The masking rule for one column. See the factory methods for a description of each strategy."""

    strategy: Strategy
    declared_type: str = ""
    required: bool = False
    default: str = ""
    match: Match = Match.EXACT
    whole_table: bool = False
    per_row: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.strategy, Strategy):
            raise PolicyError(f"unknown strategy {self.strategy!r}")
        if self.required and (
            self.strategy is Strategy.SET_NULL or "NULL" in self.default
        ):
            raise PolicyError("a required column cannot be set to null")
        if (
            self.strategy in RANDOM_VALUE_STRATEGIES
            and parse_declared_type(self.declared_type) is None
        ):
            raise PolicyError(
                f"no values can be drawn for the type {self.declared_type!r}"
            )
        if self.match is not Match.EXACT and self.strategy not in PSEUDONYM_STRATEGIES:
            raise PolicyError("only pseudonyms can match values other than exactly")
        if self.per_row and self.strategy is not Strategy.FROM_SET:
            raise PolicyError(f"only {Strategy.FROM_SET.value} can pick per row")

    @classmethod
    def keep(cls) -> Rule:
        """Leave the column unchanged."""
        return cls(Strategy.KEEP)

    @classmethod
    def omit(cls) -> Rule:
        """Drop the column from the output."""
        return cls(Strategy.OMIT)

    @classmethod
    def set_null(cls) -> Rule:
        """Replace every value with a null of the column's type."""
        return cls(Strategy.SET_NULL)

    @classmethod
    def default_value(cls, expression: str = "", declared_type: str = "") -> Rule:
        """Replace every value with a SQL expression, falling back to the column's catalog default."""
        return cls(Strategy.DEFAULT, declared_type, default=expression)

    @classmethod
    def random(cls, declared_type: str) -> Rule:
        """Generate a new random value for every row, overwriting nulls too."""
        return cls(Strategy.RANDOM, declared_type)

    @classmethod
    def pseudonym(cls, declared_type: str, match: Match = Match.EXACT) -> Rule:
        """Generate one pseudonym per distinct value, shared by all columns of this declared type.

        Pseudonyms are random and may collide.
        """
        return cls(Strategy.PSEUDONYM, declared_type, match=match)

    @classmethod
    def pseudonym_per_table(
        cls, declared_type: str, match: Match = Match.EXACT, whole_table: bool = False
    ) -> Rule:
        """Like `pseudonym`, but scoped to the column or, with `whole_table`, to its table."""
        return cls(
            Strategy.PSEUDONYM_PER_TABLE,
            declared_type,
            match=match,
            whole_table=whole_table,
        )

    @classmethod
    def from_set(cls, per_row: bool = False) -> Rule:
        """Permute the column's domain independently in each run or, with `per_row`, sample from it for each row."""
        return cls(Strategy.FROM_SET, per_row=per_row)

    @classmethod
    def pseudonym_from_set(cls) -> Rule:
        """Apply a persistent permutation of the column's domain, shared by all its columns to preserve joins."""
        return cls(Strategy.PSEUDONYM_FROM_SET)


@dataclass(frozen=True)
class Policy:
    """The masking rules for a database.

    Attributes:
        tables: for each table, its rules by column, in output order.
        foreign_keys: the parent column of each child column.
        catalog_defaults: the defaults that the source database declares, as SQL text.
        follow_chains: resolve foreign keys transitively for stored permutations, not just to the direct parent.
    """

    tables: Mapping[str, Mapping[str, Rule]]
    foreign_keys: Mapping[ColumnRef, ColumnRef] = field(default_factory=dict)
    catalog_defaults: Mapping[ColumnRef, str] = field(default_factory=dict)
    follow_chains: bool = False

    def __post_init__(self) -> None:
        foreign_keys = {
            ColumnRef(*child): ColumnRef(*parent)
            for child, parent in self.foreign_keys.items()
        }
        object.__setattr__(self, "foreign_keys", foreign_keys)
        for column, _ in self.rules(PERMUTATION_STRATEGIES):
            self.domain_of(column)

    def rules(
        self, strategies: Set[Strategy] = frozenset(Strategy)
    ) -> Iterator[tuple[ColumnRef, Rule]]:
        """Yield (column, rule) for every column that uses one of `strategies`."""
        for table, rules in self.tables.items():
            yield from (
                (ColumnRef(table, name), rule)
                for name, rule in rules.items()
                if rule.strategy in strategies
            )

    def rule_of(self, column: ColumnRef) -> Rule:
        """Return the column's rule, defaulting to `Rule.omit()`."""
        return self.tables.get(column.table, {}).get(column.column, Rule.omit())

    def output_rules(self, table: str) -> dict[str, Rule]:
        """Return the rules for the columns included in the masked table."""
        return {
            name: rule
            for name, rule in self.tables.get(table, {}).items()
            if rule.strategy is not Strategy.OMIT
        }

    def output_tables(self) -> list[str]:
        """Return the tables with at least one output column."""
        return [table for table in self.tables if self.output_rules(table)]

    def domain_of(self, column: ColumnRef) -> ColumnRef:
        """Return the column whose distinct values form the permutation domain of `column`.

        This is its parent, or the column itself if it has none. With `follow_chains`, a stored
        permutation keeps following foreign keys while the current column also uses a stored permutation.
        """
        if (
            not self.follow_chains
            or self.rule_of(column).strategy is not Strategy.PSEUDONYM_FROM_SET
        ):
            return self.foreign_keys.get(column, column)
        path = [column]
        while (
            path[-1] in self.foreign_keys
            and self.rule_of(path[-1]).strategy is Strategy.PSEUDONYM_FROM_SET
        ):
            path.append(self.foreign_keys[path[-1]])
            if path[-1] in path[:-1]:
                raise PolicyError(
                    "foreign keys form a cycle: " + " -> ".join(map(str, path))
                )
        return path[-1]

    def narrowed_to(self, column: ColumnRef) -> Policy:
        """Return a policy that masks only this column, with the same rule and domain."""
        rules = {column.table: {column.column: self.rule_of(column)}}
        return Policy(rules, {column: self.domain_of(column)}, self.catalog_defaults)

    def published_keys(self) -> dict[ColumnRef, ColumnRef]:
        """Return the foreign keys whose child and parent columns are both in the output."""
        return {
            child: parent
            for child, parent in self.foreign_keys.items()
            if Strategy.OMIT
            not in (self.rule_of(child).strategy, self.rule_of(parent).strategy)
        }

    def keeps_join(self, child: ColumnRef) -> bool:
        """Return whether both sides of a foreign key are masked consistently, preserving referential integrity."""
        parent = self.foreign_keys[child]
        child_rule = self.rule_of(child)
        parent_rule = self.rule_of(parent)
        if child_rule.strategy is not parent_rule.strategy:
            return False
        if child_rule.strategy is Strategy.PSEUDONYM:
            return (child_rule.declared_type, child_rule.match) == (
                parent_rule.declared_type,
                parent_rule.match,
            )
        if child_rule.strategy is Strategy.PSEUDONYM_FROM_SET:
            return self.domain_of(child) == self.domain_of(parent)
        return child_rule.strategy is Strategy.KEEP
