"""Parsing of policy files and references files, both tab-separated with one header line.

A policy line holds table, column, declared type, nullability, strategy and default. A references
line holds child table, child column, parent table and parent column. Fields are positional,
case-sensitive and not trimmed.

Files are represented as DataFrames of (file_name, line_no, line_text), so they can be loaded from
disk or from a table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.declared_types import (
    TypeFamily,
    is_supported_type,
    parse_declared_type,
)
from veilframe.plans.policy import (
    RANDOM_VALUE_STRATEGIES,
    PERMUTATION_STRATEGIES,
    PSEUDONYM_STRATEGIES,
    ColumnRef,
    Match,
    Policy,
    PolicyError,
    Rule,
    Strategy,
)
from veilframe.session import run_concurrently

log = logging.getLogger(__name__)

POLICY_FIELDS = (
    "table_name",
    "column_name",
    "declared_type",
    "nullability",
    "strategy",
    "default_text",
)
REFERENCE_FIELDS = ("child_table", "child_column", "parent_table", "parent_column")


@dataclass(frozen=True)
class Meanings:
    """Options that control how the strategies in a policy file are interpreted.

    Attributes:
        whole_table: RandomPseudonymPerTable keeps one mapping per table and declared type, not one per column.
        per_row: RandomFromSet samples a value from the domain for each row instead of permuting the domain.
        ignore_case: pseudonym lookups for strings ignore ASCII case and trailing spaces.
        digest_long: pseudonyms of `max` types are looked up by a digest, so the values are never shuffled or stored.
    """

    whole_table: bool = False
    per_row: bool = False
    ignore_case: bool = False
    digest_long: bool = False

    def rule(self, line: Row) -> Rule:
        """Build a rule from a valid line returned by `parse_policy_lines`."""
        strategy = Strategy(line.strategy)
        match = Match.EXACT
        if strategy in PSEUDONYM_STRATEGIES:
            declared_type = parse_declared_type(line.declared_type)
            if self.digest_long and declared_type.unlimited:
                match = Match.DIGEST
            elif self.ignore_case and declared_type.family is TypeFamily.TEXT:
                match = Match.IGNORE_CASE
        whole_table = self.whole_table and strategy is Strategy.PSEUDONYM_PER_TABLE
        per_row = self.per_row and strategy is Strategy.FROM_SET
        return Rule(
            strategy,
            line.declared_type,
            line.required,
            line.default_text,
            match,
            whole_table,
            per_row,
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a configuration file into a DataFrame of numbered lines."""
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n")
    return (
        spark.read.text(path, wholetext=True)
        .select(
            F.col("_metadata.file_name"),
            F.posexplode(lines).alias("position", "line_text"),
        )
        .select("file_name", (F.col("position") + 1).alias("line_no"), "line_text")
    )


def parse_policy_lines(
    lines_df: DataFrame, allow_type_variants: bool = True
) -> DataFrame:
    """Parse each policy line into fields, recording its first validation error in the `fault` column.

    `allow_type_variants` is passed through to `is_supported_type`.
    """
    has_supported_type = is_supported_type(F.col("declared_type"), allow_type_variants)
    strategy = F.col("strategy")
    required = F.col("required")
    validation_error = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(~strategy.isin([member.value for member in Strategy]), "unknown_strategy")
        .when(required & F.col("default_text").contains("NULL"), "null_default")
        .when(required & (strategy == Strategy.SET_NULL.value), "set_null")
        .when(
            strategy.isin(sorted(member.value for member in RANDOM_VALUE_STRATEGIES))
            & ~has_supported_type,
            "no_draw",
        )
    )
    normalized_columns = {
        "declared_type": F.translate("declared_type", '"', ""),
        "required": F.col("nullability").contains("NO"),
    }
    return (
        _split_fields(lines_df, POLICY_FIELDS)
        .withColumns(normalized_columns)
        .withColumn("fault", validation_error)
    )


def parse_reference_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each references line into fields, setting `fault` if the field count is wrong."""
    return _split_fields(lines_df, REFERENCE_FIELDS)


def get_configured_tables(
    policy_lines: DataFrame, reference_lines: DataFrame
) -> list[str]:
    """Return the tables a run may need to read: those with rules and those referenced by a foreign key."""
    parents_df = parse_reference_lines(reference_lines).select("parent_table")
    table_names_df = (
        parse_policy_lines(policy_lines)
        .select("table_name")
        .union(parents_df)
        .dropna()
        .distinct()
    )
    return sorted(row.table_name for row in table_names_df.collect())


def load_policy(
    tables: Mapping[str, DataFrame],
    policy_lines: DataFrame,
    reference_lines: DataFrame | None = None,
    catalog_df: DataFrame | None = None,
    *,
    follow_chains: bool = False,
    skip_faulty: bool = False,
    complete: bool = False,
    meanings: Meanings = Meanings(),
) -> Policy:
    """Build the policy for `tables`. The configuration is collected, as it has only about one line per column.

    Lines that do not resolve to a column of `tables` are logged and ignored. If a column has several
    lines, the last takes precedence but keeps the position of the first. Invalid lines are reported in
    a single `PolicyError` unless `skip_faulty` is set. For `catalog_df`, see `catalog_defaults`.

    With `complete`, it is also an error if an output table or the parent of a permuted column is missing
    from the source. Ignoring these would unpublish the table or give the column different masked keys.
    """
    readers = [
        lambda: _collect_sorted(parse_policy_lines(policy_lines)),
        lambda: (
            []
            if reference_lines is None
            else _collect_sorted(parse_reference_lines(reference_lines))
        ),
        lambda: {} if catalog_df is None else catalog_defaults(catalog_df),
    ]
    rule_lines, foreign_key_lines, defaults = run_concurrently(
        policy_lines.sparkSession, lambda read: read(), readers
    )
    errors = [
        f"{line.file_name} line {line.line_no}: {line.fault}"
        for line in rule_lines + foreign_key_lines
        if line.fault
    ]
    if errors and not skip_faulty:
        raise PolicyError("faulty configuration:\n" + "\n".join(errors))

    source_columns = {
        ColumnRef(table, column)
        for table, df in tables.items()
        for column in df.columns
    }
    rules: dict[str, dict[str, Rule]] = {}
    foreign_keys, ignored_lines = {}, []
    for line in rule_lines:
        if line.fault or (line.table_name, line.column_name) not in source_columns:
            ignored_lines.append(line)
        else:
            rules.setdefault(line.table_name, {})[line.column_name] = meanings.rule(
                line
            )
    for line in foreign_key_lines:
        child = (line.child_table, line.child_column)
        parent = (line.parent_table, line.parent_column)
        if {child, parent} <= source_columns:
            foreign_keys[child] = parent
        else:
            ignored_lines.append(line)
    policy = Policy(rules, foreign_keys, defaults, follow_chains)
    if complete:
        _require_sources(policy, source_columns, rule_lines, foreign_key_lines)
    if ignored_lines:
        locations = ", ".join(
            f"{line.file_name}:{line.line_no}" for line in ignored_lines
        )
        log.warning(
            "ignoring lines that are faulty or name no column of the given tables: %s",
            locations,
        )
    return policy


def catalog_defaults(catalog_df: DataFrame) -> dict[ColumnRef, str]:
    """Collect column defaults from catalog metadata with columns (table_name, column_name, column_default)."""
    default_rows = (
        catalog_df.select("table_name", "column_name", "column_default")
        .dropna()
        .collect()
    )
    return {
        ColumnRef(table, column): default
        for table, column, default in sorted(default_rows)
    }


def _require_sources(
    policy: Policy,
    source_columns: set[ColumnRef],
    rule_lines: list[Row],
    foreign_key_lines: list[Row],
) -> None:
    output_tables = {
        line.table_name
        for line in rule_lines
        if not line.fault and line.strategy != Strategy.OMIT.value
    }
    parents = {
        (line.child_table, line.child_column): (line.parent_table, line.parent_column)
        for line in foreign_key_lines
    }
    required_columns = {
        parents.get(column, column)
        for column, _ in policy.rules(PERMUTATION_STRATEGIES)
    }
    missing = output_tables - {column.table for column in source_columns} | {
        ".".join(column) for column in required_columns - source_columns
    }
    if missing:
        raise PolicyError(
            f"the configuration needs {', '.join(sorted(missing))}, which the source lacks"
        )


def _collect_sorted(parsed_df: DataFrame) -> list[Row]:
    return sorted(parsed_df.collect(), key=lambda line: (line.file_name, line.line_no))


def _split_fields(lines_df: DataFrame, field_names: tuple[str, ...]) -> DataFrame:
    fields = F.col("fields")
    has_expected_count = F.size(fields) == len(field_names)
    return (
        lines_df.filter(F.col("line_no") > 1)
        .withColumn("fields", F.split(F.regexp_replace("line_text", r"\r\z", ""), "\t"))
        .select(
            "file_name",
            "line_no",
            *[
                F.when(has_expected_count, F.get(fields, position)).alias(name)
                for position, name in enumerate(field_names)
            ],
            F.when(~has_expected_count, "field_count").alias("fault"),
        )
    )
