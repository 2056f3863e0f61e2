"""Validate source data against a policy before masking: nulls, lengths, orphans, row loss and broken joins.

Rows are pre-aggregated by value before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from veilframe.frames import build_report, aggregate_to_rows, union_all
from veilframe.functions.columns import (
    sql_literal,
    named,
    quoted,
    named_struct,
    sum_counts,
)
from veilframe.functions.declared_types import TypeFamily, parse_declared_type
from veilframe.functions.seeds import Secret
from veilframe.operators.domains import column_domain
from veilframe.operators.lookups import Lookup, look_up
from veilframe.operators.masking import Masker, MissingDefaultError
from veilframe.operators.permutations import permutation
from veilframe.operators.sizing import materialize_unless_small
from veilframe.plans.policy import (
    MAPPED_STRATEGIES,
    PERMUTATION_STRATEGIES,
    ColumnRef,
    Policy,
    Strategy,
)
from veilframe.session import run_concurrently
from veilframe.sources.tables import Tables, get_session


def null_counts(tables: Tables, policy: Policy) -> DataFrame:
    """Count nulls in each column with a rule and flag violations in required columns. Scans each table once."""

    def audit_table(table: str) -> DataFrame:
        row_exprs = [
            {
                "table_name": sql_literal(table),
                "column_name": sql_literal(name),
                "required": sql_literal(rule.required),
                "row_count": "count(*)",
                "null_count": f"count(*) - count({quoted(name)})",
            }
            for name, rule in policy.tables[table].items()
        ]
        return aggregate_to_rows(tables[table], row_exprs)

    schema = "table_name string, column_name string, required boolean, row_count long, null_count long"
    counts_df = build_report(
        get_session(tables),
        audit_table,
        [table for table, rules in policy.tables.items() if rules],
        schema,
    )
    return counts_df.withColumn(
        "violated", F.col("required") & (F.col("null_count") > 0)
    )


def overlong_values(tables: Tables, policy: Policy) -> DataFrame:
    """Count the rows and distinct values that exceed each text column's declared length."""
    max_lengths: dict[str, dict[str, int]] = {}
    for (table, name), rule in policy.rules():
        declared_type = parse_declared_type(rule.declared_type)
        is_text = isinstance(tables[table].schema[name].dataType, StringType)
        if (
            is_text
            and declared_type
            and declared_type.family is TypeFamily.TEXT
            and not declared_type.unlimited
        ):
            max_lengths.setdefault(table, {})[name] = declared_type.size

    def audit_table(table: str) -> DataFrame:
        structs = [
            named_struct(
                at=idx,
                length=F.length(named(name)),
                overlong=F.when(F.length(named(name)) > limit, named(name)),
            )
            for idx, (name, limit) in enumerate(max_lengths[table].items())
        ]
        length_stats_df = (
            tables[table]
            .select(F.inline(F.array(*structs)))
            .groupBy("at", "overlong")
            .agg(F.max("length").alias("length"), F.count("overlong").alias("rows"))
        )
        row_exprs = [
            {
                "table_name": sql_literal(table),
                "column_name": sql_literal(name),
                "declared_length": sql_literal(limit),
                "longest": f"max(length) FILTER (WHERE at = {idx})",
                "too_long_rows": f"coalesce(sum(rows) FILTER (WHERE at = {idx}), 0)",
                "too_long_values": f"count(overlong) FILTER (WHERE at = {idx})",
            }
            for idx, (name, limit) in enumerate(max_lengths[table].items())
        ]
        return aggregate_to_rows(length_stats_df, row_exprs)

    schema = (
        "table_name string, column_name string, declared_length int, longest int, "
        "too_long_rows long, too_long_values long"
    )
    return build_report(get_session(tables), audit_table, max_lengths, schema)


def count_orphans(
    tables: Tables, foreign_keys: Mapping[ColumnRef, ColumnRef]
) -> DataFrame:
    """Count orphaned child rows and values per foreign key. Keys with the same parent share one shuffle."""

    def audit_parent(parent: ColumnRef) -> DataFrame:
        children = [child for child, target in foreign_keys.items() if target == parent]
        counts_df = _count_rows_per_key(
            [_select_values(tables, column) for column in (parent, *children)],
            ["value"],
        )
        is_orphan = "value IS NOT NULL AND rows_0 = 0"
        row_exprs = [
            {
                "child_table": sql_literal(child.table),
                "child_column": sql_literal(child.column),
                "parent_table": sql_literal(parent.table),
                "parent_column": sql_literal(parent.column),
                "child_rows": f"coalesce(sum(rows_{idx}), 0)",
                "null_rows": f"coalesce(sum(rows_{idx}) FILTER (WHERE value IS NULL), 0)",
                "orphan_rows": f"coalesce(sum(rows_{idx}) FILTER (WHERE {is_orphan}), 0)",
                "orphan_values": f"count_if({is_orphan} AND rows_{idx} > 0)",
                "child_values": f"count_if(value IS NOT NULL AND rows_{idx} > 0)",
            }
            for idx, child in enumerate(children, start=1)
        ]
        return aggregate_to_rows(counts_df, row_exprs)

    schema = (
        "child_table string, child_column string, parent_table string, parent_column string, "
        "child_rows long, null_rows long, orphan_rows long, orphan_values long, child_values long"
    )
    return build_report(
        get_session(tables), audit_parent, dict.fromkeys(foreign_keys.values()), schema
    )


def lookup_row_loss(tables: Tables, policy: Policy) -> DataFrame:
    """Count the rows that would be lost by dropping null or unmatched values in each mapped column."""

    def audit_table(table: str) -> DataFrame:
        rules = {
            column: rule
            for column, rule in policy.rules(MAPPED_STRATEGIES)
            if column.table == table and not rule.per_row
        }
        lookups, drop_conditions = {}, []
        for idx, (column, rule) in enumerate(rules.items()):
            domain_column = (
                policy.domain_of(column)
                if rule.strategy in PERMUTATION_STRATEGIES
                else column
            )
            if domain_column != column:
                domain_df = materialize_unless_small(
                    column_domain(tables[domain_column.table], domain_column.column)
                )
                lookups[f"_veil_member_{idx}"] = Lookup.into(
                    column.column, domain_df, "fromvalue", F.lit(True)
                )
            drop_conditions.append(
                f"{quoted(column.column) if domain_column == column else f'_veil_member_{idx}'} IS NULL"
            )
        failure_count = " + ".join(f"int({condition})" for condition in drop_conditions)
        row_exprs = [
            {
                "table_name": sql_literal(table),
                "column_name": sql_literal(column.column),
                "strategy": sql_literal(rule.strategy.value),
                "null_rows": f"count(*) - count({quoted(column.column)})",
                "unmatched_rows": f"count({quoted(column.column)}) FILTER (WHERE {condition})",
                "sole_cause_rows": f"count_if({condition} AND {failure_count} = 1)",
                "table_rows": "count(*)",
                "table_lost_rows": f"count_if({failure_count} > 0)",
            }
            for (column, rule), condition in zip(rules.items(), drop_conditions)
        ]
        projected_df = tables[table].select(*[named(column.column) for column in rules])
        return aggregate_to_rows(look_up(projected_df, lookups), row_exprs)

    schema = (
        "table_name string, column_name string, strategy string, null_rows long, unmatched_rows long, "
        "sole_cause_rows long, table_rows long, table_lost_rows long"
    )
    affected_tables = dict.fromkeys(
        column.table
        for column, rule in policy.rules(MAPPED_STRATEGIES)
        if not rule.per_row
    )
    return build_report(get_session(tables), audit_table, affected_tables, schema)


def surviving_links(tables: Tables, policy: Policy) -> DataFrame:
    """Count child rows that join to their original parent before and after masking, per published foreign key.

    This is a dry run with a temporary secret: no mappings are persisted and nothing is published.
    """
    spark = get_session(tables)
    foreign_keys = policy.published_keys()
    counts_by_column = _count_masked_values(
        tables, policy, list(dict.fromkeys([*foreign_keys, *foreign_keys.values()]))
    )

    def audit_foreign_key(child: ColumnRef) -> DataFrame:
        parent = policy.foreign_keys[child]
        count_dfs = [
            counts_by_column[parent].withColumn("count", F.lit(None).cast("long")),
            counts_by_column[child],
        ]
        if count_dfs[0].dtypes[1] != count_dfs[1].dtypes[1]:
            count_dfs = [
                df.withColumn("masked", F.col("masked").cast("string"))
                for df in count_dfs
            ]
        has_parent = F.col("has_parent")
        match_counts_df = (
            union_all(count_dfs)
            .groupBy("value", "masked")
            .agg(
                F.bool_or(F.col("count").isNull()).alias("has_parent"),
                sum_counts("count").alias("children"),
            )
            .groupBy("value")
            .agg(
                F.when(F.bool_or(has_parent), F.sum("children")).alias("before"),
                sum_counts("children", has_parent & F.col("masked").isNotNull()).alias(
                    "after"
                ),
            )
        )
        exprs = {
            "child_table": sql_literal(child.table),
            "child_column": sql_literal(child.column),
            "child_strategy": sql_literal(policy.rule_of(child).strategy.value),
            "parent_strategy": sql_literal(policy.rule_of(parent).strategy.value),
            "linked_before": "coalesce(sum(before), 0)",
            "linked_after": "coalesce(sum(after), 0)",
            "safe": sql_literal(policy.keeps_join(child)),
        }
        return aggregate_to_rows(match_counts_df, [exprs])

    schema = (
        "child_table string, child_column string, child_strategy string, parent_strategy string, "
        "linked_before long, linked_after long, safe boolean"
    )
    return build_report(spark, audit_foreign_key, foreign_keys, schema)


def _count_masked_values(
    tables: Tables, policy: Policy, columns: list[ColumnRef]
) -> dict[ColumnRef, DataFrame]:
    """Count each column's non-null rows by (value, masked).

    Each permutation is built once and joined only to aggregated counts.
    """
    spark = get_session(tables)
    secret = Secret()
    run_time = datetime.now()
    permutation_keys = {
        column: (
            policy.domain_of(column),
            column if rule.strategy is Strategy.FROM_SET else None,
        )
        for column, rule in policy.rules(PERMUTATION_STRATEGIES)
        if column in columns and not rule.per_row
    }

    def build_permutation(key: tuple[ColumnRef, ColumnRef | None]) -> DataFrame:
        table, name = key[0]
        return materialize_unless_small(
            permutation(column_domain(tables[table], name))
        ).toDF("value", "masked")

    def count_column_values(column: ColumnRef) -> DataFrame:
        if column in permutation_keys:
            counts_df = (
                _select_values(tables, column)
                .filter("value IS NOT NULL")
                .groupBy("value")
                .count()
            )
            return counts_df.join(
                permutations[permutation_keys[column]], "value", "left"
            ).select("value", "masked", "count")
        masker = Masker(policy.narrowed_to(column), secret=secret, run_time=run_time)
        try:
            pairs_df = masker.mask(
                tables, column.table, carry={"_veil_source": column.column}
            )
        except MissingDefaultError:
            pairs_df = tables[column.table].select(named(column.column), F.lit(None))
        return (
            pairs_df.toDF("value", "masked")
            .filter("value IS NOT NULL")
            .groupBy("value", "masked")
            .count()
        )

    distinct_keys = list(dict.fromkeys(permutation_keys.values()))
    permutations = dict(
        zip(distinct_keys, run_concurrently(spark, build_permutation, distinct_keys))
    )
    return dict(zip(columns, run_concurrently(spark, count_column_values, columns)))


def _select_values(tables: Tables, column: ColumnRef) -> DataFrame:
    return tables[column.table].select(named(column.column).alias("value"))


def _count_rows_per_key(dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Return every key found in any input with its row count in each, as rows_0, rows_1 and so on."""
    tagged_df = union_all(
        df.withColumn("side", F.lit(idx)) for idx, df in enumerate(dfs)
    )
    return tagged_df.groupBy(*keys).agg(
        *[
            F.count_if(F.col("side") == idx).alias(f"rows_{idx}")
            for idx in range(len(dfs))
        ]
    )
