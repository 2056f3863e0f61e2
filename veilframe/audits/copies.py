"""Profile published masked data and compare it with its source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from veilframe.frames import build_report, create_local_df, aggregate_to_rows, union_all
from veilframe.functions.columns import (
    sql_literal,
    named,
    quoted,
    named_struct,
    sum_counts,
)
from veilframe.operators.domains import column_domain
from veilframe.operators.masking import Masker
from veilframe.plans.objects import published_view_name
from veilframe.plans.policy import PERMUTATION_STRATEGIES, ColumnRef, Policy, Strategy
from veilframe.sources.store import Site, Store
from veilframe.sources.tables import Tables

# These strategies must preserve the distinct count.
_VALUE_PRESERVING = PERMUTATION_STRATEGIES | {Strategy.KEEP}

RELEASE_PROFILE_SCHEMA = (
    "view_name string, column_name string, column_position int, strategy string, "
    "row_count long, null_count long, distinct_count long"
)
SET_USAGE_SCHEMA = (
    "table_name string, column_name string, strategy string, row_count long, null_count long, "
    "set_size long, outside_rows long, top_rows long"
)


def profile_release(
    release: Store, policy: Policy, views: Mapping[str, str]
) -> DataFrame:
    """Return row and null counts per published column, plus distinct counts where masking must preserve them."""

    def profile_table(table: str) -> DataFrame:
        df = release.read(views[table])
        column_metrics = []
        for position, name in enumerate(df.columns, start=1):
            strategy = policy.tables[table][name].strategy
            distinct_expr = (
                f"count(DISTINCT {quoted(name)})"
                if strategy in _VALUE_PRESERVING
                else "bigint(NULL)"
            )
            column_metrics.append(
                {
                    "view_name": sql_literal(views[table]),
                    "column_name": sql_literal(name),
                    "column_position": sql_literal(position),
                    "strategy": sql_literal(strategy.value),
                    "row_count": "count(*)",
                    "null_count": f"count(*) - count({quoted(name)})",
                    "distinct_count": distinct_expr,
                }
            )
        return aggregate_to_rows(df, column_metrics)

    return build_report(release.spark, profile_table, views, RELEASE_PROFILE_SCHEMA)


def profile_set_usage(site: Site, tables: Tables, policy: Policy) -> DataFrame:
    """Profile the value distribution of published columns masked from a per-table mapping or a domain.

    `outside_rows` counts rows with a value outside that set, and `top_rows` counts rows with the most frequent
    value. All columns are aggregated in one shuffle, so the number of stages does not grow with the policy.
    """
    spark = site.vault.spark
    rules = list(policy.rules({Strategy.PSEUDONYM_PER_TABLE, Strategy.FROM_SET}))
    if not rules:
        return create_local_df(spark, [], SET_USAGE_SCHEMA)

    value_cols_by_type: dict[DataType, str] = {}

    def tag_values(rule_index: int, column: ColumnRef) -> DataFrame:
        if policy.rule_of(column).strategy is Strategy.FROM_SET:
            domain_ref = policy.domain_of(column)
            members_df = tables[domain_ref.table].select(named(domain_ref.column))
        else:
            members_df = (
                Masker(policy, site.vault).stored_pairs(column).select("tovalue")
            )
        published_df = site.release.read(published_view_name(column.table)).select(
            named(column.column), F.lit(False)
        )
        combined_df = published_df.union(members_df.select("*", F.lit(True)))
        # Use one value column per data type so that values are compared in their native type.
        value_col = value_cols_by_type.setdefault(
            combined_df.schema[0].dataType, f"value_{len(value_cols_by_type)}"
        )
        return combined_df.toDF(value_col, "is_member").withColumns(
            {"place": F.lit(rule_index), "is_value": F.col(value_col).isNotNull()}
        )

    tagged_df = union_all(
        (
            tag_values(rule_index, column)
            for rule_index, (column, _) in enumerate(rules)
        ),
        fill_missing=True,
    )
    is_member = F.col("is_member")
    is_not_null = F.col("is_value")
    member_count = F.col("members")
    value_counts_df = tagged_df.groupBy(
        "place", "is_value", *value_cols_by_type.values()
    ).agg(F.count_if(~is_member).alias("count"), F.count_if(is_member).alias("members"))
    metrics_df = value_counts_df.groupBy("place").agg(
        sum_counts("count").alias("row_count"),
        sum_counts("count", ~is_not_null).alias("null_count"),
        sum_counts("members").alias("pairs"),
        F.count_if(is_not_null & (member_count > 0)).alias("domain_size"),
        sum_counts("count", is_not_null & (member_count == 0)).alias("outside_rows"),
        F.max(F.when(is_not_null, F.col("count"))).alias("top_rows"),
    )
    rule_rows = [
        (rule_index, *column, rule.strategy.value)
        for rule_index, (column, rule) in enumerate(rules)
    ]
    rules_df = create_local_df(
        spark,
        rule_rows,
        "place int, table_name string, column_name string, strategy string",
    )
    set_size = F.when(
        F.col("strategy") == Strategy.FROM_SET.value, F.col("domain_size")
    ).otherwise(F.col("pairs"))
    report_df = (
        rules_df.join(metrics_df, "place", "left")
        .withColumn("set_size", set_size)
        .fillna(0)
    )
    return report_df.select(StructType.fromDDL(SET_USAGE_SCHEMA).names)


def compare_with_source(df: DataFrame, masked_columns: Mapping[str, str]) -> DataFrame:
    """Compute masking quality metrics from a DataFrame with both source columns and their masked versions.

    Return one row per source column, counting unchanged rows, nulled rows, source values mapped to
    multiple masked values, masked values shared by multiple source values, and masked values that
    do not occur in the source column.
    """
    source = F.col("source")
    masked = F.col("masked")
    paired_value = F.col("partner")
    count_col = "count"

    def compare_column(source_name: str, masked_name: str) -> DataFrame:
        pairs_df = df.groupBy(
            named(source_name).alias("source"), named(masked_name).alias("masked")
        ).count()
        # Key each distinct pair by both of its values so that all metrics need only one more shuffle.
        directed_pairs = F.array(
            named_struct(value=source, partner=masked, is_source=True),
            named_struct(value=masked, partner=source, is_source=False),
        )
        is_source = F.col("is_source")
        is_paired = paired_value.isNotNull()
        value_stats_df = (
            pairs_df.select(count_col, F.inline(directed_pairs))
            .filter(F.col("value").isNotNull())
            .groupBy("value")
            .agg(
                sum_counts(count_col, is_source & is_paired).alias("compared"),
                sum_counts(
                    count_col, is_source & (paired_value == F.col("value"))
                ).alias("unchanged"),
                sum_counts(count_col, is_source & ~is_paired).alias("nulled"),
                F.count_if(is_source & is_paired).alias("targets"),
                F.count_if(~is_source & is_paired).alias("origins"),
                F.bool_or(is_source).alias("in_source"),
            )
        )
        return value_stats_df.agg(
            F.lit(source_name).alias("column_name"),
            sum_counts("compared").alias("compared_rows"),
            sum_counts("unchanged").alias("unchanged_rows"),
            F.count_if(F.col("targets") > 1).alias("split_values"),
            F.count_if(F.col("origins") > 1).alias("merged_values"),
            F.count_if((F.col("origins") > 0) & ~F.col("in_source")).alias(
                "foreign_values"
            ),
            sum_counts("nulled").alias("nulled_rows"),
        )

    return union_all(
        compare_column(source_name, masked_name)
        for source_name, masked_name in masked_columns.items()
    )


def count_pseudonym_collisions(
    pairs_df: DataFrame, pseudonym_space_size: int
) -> DataFrame:
    """Count source values that share a pseudonym, along with the actual and expected distinct pseudonym counts."""
    pseudonym_counts_df = pairs_df.groupBy("tovalue").count()
    source_count = sum_counts("count")
    # N * (1 - (1 - 1/N)^n), in a form that is numerically stable for large N.
    expected_count = F.abs(
        pseudonym_space_size
        * F.expm1(source_count * F.log1p(F.lit(-1 / pseudonym_space_size)))
    )
    return pseudonym_counts_df.agg(
        source_count.alias("source_values"),
        expected_count.alias("expected_pseudonyms"),
        F.count("*").alias("pseudonyms"),
        sum_counts("count", F.col("count") > 1).alias("merged_values"),
    )
