"""Estimate column statistics before building mappings. Only fixed-size sketches are shuffled, never raw values."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.frames import create_local_df, union_all
from veilframe.functions.columns import named, named_struct
from veilframe.plans.policy import MAPPED_STRATEGIES, ColumnRef, Policy
from veilframe.sources.tables import Tables, get_session

# 2^14 registers or entries give a standard error below 1%.
_LOG2_SKETCH_SIZE = 14
# Pre-merge sketches in this many groups so that no task receives one from every input partition.
_MERGE_GROUPS = 64
# Tracking this many values per potential heavy hitter keeps the error under a tenth of the threshold.
_TRACKED_PER_HEAVY_HITTER = 30


def domain_sizes(tables: Tables, policy: Policy) -> DataFrame:
    """Return the non-null row count and approximate distinct count of each mapped column."""
    rules = list(policy.rules(MAPPED_STRATEGIES))
    metadata_rows = [
        (idx, *column, rule.strategy.value) for idx, (column, rule) in enumerate(rules)
    ]
    report_df = create_local_df(
        get_session(tables),
        metadata_rows,
        "at int, table_name string, column_name string, strategy string",
    )
    zero = F.lit(0).cast("long")
    if not rules:
        return report_df.drop("at").withColumns(
            {"non_null_rows": zero, "approx_values": zero}
        )
    sketches_df = _build_sketches(
        _unpivot_columns(tables, [column for column, _ in rules], hashed=True),
        F.hll_sketch_agg("value", _LOG2_SKETCH_SIZE),
        F.hll_union_agg("sketch"),
    )
    return report_df.join(sketches_df, "at", "left").select(
        "table_name",
        "column_name",
        "strategy",
        F.coalesce("rows", zero).alias("non_null_rows"),
        F.coalesce(F.hll_sketch_estimate("sketch"), zero).alias("approx_values"),
    )


def find_heavy_hitters(
    tables: Tables, columns: Sequence[ColumnRef], min_fraction: float = 0.01
) -> DataFrame:
    """Find values that account for at least `min_fraction` of a column's non-null rows.

    The result is approximate, but excludes values below half that threshold. The columns must share a type.
    """
    max_items_tracked = math.ceil(_TRACKED_PER_HEAVY_HITTER / min_fraction)
    sketches_df = _build_sketches(
        _unpivot_columns(tables, columns, hashed=False),
        F.expr(f"approx_top_k_accumulate(value, {max_items_tracked})"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    return (
        sketches_df.select(
            "at",
            "rows",
            F.inline(
                F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_fraction)})")
            ),
        )
        .filter(F.col("count") >= 0.75 * min_fraction * F.col("rows"))
        .select(
            F.lit([column.table for column in columns])[F.col("at")].alias(
                "table_name"
            ),
            F.lit([column.column for column in columns])[F.col("at")].alias(
                "column_name"
            ),
            F.col("item").alias("hot_value"),
            F.col("count").alias("approx_rows"),
            F.col("rows").alias("non_null_rows"),
        )
    )


def estimate_domain_overlap(
    tables: Tables,
    columns: Sequence[ColumnRef],
    label: Callable[[ColumnRef], str] = str,
) -> DataFrame:
    """Estimate the union and intersection cardinality of each column pair. The columns must share a type."""
    columns = sorted(columns, key=label)
    sketches_df = _build_sketches(
        _unpivot_columns(tables, columns, hashed=False),
        F.theta_sketch_agg(F.xxhash64("value"), _LOG2_SKETCH_SIZE),
        F.theta_union_agg("sketch", _LOG2_SKETCH_SIZE),
    )
    labels_by_alias = {
        f"sketch_{idx}": label(column) for idx, column in enumerate(columns)
    }
    pivoted_df = sketches_df.agg(
        *[
            F.theta_union_agg(
                F.when(F.col("at") == idx, F.col("sketch")), _LOG2_SKETCH_SIZE
            ).alias(alias)
            for idx, alias in enumerate(labels_by_alias)
        ]
    )
    structs = [
        named_struct(
            column_a=labels_by_alias[left],
            column_b=labels_by_alias[right],
            approx_union=F.theta_sketch_estimate(
                F.theta_union(left, right, _LOG2_SKETCH_SIZE)
            ),
            approx_shared=F.theta_sketch_estimate(F.theta_intersection(left, right)),
        )
        for left, right in combinations(labels_by_alias, 2)
    ]
    overlaps_df = pivoted_df.select(F.inline(F.array(*structs)))
    return overlaps_df.withColumn(
        "approx_shared", F.least("approx_shared", "approx_union")
    )


def _unpivot_columns(
    tables: Tables, columns: Sequence[ColumnRef], hashed: bool
) -> DataFrame:
    """Unpivot non-null values into (at, value) rows, scanning each table once. Hashing gives them a common type."""
    structs_by_table: dict[str, list[Column]] = {}
    for idx, column in enumerate(columns):
        value = named(column.column)
        value = F.when(value.isNotNull(), F.xxhash64(value)) if hashed else value
        structs_by_table.setdefault(column.table, []).append(
            named_struct(at=idx, value=value)
        )
    unpivoted_df = union_all(
        tables[table].select(F.inline(F.array(*structs)))
        for table, structs in structs_by_table.items()
    )
    return unpivoted_df.filter(F.col("value").isNotNull())


def _build_sketches(
    unpivoted_df: DataFrame, sketch_agg: Column, merge_agg: Column
) -> DataFrame:
    """Aggregate in two stages to one (at, sketch, rows) row per non-empty column."""
    grouped_df = unpivoted_df.withColumn(
        "group", F.spark_partition_id() % _MERGE_GROUPS
    )
    partial_df = grouped_df.groupBy("at", "group").agg(
        sketch_agg.alias("sketch"), F.count("*").alias("rows")
    )
    return partial_df.groupBy("at").agg(
        merge_agg.alias("sketch"), F.sum("rows").alias("rows")
    )
