"""Small DataFrame helpers for metadata and reports."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilframe.functions.columns import named
from veilframe.session import run_concurrently

Item = TypeVar("Item")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def build_report(
    spark: SparkSession,
    build_df: Callable[[Item], DataFrame],
    items: Iterable[Item],
    schema: str,
) -> DataFrame:
    """Build one DataFrame per item concurrently and union them. With no items, return an empty one with `schema`."""
    dfs = run_concurrently(spark, build_df, items)
    return union_all(dfs) if dfs else create_local_df(spark, [], schema)


def aggregate_to_rows(
    df: DataFrame, row_exprs: Iterable[Mapping[str, str]]
) -> DataFrame:
    """Aggregate `df` in a single pass, returning one row per mapping of column names to SQL aggregates."""
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in exprs.items()) + ")"
        for exprs in row_exprs
    )
    return df.selectExpr(f"array({', '.join(structs)}) AS entries").select(
        F.inline("entries")
    )


def filter_by_year(df: DataFrame, column: str, year: int | None) -> DataFrame:
    """Filter to rows whose date or timestamp falls in `year`, or is null if `year` is None.

    Uses a range predicate because, unlike `year()`, it allows file pruning.
    """
    if year is None:
        return df.where(named(column).isNull())
    start, end = (
        F.lit(f"{boundary_year:04}-01-01").cast(df.schema[column].dataType)
        for boundary_year in (year, year + 1)
    )
    return df.where((named(column) >= start) & (named(column) < end))
