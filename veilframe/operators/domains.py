"""Domains: the distinct non-null values of one or more columns, as a column named `fromvalue`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.frames import union_all
from veilframe.functions.columns import named, named_struct
from veilframe.plans.objects import MapSpec
from veilframe.sources.tables import Tables


def column_domain(df: DataFrame, column: str | Column) -> DataFrame:
    """Return the distinct non-null values of a column or expression."""
    return union_domain([(df, [column])])


def union_domain(
    sources: Iterable[tuple[DataFrame, Sequence[str | Column]]],
) -> DataFrame:
    """Return the distinct non-null values across columns of the same type."""
    return _distinct_values(
        (
            df,
            [
                named_struct(
                    fromvalue=named(column) if isinstance(column, str) else column
                )
                for column in columns
            ],
        )
        for df, columns in sources
    )


def map_domain(tables: Tables, spec: MapSpec) -> DataFrame:
    """Return the values and scopes that a stored map must cover, skipping source tables not in `tables`."""
    structs_by_table: dict[str, list[Column]] = {}
    for (table, column), scope in spec.feeds.items():
        if table in tables:
            structs_by_table.setdefault(table, []).append(
                named_struct(**scope, fromvalue=spec.rule.match.key(column))
            )
    return _distinct_values(
        (tables[table], structs) for table, structs in structs_by_table.items()
    )


def _distinct_values(
    sources: Iterable[tuple[DataFrame, Sequence[Column]]],
) -> DataFrame:
    """Return the distinct non-null values using one scan per table, map-side deduplication and a single shuffle."""
    all_values = union_all(
        df.select(
            (structs[0] if len(structs) == 1 else F.explode(F.array(*structs))).alias(
                "cell"
            )
        ).select("cell.*")
        for df, structs in sources
    )
    return all_values.filter(F.col("fromvalue").isNotNull()).distinct()
