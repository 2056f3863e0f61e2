"""Materialize intermediate results to shared storage, so that losing an executor recomputes at most one step."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.operators.lookups import Lookup, look_up
from veilframe.operators.sizing import (
    fits_broadcast,
    is_plain_file_scan,
    shuffle_partitions,
)
from veilframe.sources.folders import materialize, scratch_scope

Arguments = ParamSpec("Arguments")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A key is hot if its row count exceeds both this value and a quarter of the average shuffle partition.
_MIN_HOT_KEY_ROWS = 100


def stored(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared storage and read them back. Spark cleans up the upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ensure_file_backed(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless it is a plain file scan, so rescans and task retries are cheap and keep row order."""
    return rows if is_plain_file_scan(rows) else stored(rows)


def stores_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a multi-step job to materialize its result and then release its intermediate files."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(stored, job(*args, **kwargs))

    return wrapper


def lookup_structs(rows: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Look up each key in the unique first column of `table` and add the match as a struct. Keys may be skewed."""
    key_col, *value_cols = table.columns
    mapping = table.select(
        F.col(key_col).alias("fromvalue"), F.struct(*value_cols).alias("tovalue")
    )
    return look_up(rows, {name: Lookup(key, mapping) for name, key in keys.items()})


def skew_safe_join(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Inner join `rows` with `table` on its unique first column. The join key may be skewed in `rows`."""
    joined = lookup_structs(rows, table, _found=F.col(table.columns[0]))
    return joined.filter(F.col("_found").isNotNull()).select(*rows.columns, "_found.*")


def join_group_aggregates(
    rows: DataFrame, groups: DataFrame, count_col: str
) -> DataFrame:
    """Inner join `rows` with their per-group aggregates, using the first column of `groups` as the join key.

    `count_col` holds each group's row count, so hot keys are known without probing. Their groups are broadcast,
    and number at most four times the shuffle partition count.
    """
    join_key = groups.columns[0]
    groups = ensure_file_backed(groups)
    if fits_broadcast(groups):
        return rows.join(F.broadcast(groups), join_key)
    total_rows, max_group_size = (
        groups.agg(F.sum(count_col), F.max(count_col)).fillna(0).first()
    )
    hot_threshold = max(
        _MIN_HOT_KEY_ROWS, total_rows // (4 * shuffle_partitions(rows.sparkSession))
    )
    if max_group_size <= hot_threshold:
        return rows.join(groups, join_key)
    hot_groups = F.broadcast(groups.filter(F.col(count_col) > hot_threshold))
    return (
        rows.join(hot_groups.select(join_key), join_key, "left_anti")
        .join(groups, join_key)
        .union(rows.join(hot_groups, join_key))
    )
