"""Many-to-one lookup joins that handle data skew.

The join strategy is chosen by checking input sizes:

* a small map is broadcast;
* for a small input, such as a micro-batch, a large map is prefiltered by the input's join keys;
* otherwise the pairs for hot keys are broadcast, and only the remaining keys use a shuffle join.

Every step is deterministic and independent of row order, so filters are pushed down and task retries are consistent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named
from veilframe.operators.sizing import (
    fits_broadcast,
    is_cheap_to_reread,
    shuffle_partitions,
    estimate_shuffle_tasks,
    estimate_size_in_bytes,
    materialize_unless_small,
)
from veilframe.session import run_concurrently
from veilframe.sources.folders import materialize

# Column of the hot-key table that holds the name of each key's source column.
HOT_COLUMN = "veil_column"

# Fraction of rows sampled to detect hot keys. It affects only partitioning, never the result.
_SKEW_SAMPLE_FRACTION = 0.01
# A key with fewer occurrences in the sample has too few rows to cause a straggler task.
_MIN_SAMPLE_OCCURRENCES = 3
# A key is hot if its row count exceeds the average rows per task divided by this value.
_KEYS_PER_PARTITION = 4
# Prefiltering is worth the extra pass over the keys once the table is this many times as large as their source.
_PREFILTER_THRESHOLD = 4


class Unmatched(str, Enum):
    """How to handle a row whose value is missing from a map. The original value is never passed through."""

    NULL = "null"
    # Drop unmatched rows, including rows whose value is null.
    DROP = "drop"
    ERROR = "error"


@dataclass(frozen=True)
class Lookup:
    """A lookup that matches `key` against the unique `fromvalue` column of `pairs`."""

    key: Column
    pairs: DataFrame

    @classmethod
    def into(
        cls, key: str, table: DataFrame, unique_column: str, value: str | Column
    ) -> Lookup:
        """Build a lookup that fetches `value` from the row of `table` whose `unique_column` equals the column `key`."""
        value = named(value) if isinstance(value, str) else value
        pairs = table.select(
            named(unique_column).alias("fromvalue"), value.alias("tovalue")
        )
        return cls(named(key), pairs)


def look_up(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Add one column per lookup, holding the matched `tovalue` or null. Each input row appears exactly once.

    Join keys must be deterministic. If they are randomly generated, materialize the input first.
    """
    spark, keyed_df = df.sparkSession, _with_join_keys(df, lookups)
    large_lookups = [
        name for name, lookup in lookups.items() if not fits_broadcast(lookup.pairs)
    ]
    hot_keys: dict[str, DataFrame | None] = {}
    if large_lookups and not fits_broadcast(df):
        keyed_df = keyed_df if is_cheap_to_reread(keyed_df) else materialize(keyed_df)
        hot_df = find_hot_keys(
            keyed_df.select(*[named(_key(name)).alias(name) for name in large_lookups]),
            estimate_shuffle_tasks(keyed_df),
        )
        hot_arrow = hot_df.toArrow()
        collected_df = spark.createDataFrame(hot_arrow, hot_df.schema)
        for name in sorted(hot_arrow[HOT_COLUMN].unique().to_pylist()):
            keys = collected_df.filter(F.col(HOT_COLUMN) == name).select(
                named(name).alias("fromvalue")
            )
            hot_keys[name] = (
                keys if hot_arrow[name].null_count < len(hot_arrow) else None
            )

    def prefilter_pairs(name: str) -> DataFrame:
        return prefilter_by_keys(
            lookups[name].pairs,
            keyed_df.select(named(_key(name)).alias("fromvalue")).distinct(),
        )

    joined = _join_with_skew_handling(
        keyed_df,
        dict(
            zip(large_lookups, run_concurrently(spark, prefilter_pairs, large_lookups))
        ),
        hot_keys,
    )
    # Join small maps last to keep their values out of the shuffles.
    for name, lookup in lookups.items():
        if name not in large_lookups:
            joined = _join_lookup(joined, _key(name), F.broadcast(lookup.pairs), name)
    return joined.drop(*map(_key, lookups))


def find_hot_keys(keys: DataFrame, num_tasks: int | None = None) -> DataFrame:
    """Find the values, including null, that would overload a task, for all columns of `keys` in one pass.

    Each result row holds its value in the column named by `HOT_COLUMN`. A column has at most
    4 * `num_tasks` hot keys, so they are safe to collect and broadcast. `num_tasks` defaults to
    the number of shuffle partitions.
    """

    def build_key_struct(name: str) -> Column:
        values = [
            F.when(F.lit(column == name), named(column)).alias(column)
            for column in keys.columns
        ]
        return F.struct(F.lit(name).alias(HOT_COLUMN), *values)

    sampled_keys = keys.sample(_SKEW_SAMPLE_FRACTION, seed=0).select(
        F.inline(F.array(*map(build_key_struct, keys.columns)))
    )
    counts = sampled_keys.groupBy(*map(named, sampled_keys.columns)).agg(
        F.count("*").alias("veil_count")
    )
    threshold_divisor = (
        len(keys.columns)
        * _KEYS_PER_PARTITION
        * (num_tasks or shuffle_partitions(keys.sparkSession))
    )
    key_count = F.col("veil_count")
    return counts.filter(
        (key_count >= _MIN_SAMPLE_OCCURRENCES)
        & (key_count * threshold_divisor > counts.agg(F.sum(key_count)).scalar())
    ).drop(key_count)


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table with a broadcast semi join on distinct keys. Return it unchanged if there are too many."""
    if fits_broadcast(table) or estimate_size_in_bytes(
        table
    ) < _PREFILTER_THRESHOLD * estimate_size_in_bytes(keys):
        return table
    keys = materialize_unless_small(keys)
    return (
        table.join(F.broadcast(keys), keys.columns, "left_semi")
        if fits_broadcast(keys)
        else table
    )


def with_group_size(df: DataFrame, key: Column, name: str) -> DataFrame:
    """Add the number of rows that share each row's key, or null for a null key.

    A window partitioned by the key would send all rows of a hot key to one task. Only duplicate keys
    are looked up, and they are often few enough to broadcast.
    """
    keys = df.select(key.alias("fromvalue")).filter(F.col("fromvalue").isNotNull())
    duplicate_counts = (
        keys.groupBy("fromvalue")
        .agg(F.count("*").alias("tovalue"))
        .filter(F.col("tovalue") > 1)
    )
    joined = look_up(
        df, {name: Lookup(key, materialize_unless_small(duplicate_counts))}
    )
    return joined.withColumn(name, F.coalesce(name, F.when(key.isNotNull(), 1)))


def fail_on_unmatched(key: Column, matched_value: Column, column: str) -> Column:
    """Return `matched_value`, failing the job if a non-null key has no match. The error message omits the value."""
    error = F.raise_error(F.lit(f"{column} holds a value that its map lacks"))
    return F.when(key.isNotNull() & matched_value.isNull(), error).otherwise(
        matched_value
    )


def _key(name: str) -> str:
    return f"_veil_key_{name}"


def _with_join_keys(df: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Compute the join keys once, up front, so a long value that is matched by its digest is never shuffled."""
    return df.withColumns({_key(name): lookup.key for name, lookup in lookups.items()})


def _join_lookup(
    df: DataFrame,
    key: str,
    pairs: DataFrame,
    name: str,
    null_salt: Column | None = None,
) -> DataFrame:
    pairs = pairs.select(
        F.col("fromvalue").alias("_veil_from"), F.col("tovalue").alias(name)
    )
    join_condition = named(key) == F.col("_veil_from")
    if null_salt is not None:
        # Catalyst would turn a literal zero into a filter. `hash % 1` is also zero but stays in the shuffle key.
        join_condition &= (
            F.when(named(key).isNull(), null_salt).otherwise(0)
            == F.hash("_veil_from") % 1
        )
    return df.join(pairs, join_condition, "left").drop("_veil_from")


def _join_with_skew_handling(
    df: DataFrame,
    pairs: Mapping[str, DataFrame],
    hot_keys: Mapping[str, DataFrame | None],
) -> DataFrame:
    """Join on the cold keys (the join keys with hot values nulled out), then resolve hot keys with a broadcast join.

    A null cold key is salted with the row's other cold keys. Rows with no cold key bypass the shuffle.
    A `hot_keys` entry is None if null is the only hot key. Null never matches, so it needs no broadcast.
    """
    broadcast_keys = {name: keys for name, keys in hot_keys.items() if keys is not None}
    cold_columns = {
        name: f"_veil_cold_{name}" if name in broadcast_keys else _key(name)
        for name in pairs
    }
    for name, keys in broadcast_keys.items():
        # Broadcast the keys without extra columns, as below, so that both joins reuse one broadcast.
        flagged = df.join(
            F.broadcast(keys.toDF(cold_columns[name])),
            named(_key(name)) == named(cold_columns[name]),
            "left",
        )
        df = flagged.withColumn(
            cold_columns[name],
            F.when(named(cold_columns[name]).isNull(), named(_key(name))),
        )

    bypass_df = None
    if hot_keys and len(hot_keys) == len(pairs):
        has_cold_key = reduce(
            or_, [named(key).isNotNull() for key in cold_columns.values()]
        )
        df, bypass_df = df.filter(has_cold_key), df.filter(~has_cold_key)
    for name in pairs:
        salt_keys = [
            named(key)
            for other, key in cold_columns.items()
            if other != name and name in hot_keys
        ]
        df = _join_lookup(
            df,
            cold_columns[name],
            pairs[name],
            name,
            F.hash(*salt_keys) if salt_keys else None,
        )
    if bypass_df is not None:
        df = df.unionByName(bypass_df, allowMissingColumns=True)

    for name, keys in broadcast_keys.items():
        hot_pairs = pairs[name].join(F.broadcast(keys), "fromvalue", "left_semi")
        df = _join_lookup(df, _key(name), F.broadcast(hot_pairs), "_veil_hot")
        df = df.withColumn(name, F.coalesce(named(name), "_veil_hot")).drop(
            "_veil_hot", cold_columns[name]
        )
    return df
