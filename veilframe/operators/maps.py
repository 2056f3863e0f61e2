"""Stored maps of (fromvalue, tovalue): grow them, merge them, prune them and apply them.

Growing a map never changes a pair. The values it lacks are found by an anti join and their pairs
are added as one load, so a load that is stopped and run again leaves no value twice.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.columns import named
from veilframe.functions.declared_types import parse_declared_type
from veilframe.functions.draws import below, draw
from veilframe.functions.seeds import Secret, random_seed, keyed_seed
from veilframe.operators.domains import column_domain
from veilframe.operators.lookups import (
    Lookup,
    Unmatched,
    look_up,
    fail_on_unmatched,
    prefilter_by_keys,
)
from veilframe.operators.permutations import permutation, random_rank
from veilframe.operators.sizing import shuffle_partitions
from veilframe.session import run_concurrently
from veilframe.sources.folders import materialize
from veilframe.sources.store import MAP, SIDE_TABLE, Store


class MapError(ValueError):
    """Raised when a map is invalid for the requested operation."""


def extend_pseudonyms(
    vault: Store,
    name: str,
    values: DataFrame,
    declared_type: str,
    secret: Secret | None = None,
) -> None:
    """Generate a pseudonym for each domain value that is not yet in the map.

    Columns of `values` other than `fromvalue` are scopes: each scope is an independent mapping in
    its own partition directory. Without a secret, a pseudonym is independent of its source value,
    so the stored pair is the only link between the two.
    """
    pseudonym = draw(declared_type, "seed").alias("tovalue")
    scopes = [column for column in values.columns if column != "fromvalue"]
    seed_input = F.struct(*scopes, "fromvalue") if scopes else F.col("fromvalue")

    def build_new_pairs(stored: DataFrame | None) -> DataFrame:
        unmapped = _find_unmapped_values(stored, values)
        if parse_declared_type(declared_type).is_bulky:
            # AQE would size partitions by the short input values, not by the long pseudonyms generated next.
            unmapped = unmapped.repartition(
                shuffle_partitions(vault.spark), "fromvalue"
            )
        seeded = unmapped.withColumn(
            "seed",
            keyed_seed(secret, unmapped, seed_input) if secret else random_seed(),
        )
        return seeded.select(*scopes, "fromvalue", pseudonym)

    vault.creating(MAP).extend(name, build_new_pairs, scopes)


def extend_permutation(
    vault: Store, name: str, values: DataFrame, secret: Secret | None = None
) -> None:
    """Extend the map by permuting the unmapped values among themselves, which keeps it one-to-one.

    Small loads are weakly masked: a single new value maps to itself.
    """
    vault.creating(MAP).extend(
        name, lambda stored: permutation(_find_unmapped_values(stored, values), secret)
    )


def extend_unique_numbers(
    vault: Store, name: str, values: DataFrame, bound: int
) -> None:
    """Assign each unmapped value a unique random number in [0, bound).

    Instead of retrying collisions over many passes, this samples a slightly oversized pool of
    distinct unused numbers and assigns them in random order.
    """

    def build_new_pairs(stored: DataFrame | None) -> DataFrame:
        unmapped = random_rank(_find_unmapped_values(stored, values))
        used = (
            None
            if stored is None
            else stored.select(F.col("tovalue").alias("fromvalue"))
        )
        pool = _sample_unused_numbers(
            vault.spark, unmapped.count(), bound, used
        ).withColumnRenamed("fromvalue", "tovalue")
        return unmapped.join(pool, "row_num").select("fromvalue", "tovalue")

    vault.creating(MAP).extend(name, build_new_pairs)


def merge_map(vault: Store, name: str, incoming: DataFrame) -> DataFrame:
    """Merge an external map into the stored map. On conflict, the stored pair takes precedence.

    Returns the merged map with each pair's `outcome` (added, kept or conflict) and, for a conflict,
    the `rejected_tovalue`. The conflicts are also stored as `<name>_conflicts`.
    """
    incoming_pairs = incoming.select(
        "fromvalue", F.col("tovalue").alias("offered")
    ).dropna()
    require_unique(incoming_pairs, "fromvalue")
    stored_value = F.col("tovalue")
    rejected_value = F.when(stored_value != F.col("offered"), F.col("offered"))
    outcome = (
        F.when(stored_value.isNull(), "added")
        .when(rejected_value.isNotNull(), "conflict")
        .otherwise("kept")
    )
    merged = materialize(
        vault.read(name)
        .join(incoming_pairs, "fromvalue", "full")
        .select(
            "fromvalue",
            F.coalesce(stored_value, "offered").alias("tovalue"),
            outcome.alias("outcome"),
            rejected_value.alias("rejected_tovalue"),
        )
    )
    conflicts = merged.filter(F.col("outcome") == "conflict").drop("outcome")
    vault.creating(SIDE_TABLE).replace(f"{name}_conflicts", conflicts)
    vault.append(
        name, merged.filter(F.col("outcome") == "added").select("fromvalue", "tovalue")
    )
    return merged


def prune_map(vault: Store, name: str, retained: DataFrame) -> None:
    """Delete every pair of a pseudonym map whose source value is not in the domain `retained`.

    Retained pairs are rewritten before the old files are deleted, so an interruption loses none of them.
    Use `prune_permutation` for permutations.
    """
    pairs = vault.read(name)
    vault.rewrite(
        name, pairs.join(retained, retained.columns, "left_semi").select(pairs.columns)
    )


def prune_permutation(vault: Store, name: str, retained: DataFrame) -> None:
    """Delete every value outside the domain `retained` from both sides of a permutation, keeping it one-to-one.

    This orphans equal numbers of source and target values, which are paired at random. No other pair changes.
    """
    pairs = vault.read(name)
    for column in ("fromvalue", "tovalue"):
        pairs = pairs.join(
            retained.toDF(column).withColumn(f"{column}_stays", F.lit(True)),
            column,
            "left",
        )
    pairs = materialize(pairs)
    source_retained, target_retained = (
        F.col(f"{column}_stays").isNotNull() for column in ("fromvalue", "tovalue")
    )
    orphaned_sources = random_rank(
        pairs.filter(source_retained & ~target_retained).select("fromvalue")
    )
    orphaned_targets = random_rank(
        pairs.filter(target_retained & ~source_retained)
        .select("tovalue")
        .toDF("fromvalue")
    )
    reassigned = orphaned_sources.join(
        orphaned_targets.toDF("tovalue", "row_num"), "row_num"
    ).drop("row_num")
    vault.rewrite(
        name,
        pairs.filter(source_retained & target_retained)
        .select("fromvalue", "tovalue")
        .union(reassigned),
    )


def apply_map(
    rows: DataFrame,
    column: str,
    pairs: DataFrame,
    unmatched: Unmatched = Unmatched.NULL,
    outcome: str | None = None,
) -> DataFrame:
    """Replace a column's values using a caller-supplied map, after checking that the map has no duplicate keys.

    `outcome` names an optional status column containing `mapped`, `unmapped` or `null_input`.
    """
    unmatched = Unmatched(unmatched)
    require_unique(pairs, "fromvalue")
    # The struct distinguishes a value that is mapped to null from an unmapped value.
    joined = look_up(
        rows,
        {"_veil_found": Lookup.into(column, pairs, "fromvalue", F.struct("tovalue"))},
    )
    key, matched = named(column), F.col("_veil_found")
    if unmatched is Unmatched.DROP:
        joined = joined.filter(matched.isNotNull())
    if outcome:
        status = (
            F.when(key.isNull(), "null_input")
            .when(matched.isNull(), "unmapped")
            .otherwise("mapped")
        )
        joined = joined.withColumn(outcome, status)
    validated = (
        fail_on_unmatched(key, matched, column)
        if unmatched is Unmatched.ERROR
        else matched
    )
    return joined.withColumn(column, validated["tovalue"]).drop("_veil_found")


def unmask_columns(masked_df: DataFrame, maps: Mapping[str, DataFrame]) -> DataFrame:
    """Restore masked columns by reverse lookup in their maps. Raise `MapError` if a map is not one-to-one."""
    run_concurrently(
        masked_df.sparkSession,
        lambda pairs: require_unique(pairs, "fromvalue", "tovalue"),
        maps.values(),
    )
    aliases = {
        column: f"_veil_restored_{position}" for position, column in enumerate(maps)
    }
    lookups = {
        aliases[column]: Lookup.into(column, pairs, "tovalue", "fromvalue")
        for column, pairs in maps.items()
    }
    columns = [
        named(aliases.get(column, column)).alias(column) for column in masked_df.columns
    ]
    return look_up(masked_df, lookups).select(*columns)


def with_original(
    masked_df: DataFrame, column: str, permuted: DataFrame, name: str
) -> DataFrame:
    """Prepend a column `name` containing the original values of a permuted column."""
    return look_up(
        masked_df, {name: Lookup.into(column, permuted, "tovalue", "fromvalue")}
    ).select(name, *masked_df.columns)


def permute_composite_key(
    rows: DataFrame, columns: Sequence[str], vault: Store, name: str
) -> DataFrame:
    """Pass a key of several columns through a stored permutation as a unit.

    Only combinations that occur come out. If any member is null, all become null.
    """
    all_non_null = ~F.array_contains(
        F.array(*[named(column).isNull() for column in columns]), True
    )
    key = F.when(all_non_null, F.struct(*map(named, columns)))
    extend_permutation(vault, name, column_domain(rows, key))
    joined = look_up(rows, {"_veil_found": Lookup(key, vault.read(name))})
    return joined.withColumns(
        {column: F.col("_veil_found")[column] for column in columns}
    ).drop("_veil_found")


def require_unique(pairs: DataFrame, *columns: str) -> None:
    """Raise `MapError` if any of the given columns contains duplicate non-null values."""
    for column in columns:
        duplicates = (
            pairs.filter(F.col(column).isNotNull())
            .groupBy(column)
            .count()
            .filter(F.col("count") > 1)
        )
        if not duplicates.isEmpty():
            raise MapError(f"the map holds a {column} more than once")


def _find_unmapped_values(stored: DataFrame | None, values: DataFrame) -> DataFrame:
    if stored is None:
        return values
    stored_keys = stored.select(values.columns)
    if stored_keys.union(values).dtypes != stored_keys.dtypes:
        raise MapError(
            f"the map holds {stored_keys.dtypes}, which is too narrow for {values.dtypes}"
        )
    return values.join(
        prefilter_by_keys(stored_keys, values), values.columns, "left_anti"
    )


def _sample_unused_numbers(
    spark: SparkSession, min_count: int, bound: int, used: DataFrame | None
) -> DataFrame:
    """Return a uniform sample of at least `min_count` distinct unused numbers in [0, bound), ranked at random."""
    unused_count = bound - (
        0 if used is None else used.filter(F.col("fromvalue") < bound).count()
    )
    if min_count > unused_count:
        raise MapError(
            f"{min_count} new values do not fit into the {unused_count} free numbers below {bound}"
        )
    target_size = min_count + 6 * math.sqrt(min_count) + 10
    while True:
        if target_size >= 0.9 * unused_count:
            numbers = spark.range(0, bound, 1, shuffle_partitions(spark)).toDF(
                "fromvalue"
            )
        else:
            # After m samples, each number has been selected with probability 1 - exp(-m / bound).
            trials = spark.range(
                0,
                math.ceil(-bound * math.log1p(-target_size / unused_count)),
                1,
                shuffle_partitions(spark),
            )
            numbers = column_domain(
                trials, below(bound, keyed_seed(Secret(), trials, F.col("id")))
            )
        if used is not None:
            numbers = numbers.join(
                prefilter_by_keys(used, numbers), "fromvalue", "left_anti"
            )
        pool = random_rank(numbers)
        if pool.count() >= min_count:
            return pool
        target_size *= 2
