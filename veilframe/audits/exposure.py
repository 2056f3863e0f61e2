"""Measure re-identification risk after masking: value frequencies, rare combinations and leaks in free text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.frames import build_report
from veilframe.functions.columns import lower_ascii, named, named_struct, sum_counts
from veilframe.operators.lookups import Lookup, look_up
from veilframe.operators.sizing import materialize_unless_small
from veilframe.plans.policy import Policy, Strategy
from veilframe.sources.tables import Tables, get_session

_TOKEN_SEPARATORS = "[ \t\r\n,;]+"


def measure_frequency_exposure(df: DataFrame, column: str) -> DataFrame:
    """Count the values and rows of a permuted column that can be re-identified by frequency alone.

    A permutation preserves frequencies, so an attacker who knows the source distribution can
    identify every value with a unique row count.
    """
    frequencies_df = (
        df.filter(named(column).isNotNull())
        .groupBy(named(column))
        .agg(F.count("*").alias("_veil_rows"))
    )
    histogram_df = frequencies_df.groupBy("_veil_rows").agg(
        F.count("*").alias("values"), F.sum("_veil_rows").alias("rows")
    )
    is_unique_frequency = F.col("values") == 1
    return histogram_df.agg(
        sum_counts("values").alias("distinct_values"),
        sum_counts("rows").alias("non_null_rows"),
        sum_counts("values", is_unique_frequency).alias("exposed_values"),
        sum_counts("rows", is_unique_frequency).alias("exposed_rows"),
    )


def small_groups(
    tables: Tables,
    policy: Policy,
    dedup_keys: Mapping[str, Sequence[str]] | None = None,
    min_group_size: int = 5,
) -> DataFrame:
    """Report k-anonymity per table: group by unmasked columns and count rows in groups below `min_group_size`.

    For tables with duplicate rows, `dedup_keys` gives the columns that identify duplicates, so
    that they are counted only once.
    """
    unmasked_cols: dict[str, list[str]] = {}
    for column, _ in policy.rules({Strategy.KEEP}):
        unmasked_cols.setdefault(column.table, []).append(column.column)

    def profile_table(table: str) -> DataFrame:
        df = tables[table]
        if dedup_keys and table in dedup_keys:
            df = df.select(
                *map(named, dict.fromkeys([*dedup_keys[table], *unmasked_cols[table]]))
            ).distinct()
        group_sizes_df = df.groupBy(*map(named, unmasked_cols[table])).agg(
            F.count("*").alias("_veil_size")
        )
        group_size = F.col("_veil_size")
        return group_sizes_df.agg(
            F.lit(table).alias("table_name"),
            F.lit(len(unmasked_cols[table])).alias("kept_columns"),
            sum_counts("_veil_size").alias("row_count"),
            F.count("*").alias("group_count"),
            F.min(group_size).alias("smallest_group"),
            F.count_if(group_size == 1).alias("unique_rows"),
            sum_counts("_veil_size", group_size < min_group_size).alias(
                "small_group_rows"
            ),
        )

    schema = (
        "table_name string, kept_columns int, row_count long, group_count long, smallest_group long, "
        "unique_rows long, small_group_rows long"
    )
    return build_report(get_session(tables), profile_table, unmasked_cols, schema)


def find_leaked_values(
    texts_df: DataFrame,
    key_cols: Sequence[str],
    text_col: str,
    owners_df: DataFrame,
    protected_cols: Sequence[str],
) -> DataFrame:
    """Find protected values in free text, returning (*key_cols, leaked_column, owners_exposed).

    Text is tokenized on whitespace, commas and semicolons. A token is a leak if it equals a trimmed
    protected value, ignoring ASCII case. Rows with the same `key_cols` count as one text, and
    `owners_df` has one row per owner. The leaked values themselves are not returned.
    """
    token_structs = [
        named_struct(at=i, token=lower_ascii(F.trim(named(name))))
        for i, name in enumerate(protected_cols)
    ]
    # Pre-aggregate owners per value so that widely shared values do not fan out the join.
    owner_counts_df = (
        owners_df.select(F.inline(F.array(*token_structs)))
        .filter(F.col("token") != "")
        .groupBy("token")
        .agg(
            F.array(
                *[F.count_if(F.col("at") == i) for i in range(len(protected_cols))]
            ).alias("owners")
        )
    )
    tokens = F.array_distinct(F.split(lower_ascii(named(text_col)), _TOKEN_SEPARATORS))
    tokens_df = texts_df.filter(named(text_col).isNotNull()).select(
        *map(named, key_cols), F.explode(tokens).alias("_veil_token")
    )
    joined_df = look_up(
        tokens_df,
        {
            "_veil_owners": Lookup.into(
                "_veil_token",
                materialize_unless_small(owner_counts_df),
                "token",
                "owners",
            )
        },
    )
    counts_by_column = F.map_from_arrays(F.lit(list(protected_cols)), "_veil_owners")
    return (
        joined_df.filter(F.col("_veil_owners").isNotNull())
        .distinct()
        .select(
            *map(named, key_cols),
            F.explode(counts_by_column).alias("leaked_column", "_veil_count"),
        )
        .filter(F.col("_veil_count") > 0)
        .groupBy(*map(named, key_cols), "leaked_column")
        .agg(F.sum("_veil_count").alias("owners_exposed"))
    )
