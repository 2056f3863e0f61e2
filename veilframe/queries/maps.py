"""Standalone queries on value domains and stored maps, for users who manage maps directly."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.audits.vaults import map_inventory
from veilframe.jobs.releases import publish
from veilframe.operators.domains import column_domain, union_domain
from veilframe.operators.maps import (
    extend_permutation,
    extend_pseudonyms,
    extend_unique_numbers,
    prune_map,
    unmask_columns,
)
from veilframe.operators.masking import Masker
from veilframe.operators.permutations import random_rank
from veilframe.plans.objects import stored_maps
from veilframe.plans.policy import ColumnRef, Policy, Rule
from veilframe.queries.retail import (
    LINE_ID,
    OFFERS,
    ORDER_LINES,
    ORDERS,
    PERSONS,
    SHIFTS,
    STORES,
    is_before,
    strip_schema_prefix,
    load_table,
    load_tables,
    stored_permutation_rules,
    prepare_masking_run,
)
from veilframe.sources.folders import materialize
from veilframe.sources.store import Site, Store

Load = TypeVar("Load")


def domain_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tracking numbers, which form the domain of that column's map."""
    return column_domain(
        load_table(spark, data_dir, ORDER_LINES), "carrier_tracking_number"
    )


TRACKING_NUMBERS_SQL = """
SELECT DISTINCT carrier_tracking_number AS fromvalue FROM order_details WHERE carrier_tracking_number IS NOT NULL
"""


def domain_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values across six string columns in three tables, as the domain of a shared map."""
    columns_by_table = {
        PERSONS: ["first_name", "middle_name", "last_name", "email_address"],
        STORES: ["store_name"],
        SHIFTS: ["shift_name"],
    }
    return union_domain(
        (df, columns_by_table[table])
        for table, df in load_tables(spark, data_dir, *columns_by_table).items()
    )


ALL_NAMES_SQL = """
SELECT DISTINCT fromvalue FROM (
    SELECT unnest([first_name, middle_name, last_name, email_address]) AS fromvalue FROM persons
    UNION ALL SELECT store_name FROM stores
    UNION ALL SELECT shift_name FROM shifts
) WHERE fromvalue IS NOT NULL
"""


def domain_random_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct order line GUIDs from 1 to n in random order."""
    return random_rank(
        column_domain(load_table(spark, data_dir, ORDER_LINES), "rowguid")
    )


def domain_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a random permutation of all order line IDs and read it back."""
    vault = Site.fresh(spark).vault
    extend_permutation(
        vault,
        "line_ids",
        column_domain(load_table(spark, data_dir, ORDER_LINES), LINE_ID),
    )
    return vault.read("line_ids")


def map_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a map in each of the three layouts, read it back to count its entries, then drop it."""
    rules = {
        "account_number": Rule.pseudonym("nvarchar(15)"),
        "sub_total": Rule.pseudonym_per_table("money"),
        "total_due": Rule.pseudonym_per_table("money"),
        "sales_order_id": Rule.pseudonym_from_set(),
    }
    masker, site = prepare_masking_run(
        load_tables(spark, data_dir, ORDERS), Policy({ORDERS: rules})
    )
    inventory = materialize(map_inventory(site.vault, masker.policy))
    map_names = [spec.name for spec in stored_maps(masker.policy)]
    for name in map_names:
        site.vault.drop(name)
    exists_after_drop = F.col("map_name").isin(
        [name for name in map_names if site.vault.exists(name)]
    )
    return inventory.select(
        "map_name", "pair_count", exists_after_drop.alias("exists_after")
    )


STORED_AND_DROPPED_MAPS_SQL = """
SELECT unnest(['nvarchar_15_RandomPseudonymMap', 'money_RandomPseudonymPerTableMap',
               'trade_order_headers_sales_order_id_RandomPseudonymFromSetMap']) AS map_name,
       unnest([count(DISTINCT account_number), count(DISTINCT sub_total) + count(DISTINCT total_due),
               count(DISTINCT sales_order_id)]) AS pair_count,
       false AS exists_after
FROM order_headers
"""


def map_extend_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the timestamp map from two columns before the cutoff, then extend it with all rows and a third column."""
    orders, offers = load_tables(spark, data_dir, ORDERS, OFFERS).values()
    initial = union_domain(
        [
            (orders.filter(is_before()), ["due_date"]),
            (offers.filter(is_before()), ["start_date"]),
        ]
    )
    full = union_domain(
        [(orders, ["due_date", "order_date"]), (offers, ["start_date"])]
    )
    vault = Site.fresh(spark).vault
    map_name = "datetime_RandomPseudonymMap"
    return _run_two_loads(
        vault,
        map_name,
        lambda domain: extend_pseudonyms(vault, map_name, domain, "datetime"),
        initial,
        full,
    )


def map_extend_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one map with column-scoped entries for three amounts before the cutoff, then extend it with all rows."""
    tables = load_tables(spark, data_dir, ORDERS, ORDER_LINES)
    amount_rule = Rule.pseudonym_per_table("money")
    policy = Policy(
        {
            ORDERS: {"sub_total": amount_rule, "total_due": amount_rule},
            ORDER_LINES: {"unit_price": amount_rule},
        }
    )
    vault, (spec,) = Site.fresh(spark).vault, stored_maps(policy)
    initial_tables = {table: df.filter(is_before()) for table, df in tables.items()}
    map_df = _run_two_loads(
        vault,
        spec.name,
        lambda batch: Masker(policy, vault).extend_maps(batch),
        initial_tables,
        tables,
    )
    return strip_schema_prefix(map_df, "tablename")


def map_extend_permutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a permutation of the pre-cutoff order IDs, then extend it with a separate permutation of the new IDs."""
    orders = load_table(spark, data_dir, ORDERS)
    initial_ids, all_ids = (
        column_domain(df, "sales_order_id")
        for df in (orders.filter(is_before()), orders)
    )
    vault = Site.fresh(spark).vault
    return _run_two_loads(
        vault,
        "order_ids",
        lambda ids: extend_permutation(vault, "order_ids", ids),
        initial_ids,
        all_ids,
    )


def map_without_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map order IDs to unique random numbers across two loads, using a range at least twice the ID count."""
    orders = load_table(spark, data_dir, ORDERS)
    initial, full = (
        column_domain(df, "sales_order_id")
        for df in (orders.filter(is_before()), orders)
    )
    bound, min_bound = 1, 2 * full.count()
    while bound < min_bound:
        bound *= 10
    vault = Site.fresh(spark).vault
    return _run_two_loads(
        vault,
        "order_ids",
        lambda ids: extend_unique_numbers(vault, "order_ids", ids, bound),
        initial,
        full,
    )


def map_prune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account number map, then prune entries not referenced by any order from 2023 onward."""
    orders = load_table(spark, data_dir, ORDERS)
    vault = Site.fresh(spark).vault
    extend_pseudonyms(
        vault, "accounts", column_domain(orders, "account_number"), "nvarchar(15)"
    )
    initial_map = materialize(
        vault.read("accounts").withColumnRenamed("tovalue", "first_tovalue")
    )
    prune_map(
        vault,
        "accounts",
        column_domain(
            orders.filter("order_date >= TIMESTAMP_NTZ'2023-01-01'"), "account_number"
        ),
    )
    joined_df = initial_map.join(vault.read("accounts"), "fromvalue", "left")
    return joined_df.select(
        "fromvalue",
        "first_tovalue",
        F.col("tovalue").isNotNull().alias("kept"),
        "tovalue",
    )


def restore_original_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines with two permuted keys, then unmask the keys using only the release and the stored maps."""
    tables = load_tables(spark, data_dir, ORDER_LINES, OFFERS)
    keys = {"masked_detail_id": LINE_ID, "masked_offer_id": "special_offer_id"}
    foreign_keys = {(ORDER_LINES, "special_offer_id"): (OFFERS, "special_offer_id")}
    masker, site = prepare_masking_run(
        tables,
        Policy({ORDER_LINES: stored_permutation_rules(*keys.values())}, foreign_keys),
    )
    published_df = publish(masker, tables, ORDER_LINES, site.release)
    masked_keys_df = published_df.select(
        *[F.col(key).alias(alias) for alias, key in keys.items()], *keys.values()
    )
    return unmask_columns(
        masked_keys_df,
        {
            key: masker.stored_pairs(ColumnRef(ORDER_LINES, key))
            for key in keys.values()
        },
    )


def _run_two_loads(
    vault: Store,
    map_name: str,
    load: Callable[[Load], None],
    first_batch: Load,
    second_batch: Load,
) -> DataFrame:
    """Run both loads and return the map, with the load number that added each entry and its value after the first load."""
    load(first_batch)
    initial_map = materialize(
        vault.read(map_name).withColumnRenamed("tovalue", "first_tovalue")
    )
    load(second_batch)
    map_df = vault.read(map_name)
    added_in = F.when(F.col("first_tovalue").isNull(), 2).otherwise(1).alias("added_in")
    return map_df.join(initial_map, map_df.drop("tovalue").columns, "left").select(
        *map_df.columns, added_in, "first_tovalue"
    )
