"""Domain-preserving masking: permutations, per-row sampling and key masking that maintains referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.operators.lookups import Lookup, look_up, with_group_size
from veilframe.operators.maps import permute_composite_key
from veilframe.operators.masking import Masker, mask_rows
from veilframe.plans.policy import Policy, Rule
from veilframe.queries.retail import (
    EMPLOYEES,
    ENTITIES,
    ENTITY_ID,
    LINE_ID,
    OFFERS,
    ORDER_LINES,
    ORDER_VERSION,
    ORDERS,
    PERSONS,
    SALES_PERSONS,
    keep,
    load_table,
    load_tables,
    stored_permutation_rules,
    prepare_masking_run,
)
from veilframe.sources.folders import materialize
from veilframe.sources.store import Site


def mask_from_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute product IDs and quantities within their own domains, using new permutations on each run."""
    rules = keep(LINE_ID) | dict.fromkeys(["product_id", "order_qty"], Rule.from_set())
    return mask_rows(load_table(spark, data_dir, ORDER_LINES), rules)


def mask_from_set_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute order line offer IDs per run over all offers, including unreferenced ones. Unmatched IDs become null."""
    policy = Policy(
        {ORDER_LINES: keep(LINE_ID) | {"special_offer_id": Rule.from_set()}},
        {(ORDER_LINES, "special_offer_id"): (OFFERS, "special_offer_id")},
    )
    return Masker(policy).mask(
        load_tables(spark, data_dir, ORDER_LINES, OFFERS), ORDER_LINES
    )


def mask_from_set_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a random salesperson and ship method for each order row to hide their frequency distributions."""
    policy = Policy(
        {
            ORDERS: keep(*ORDER_VERSION)
            | dict.fromkeys(
                ["sales_person_id", "ship_method"], Rule.from_set(per_row=True)
            )
        },
        {(ORDERS, "sales_person_id"): (SALES_PERSONS, ENTITY_ID)},
    )
    return Masker(policy).mask(
        load_tables(spark, data_dir, ORDERS, SALES_PERSONS), ORDERS
    )


def mask_pseudonym_from_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask first and last names using a separate stored permutation for each column."""
    rules = keep(ENTITY_ID) | stored_permutation_rules("first_name", "last_name")
    return mask_rows(
        load_table(spark, data_dir, PERSONS),
        rules,
        PERSONS,
        vault=Site.fresh(spark).vault,
    )


def mask_pseudonym_from_set_fk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the person key and both foreign keys to it consistently, then join orders to persons on the masked IDs."""
    tables = load_tables(spark, data_dir, PERSONS, ORDERS)
    fk_columns = {"customer_guid": "customer_id", "ship_to_guid": "ship_to_id"}
    policy = Policy(
        {
            PERSONS: stored_permutation_rules(ENTITY_ID) | keep("rowguid"),
            ORDERS: keep(*ORDER_VERSION)
            | stored_permutation_rules(*fk_columns.values()),
        },
        {(ORDERS, column): (PERSONS, ENTITY_ID) for column in fk_columns.values()},
    )
    masker, _ = prepare_masking_run(tables, policy)
    persons = materialize(masker.mask(tables, PERSONS))
    guid_lookups = {
        alias: Lookup.into(column, persons, ENTITY_ID, "rowguid")
        for alias, column in fk_columns.items()
    }
    return look_up(masker.mask(tables, ORDERS), guid_lookups)


def mask_key_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the foreign key chain from orders to business entities with one permutation, then join all five tables."""
    output_columns = {
        SALES_PERSONS: "commission_pct",
        EMPLOYEES: "job_title",
        PERSONS: "person_type",
        ENTITIES: "rowguid",
    }
    tables = load_tables(spark, data_dir, ORDERS, *output_columns)
    fk_chain = [
        (ORDERS, "sales_person_id"),
        *[(table, ENTITY_ID) for table in output_columns],
    ]
    rules = {
        table: stored_permutation_rules(ENTITY_ID) | keep(column)
        for table, column in output_columns.items()
    }
    rules[ORDERS] = keep(*ORDER_VERSION) | stored_permutation_rules("sales_person_id")
    masker, _ = prepare_masking_run(
        tables, Policy(rules, dict(zip(fk_chain, fk_chain[1:])), follow_chains=True)
    )

    # The four parent tables have one row per key, so join them first and join the result to the orders once.
    sellers = masker.mask(tables, SALES_PERSONS)
    for parent in (EMPLOYEES, PERSONS, ENTITIES):
        sellers = sellers.join(masker.mask(tables, parent), ENTITY_ID)
    seller_lookup = Lookup.into(
        "sales_person_id",
        materialize(sellers),
        ENTITY_ID,
        F.struct(*output_columns.values()),
    )
    return (
        look_up(masker.mask(tables, ORDERS), {"seller": seller_lookup})
        .filter(F.col("seller").isNotNull())
        .select(*rules[ORDERS], "seller.*")
        .withColumnRenamed("rowguid", "entity_guid")
    )


def mask_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute (offer, product) as a composite key and count the order lines for each masked key."""
    key_columns = ["special_offer_id", "product_id"]
    order_lines = load_table(spark, data_dir, ORDER_LINES).select(LINE_ID, *key_columns)
    masked_df = materialize(
        permute_composite_key(
            order_lines,
            key_columns,
            Site.fresh(spark).vault,
            "offer_product_permutation",
        )
    )
    return with_group_size(
        masked_df,
        F.when(F.col("product_id").isNotNull(), F.struct(*key_columns)),
        "pair_rows",
    )
