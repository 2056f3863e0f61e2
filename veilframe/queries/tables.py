"""Mask and publish individual tables, each with its own combination of masking strategies.

The `source_id` column returned by some jobs gives the data owner row-level lineage and is not published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.columns import digest
from veilframe.jobs.releases import publish, publish_by_year, publish_with_lineage
from veilframe.operators.lookups import Lookup, Unmatched, look_up, with_group_size
from veilframe.operators.sizing import materialize_unless_small
from veilframe.plans.policy import Match, Policy, Rule
from veilframe.queries.retail import (
    DOCUMENTS,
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
    SHIFTS,
    STORES,
    keep,
    load_tables,
    stored_permutation_rules,
    prepare_masking_run,
)


def anonymize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each of the nine sales person columns with a different strategy, preserving all rows."""
    rules = {
        ENTITY_ID: Rule.pseudonym_from_set(),
        "territory_id": Rule.from_set(),
        "sales_quota": Rule.set_null(),
        "bonus": Rule.random("money"),
        "commission_pct": Rule.pseudonym_per_table("smallmoney"),
        "sales_ytd": Rule.pseudonym("money"),
        "sales_last_year": Rule.omit(),
        "rowguid": Rule.default_value("newid()"),
        "modified_date": Rule.keep(),
    }
    return _publish_with_source_id(
        spark, data_dir, Policy({SALES_PERSONS: rules}), ENTITY_ID, Unmatched.NULL
    )


def anonymize_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize employees' personal data, permute categorical columns and reset audit columns.

    Employees with a null in a mapped column are dropped.
    """
    rules = {
        ENTITY_ID: Rule.random("bigint"),
        "organization_node": Rule.random("hierarchyid"),
        "organization_level": Rule.set_null(),
        "birth_date": Rule.random("date"),
        "marital_status": Rule.pseudonym_from_set(),
        "gender": Rule.from_set(),
        "salaried_flag": Rule.pseudonym("bit"),
        "vacation_hours": Rule.random("smallint"),
        "sick_leave_hours": Rule.pseudonym("smallint"),
        "current_flag": Rule.random("bit"),
        "rowguid": Rule.default_value("newid()"),
        "modified_date": Rule.default_value("getdate()"),
    }
    return _publish_with_source_id(
        spark, data_dir, Policy({EMPLOYEES: rules}), ENTITY_ID, Unmatched.DROP
    )


def anonymize_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute shift IDs and names, pseudonymize the start time and set the end time to the run time.

    Shifts with a null name or start time are dropped.
    """
    rules = {
        "shift_id": Rule.pseudonym_from_set(),
        "shift_name": Rule.from_set(),
        "start_time": Rule.pseudonym_per_table("time(7)"),
        "end_time": Rule.default_value("getdate()", "time(7)"),
    }
    return _publish_with_source_id(
        spark, data_dir, Policy({SHIFTS: rules}), "shift_id", Unmatched.DROP
    )


def anonymize_special_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize offer IDs, pseudonymize discount and start date, and permute category and minimum quantity.

    Offers with a null in a mapped column are dropped.
    """
    rules = {
        "special_offer_id": Rule.random("bigint"),
        "discount_pct": Rule.pseudonym_per_table("smallmoney"),
        "category": Rule.from_set(),
        "start_date": Rule.pseudonym("datetime"),
        "min_qty": Rule.from_set(),
        "max_qty": Rule.set_null(),
    }
    return _publish_with_source_id(
        spark, data_dir, Policy({OFFERS: rules}), "special_offer_id", Unmatched.DROP
    )


def anonymize_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap both foreign keys of the stores table to valid parent keys, without publishing the parent tables.

    Stores missing either parent row are dropped.
    """
    rules = {
        ENTITY_ID: Rule.from_set(),
        "store_name": Rule.random("nvarchar(50)"),
        "sales_person_id": Rule.pseudonym_from_set(),
        "rowguid": Rule.random("uniqueidentifier"),
        "modified_date": Rule.keep(),
    }
    foreign_keys = {
        (STORES, ENTITY_ID): (ENTITIES, ENTITY_ID),
        (STORES, "sales_person_id"): (SALES_PERSONS, ENTITY_ID),
    }
    return _publish_with_source_id(
        spark,
        data_dir,
        Policy({STORES: rules}, foreign_keys),
        ENTITY_ID,
        Unmatched.DROP,
    )


def anonymize_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the names and contact details in the persons table, preserving all rows."""
    rules = {
        "person_type": Rule.keep(),
        "name_style": Rule.random("Switch(bit)"),
        "title": Rule.set_null(),
        "first_name": Rule.pseudonym("nvarchar(50)"),
        "middle_name": Rule.pseudonym("nvarchar(50)"),
        "last_name": Rule.pseudonym_from_set(),
        "phone_number": Rule.random("nvarchar(25)"),
        "email_promotion": Rule.default_value("0"),
    }
    return _publish_with_source_id(
        spark, data_dir, Policy({PERSONS: rules}), ENTITY_ID, Unmatched.NULL
    )


def anonymize_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the orders with all nine strategies, preserving all rows, and publish them partitioned by year."""
    tables = load_tables(spark, data_dir, ORDERS, PERSONS, STORES)
    rules = keep(*ORDER_VERSION, "order_date") | {
        "due_date": Rule.pseudonym("datetime"),
        "account_number": Rule.pseudonym_per_table("nvarchar(15)"),
        "customer_id": Rule.pseudonym_from_set(),
        "ship_to_id": Rule.omit(),
        "store_id": Rule.from_set(),
        "card_approval_code": Rule.random("varchar(15)"),
        "freight": Rule.default_value("0"),
        "order_comment": Rule.set_null(),
    }
    foreign_keys = {
        (ORDERS, "customer_id"): (PERSONS, ENTITY_ID),
        (ORDERS, "store_id"): (STORES, ENTITY_ID),
    }
    masker, site = prepare_masking_run(tables, Policy({ORDERS: rules}, foreign_keys))
    return publish_by_year(masker, tables, ORDERS, site.release, "order_date")


def anonymize_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the order lines, preserving all rows, and count each line's orphaned foreign keys in `unmatched`."""
    tables = load_tables(spark, data_dir, ORDER_LINES, ORDERS, OFFERS)
    rules = (
        keep(LINE_ID)
        | stored_permutation_rules("sales_order_id")
        | {"carrier_tracking_number": Rule.pseudonym("nvarchar(25)")}
        | keep("order_qty")
        | stored_permutation_rules("product_id", "special_offer_id")
        | {"line_total": Rule.from_set()}
    )
    foreign_keys = {
        (ORDER_LINES, "sales_order_id"): (ORDERS, "sales_order_id"),
        (ORDER_LINES, "special_offer_id"): (OFFERS, "special_offer_id"),
    }
    masker, site = prepare_masking_run(
        tables, Policy({ORDER_LINES: rules}, foreign_keys)
    )
    published_df = publish(masker, tables, ORDER_LINES, site.release)

    # An orphaned foreign key is null in the published table but non-null in the source.
    null_fk_count = sum(
        F.col(column).isNull().cast("int") for _, column in foreign_keys
    )
    source_null_counts_df = (
        tables[ORDER_LINES]
        .filter(null_fk_count > 0)
        .groupBy(LINE_ID)
        .agg(F.max(null_fk_count))
    )
    lookup_df = materialize_unless_small(
        source_null_counts_df.toDF("fromvalue", "tovalue")
    )
    joined_df = look_up(
        published_df,
        {"unmatched": Lookup(F.when(null_fk_count > 0, F.col(LINE_ID)), lookup_df)},
    )
    return joined_df.withColumn(
        "unmatched", null_fk_count - F.coalesce("unmatched", F.lit(0))
    )


def anonymize_document_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask long text and binary columns so that duplicate files remain identical, and count the copies of each file."""
    tables = load_tables(spark, data_dir, DOCUMENTS)
    rules = {
        "document_id": Rule.keep(),
        "document_node": Rule.random("hierarchyid"),
        "title": Rule.default_value("'untitled'"),
        "folder_flag": Rule.keep(),
        "document_summary": Rule.random("nvarchar(max)"),
        "file_content": Rule.pseudonym("varbinary(max)", Match.DIGEST),
    }
    masker, site = prepare_masking_run(tables, Policy({DOCUMENTS: rules}))
    return with_group_size(
        publish(masker, tables, DOCUMENTS, site.release),
        digest(F.col("file_content")),
        "copies",
    )


def _publish_with_source_id(
    spark: SparkSession,
    data_dir: str,
    policy: Policy,
    key_column: str,
    unmatched: Unmatched,
) -> DataFrame:
    (table,) = policy.tables
    tables = load_tables(
        spark,
        data_dir,
        table,
        *{parent.table for parent in policy.foreign_keys.values()},
    )
    masker, site = prepare_masking_run(tables, policy, unmatched=unmatched)
    return publish_with_lineage(
        masker, tables, table, site.release, carry={"source_id": key_column}
    )
