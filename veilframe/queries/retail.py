"""Metadata and loaders for the retail database: ten source tables and their config, each in `<table>.parquet`."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.columns import timestamp_ntz_literal
from veilframe.operators.masking import Masker
from veilframe.plans.config_files import load_policy
from veilframe.plans.policy import ColumnRef, Policy, Rule
from veilframe.sources.store import Site
from veilframe.sources.tables import Tables, parquet_tables, get_session

ENTITIES = "crm.business_entities"
PERSONS = "crm.persons"
EMPLOYEES = "hr.employees"
SHIFTS = "hr.shifts"
SALES_PERSONS = "trade.sales_persons"
STORES = "trade.stores"
OFFERS = "trade.special_offers"
DOCUMENTS = "docs.document_files"
ORDERS = "trade.order_headers"
ORDER_LINES = "trade.order_details"
SOURCE_TABLES = (
    ENTITIES,
    PERSONS,
    EMPLOYEES,
    SHIFTS,
    SALES_PERSONS,
    STORES,
    OFFERS,
    DOCUMENTS,
    ORDERS,
    ORDER_LINES,
)

# Primary key shared by entities, persons, employees, sales persons and stores.
ENTITY_ID = "business_entity_id"
ORDER_VERSION = ("sales_order_id", "revision_number")
LINE_ID = "sales_order_detail_id"
# Both order exports contain duplicate rows, identified by these columns.
DEDUP_KEYS = {ORDERS: ORDER_VERSION, ORDER_LINES: (LINE_ID,)}

RECORD_KEYS = dict.fromkeys(
    [ENTITIES, PERSONS, EMPLOYEES, SALES_PERSONS, STORES], ENTITY_ID
) | {
    ORDERS: "sales_order_id",
    ORDER_LINES: LINE_ID,
}
# Foreign keys whose referential integrity must be preserved in any copy of the database.
CASCADE_REFERENCES = {
    ColumnRef(PERSONS, ENTITY_ID): ENTITIES,
    ColumnRef(STORES, ENTITY_ID): ENTITIES,
    ColumnRef(EMPLOYEES, ENTITY_ID): PERSONS,
    ColumnRef(EMPLOYEES, "manager_id"): EMPLOYEES,
    ColumnRef(SALES_PERSONS, ENTITY_ID): EMPLOYEES,
    ColumnRef(STORES, "sales_person_id"): SALES_PERSONS,
    ColumnRef(ORDERS, "customer_id"): PERSONS,
    ColumnRef(ORDERS, "store_id"): STORES,
    ColumnRef(ORDER_LINES, "sales_order_id"): ORDERS,
}

# A fixed value for `getdate()` keeps job results comparable across runs.
RUN_TIME = datetime(2025, 6, 30, 14, 45, 10)
# Jobs that run in two batches process rows before this timestamp in the first batch.
CUTOFF = datetime(2024, 1, 1)


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    return parquet_tables(spark, f"{data_dir}/{{table}}.parquet", table_names)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return load_tables(spark, data_dir, table_name)[table_name]


def load_tables_and_policy(
    spark: SparkSession,
    data_dir: str,
    policy_name: str,
    with_defaults: bool = False,
    **options,
) -> tuple[dict[str, DataFrame], Policy]:
    """Load all source tables and the named policy from `config_lines`, using the `keys` references file."""
    config_tables = (
        ["config_lines", "column_catalog"] if with_defaults else ["config_lines"]
    )
    tables = load_tables(spark, data_dir, *SOURCE_TABLES, *config_tables)
    config_df = tables.pop("config_lines")
    catalog_df = tables.pop("column_catalog", None)
    config_files = filter_config_lines(
        config_df, "policy", policy_name
    ), filter_config_lines(config_df, "references", "keys")
    return tables, load_policy(tables, *config_files, catalog_df, **options)


def filter_config_lines(
    config_df: DataFrame, file_kind: str, file_name: str
) -> DataFrame:
    return config_df.filter(
        (F.col("file_kind") == file_kind) & (F.col("file_name") == file_name)
    )


def prepare_masking_run(
    tables: Tables, policy: Policy, **options
) -> tuple[Masker, Site]:
    """Create a masker for the policy, populate its mapping tables, and return it with the new site that stores them."""
    site = Site.fresh(get_session(tables))
    masker = Masker(policy, site.vault, run_time=RUN_TIME, **options)
    masker.extend_maps(tables)
    return masker, site


def keep(*columns: str) -> dict[str, Rule]:
    return dict.fromkeys(columns, Rule.keep())


def stored_permutation_rules(*columns: str) -> dict[str, Rule]:
    return dict.fromkeys(columns, Rule.pseudonym_from_set())


def is_before(cutoff: datetime = CUTOFF, column: str = "modified_date") -> Column:
    return F.col(column) < timestamp_ntz_literal(cutoff)


def strip_schema_prefix(report_df: DataFrame, column: str = "table_name") -> DataFrame:
    """Shorten the `schema.table` names in a column to `table`."""
    return report_df.withColumn(column, F.substring_index(column, ".", -1))
