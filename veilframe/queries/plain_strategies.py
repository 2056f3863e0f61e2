"""Masking strategies that need no map: keep, omit, set null, default value and per-row randomization."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.functions.columns import named
from veilframe.operators.masking import Masker, MissingDefaultError, mask_rows
from veilframe.plans.config_files import catalog_defaults, load_policy
from veilframe.plans.policy import Policy, Rule
from veilframe.queries.retail import (
    EMPLOYEES,
    ENTITY_ID,
    ORDER_LINES,
    ORDER_VERSION,
    ORDERS,
    PERSONS,
    RUN_TIME,
    filter_config_lines,
    keep,
    load_table,
    load_tables,
)

log = logging.getLogger(__name__)


def scan_policy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the order line columns whose source values the standard policy needs, in policy order."""
    tables = load_tables(spark, data_dir, ORDER_LINES, "config_lines")
    policy_lines = filter_config_lines(tables.pop("config_lines"), "policy", "standard")
    policy_lines = policy_lines.filter(
        F.col("line_text").startswith(f"{ORDER_LINES}\t")
    )
    required_columns = Masker(
        load_policy(tables, policy_lines, skip_faulty=True)
    ).columns_read(tables[ORDER_LINES], ORDER_LINES)
    return tables[ORDER_LINES].select(*map(named, required_columns))


NEEDED_LINE_COLUMNS_SQL = """
SELECT sales_order_id, sales_order_detail_id, order_qty, product_id, special_offer_id, unit_price, line_total
FROM order_details
"""


def mask_keep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass five order columns through unchanged. Columns without a rule are dropped."""
    rules = keep(*ORDER_VERSION, "order_date", "ship_method", "total_due")
    return mask_rows(load_table(spark, data_dir, ORDERS), rules)


KEPT_ORDER_COLUMNS_SQL = "SELECT sales_order_id, revision_number, order_date, ship_method, total_due FROM order_headers"


def mask_omit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees without their PII columns. Omitted columns are never read."""
    omit_rules = dict.fromkeys(
        ["national_id_number", "login_id", "birth_date"], Rule.omit()
    )
    return mask_rows(
        load_table(spark, data_dir, EMPLOYEES),
        keep(ENTITY_ID) | omit_rules | keep("job_title", "hire_date"),
    )


STAFF_WITHOUT_IDENTIFIERS_SQL = (
    "SELECT business_entity_id, job_title, hire_date FROM employees"
)


def mask_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set three order columns to null, preserving their data types."""
    null_rules = dict.fromkeys(
        ["ship_date", "card_approval_code", "freight"], Rule.set_null()
    )
    return mask_rows(
        load_table(spark, data_dir, ORDERS), keep(*ORDER_VERSION) | null_rules
    )


NULLIFIED_ORDERS_SQL = """
SELECT sales_order_id, revision_number, NULL::TIMESTAMP AS ship_date, NULL::VARCHAR AS card_approval_code,
       NULL::DECIMAL(19,4) AS freight
FROM order_headers
"""


def mask_default_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite order columns with literals, the run timestamp, new GUIDs and expressions over the source row."""
    defaults = {
        "due_date": "order_date",
        "ship_date": "getdate()",
        "card_approval_code": "NULL",
        "freight": "0",
        "total_due": "sub_total + freight",
        "order_comment": "'withheld'",
        "rowguid": "newid()",
    }
    rules = keep(*ORDER_VERSION) | {
        column: Rule.default_value(expr) for column, expr in defaults.items()
    }
    return mask_rows(load_table(spark, data_dir, ORDERS), rules, run_time=RUN_TIME)


def mask_default_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite six order columns with their `column_catalog` defaults. Return no rows if any default is missing."""
    tables = load_tables(spark, data_dir, ORDERS, "column_catalog")
    default_columns = [
        "order_status",
        "online_order_flag",
        "ship_method",
        "freight",
        "rowguid",
        "modified_date",
    ]
    rules = keep(*ORDER_VERSION) | dict.fromkeys(default_columns, Rule.default_value())
    policy = Policy(
        {ORDERS: rules}, catalog_defaults=catalog_defaults(tables["column_catalog"])
    )
    try:
        return Masker(policy, run_time=RUN_TIME).mask(tables, ORDERS)
    except MissingDefaultError as exc:
        log.error("%s is withheld: %s", ORDERS, exc)
        return tables[ORDERS].select(*rules).filter("false")


def mask_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize person attributes of several types per row, hiding which source values were equal or null."""
    types = {
        "name_style": "Switch(bit)",
        "title": "nvarchar(8)",
        "email_promotion": "int",
        "modified_date": "datetime",
    }
    rules = keep(ENTITY_ID) | {
        column: Rule.random(type_name) for column, type_name in types.items()
    }
    return mask_rows(load_table(spark, data_dir, PERSONS), rules)
