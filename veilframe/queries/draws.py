"""Replace columns with per-row random values, with one query for each data type family."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from veilframe.operators.masking import mask_rows
from veilframe.plans.policy import Rule
from veilframe.queries.retail import (
    DOCUMENTS,
    EMPLOYEES,
    ENTITY_ID,
    LINE_ID,
    ORDER_LINES,
    ORDER_VERSION,
    ORDERS,
    keep,
    load_table,
)


def random_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize the order quantity as each of the four integer types."""
    types = {
        f"as_{type_name}": type_name
        for type_name in ("tinyint", "smallint", "int", "bigint")
    }
    return _randomize_columns(
        load_table(spark, data_dir, ORDER_LINES),
        [LINE_ID],
        types,
        copies_of="order_qty",
    )


def random_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize three decimal order line columns at their full precision."""
    types = {
        "unit_price_discount": "decimal(4,4)",
        "line_total": "numeric(38,6)",
        "unit_weight": "decimal(8,2)",
    }
    return _randomize_columns(
        load_table(spark, data_dir, ORDER_LINES), [LINE_ID], types
    )


def random_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize the order amounts."""
    types = {"sub_total": "money", "freight": "smallmoney", "total_due": "money"}
    return _randomize_columns(load_table(spark, data_dir, ORDERS), ORDER_VERSION, types)


def random_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize the unit volume as both a single- and a double-precision float."""
    types = {"as_real": "real", "as_float": "float"}
    return _randomize_columns(
        load_table(spark, data_dir, ORDER_LINES),
        [LINE_ID],
        types,
        copies_of="unit_volume",
    )


def random_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each order's online flag with a uniformly random boolean."""
    return _randomize_columns(
        load_table(spark, data_dir, ORDERS), ORDER_VERSION, {"online_order_flag": "bit"}
    )


def random_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomize the order dates as datetime, date, time and datetimeoffset values, with dates from 2000 to 2019."""
    types = {
        "order_date": "datetime",
        "due_date": "date",
        "ship_date": "time(7)",
        "modified_date": "datetimeoffset",
    }
    return _randomize_columns(load_table(spark, data_dir, ORDERS), ORDER_VERSION, types)


def random_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace three order columns with random strings of exactly the declared length."""
    types = {
        "ship_method": "nchar(1)",
        "card_approval_code": "varchar(15)",
        "order_comment": "nvarchar(128)",
    }
    return _randomize_columns(load_table(spark, data_dir, ORDERS), ORDER_VERSION, types)


def random_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace file contents with random binary values of 1, 100 and 8000 bytes."""
    types = {
        "as_binary_1": "binary(1)",
        "as_varbinary_100": "varbinary(100)",
        "as_varbinary_max": "varbinary(max)",
    }
    return _randomize_columns(
        load_table(spark, data_dir, DOCUMENTS),
        ["document_id"],
        types,
        copies_of="file_content",
    )


def random_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a unique GUID for each order line, including duplicate rows."""
    return _randomize_columns(
        load_table(spark, data_dir, ORDER_LINES),
        [LINE_ID],
        {"rowguid": "uniqueidentifier"},
    )


def random_hierarchy_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each employee's organization node with five bytes encoding a random number below 100,000."""
    return _randomize_columns(
        load_table(spark, data_dir, EMPLOYEES),
        [ENTITY_ID],
        {"organization_node": "hierarchyid"},
    )


def _randomize_columns(
    df: DataFrame,
    keys: Sequence[str],
    types: Mapping[str, str],
    copies_of: str | None = None,
) -> DataFrame:
    if copies_of:
        df = df.withColumns(dict.fromkeys(types, df[copies_of]))
    return mask_rows(
        df,
        keep(*keys)
        | {column: Rule.random(type_name) for column, type_name in types.items()},
    )
