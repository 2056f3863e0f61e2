"""Audits of pseudonym collisions and re-identification risk, computed exactly or estimated with sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.audits.copies import count_pseudonym_collisions
from veilframe.audits.exposure import (
    measure_frequency_exposure,
    find_leaked_values,
    small_groups,
)
from veilframe.audits.sketches import (
    estimate_domain_overlap,
    domain_sizes,
    find_heavy_hitters,
)
from veilframe.frames import union_all
from veilframe.functions.declared_types import PLAIN_TYPES
from veilframe.operators.masking import mask_rows
from veilframe.plans.policy import ColumnRef, Policy, Rule
from veilframe.queries.retail import (
    EMPLOYEES,
    ENTITY_ID,
    LINE_ID,
    ORDER_LINES,
    ORDER_VERSION,
    ORDERS,
    PERSONS,
    DEDUP_KEYS,
    SALES_PERSONS,
    STORES,
    strip_schema_prefix,
    load_tables_and_policy,
    load_tables,
    prepare_masking_run,
)
from veilframe.queries.sql_fragments import CELLS_CTE, build_config_ctes
from veilframe.session import run_concurrently


def audit_pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate pseudonym maps for three integer widths and compare observed with expected collisions."""
    declared_types = {"order_qty": "tinyint", "product_id": "smallint", LINE_ID: "int"}
    policy = Policy(
        {
            ORDER_LINES: {
                column: Rule.pseudonym(declared_type)
                for column, declared_type in declared_types.items()
            }
        }
    )
    masker, _ = prepare_masking_run(load_tables(spark, data_dir, ORDER_LINES), policy)

    def audit_column(column: str) -> DataFrame:
        mapping_df = masker.stored_pairs(ColumnRef(ORDER_LINES, column))
        collisions_df = count_pseudonym_collisions(
            mapping_df, PLAIN_TYPES[declared_types[column]].size
        )
        return collisions_df.select(F.lit(column).alias("column_name"), "*")

    return union_all(map(audit_column, declared_types))


def audit_frequency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permute five columns and count the masked values that can be re-identified by frequency alone."""
    tables = load_tables(spark, data_dir, PERSONS, ORDERS, ORDER_LINES)
    columns = [
        ColumnRef(PERSONS, "first_name"),
        ColumnRef(PERSONS, "last_name"),
        ColumnRef(ORDERS, "customer_id"),
        ColumnRef(ORDER_LINES, "product_id"),
        ColumnRef(ORDER_LINES, "special_offer_id"),
    ]

    def audit_column(column: ColumnRef) -> DataFrame:
        masked_df = mask_rows(tables[column.table], {column.column: Rule.from_set()})
        labels = F.lit(column.table).alias("table_name"), F.lit(column.column).alias(
            "column_name"
        )
        return measure_frequency_exposure(masked_df, column.column).select(*labels, "*")

    return strip_schema_prefix(
        union_all(run_concurrently(spark, audit_column, columns))
    )


FREQUENCY_EXPOSURE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) AS distinct_values, coalesce(sum(held), 0)::BIGINT AS non_null_rows,
           count(*) FILTER (ties = 1) AS exposed_values,
           coalesce(sum(held) FILTER (ties = 1), 0)::BIGINT AS exposed_rows
    FROM (
        SELECT count(*) AS held, count(*) OVER (PARTITION BY count(*)) AS ties
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
    )"""
    for table, column in [
        ("persons", "first_name"),
        ("persons", "last_name"),
        ("order_headers", "customer_id"),
        ("order_details", "product_id"),
        ("order_details", "special_offer_id"),
    ]
)


def audit_small_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that can be re-identified by their combination of unmasked columns under the linked policy."""
    return small_groups(
        *load_tables_and_policy(spark, data_dir, "linked", skip_faulty=True), DEDUP_KEYS
    )


SMALL_GROUPS_SQL = f"""
WITH {build_config_ctes("linked")}, {CELLS_CTE},
kept AS (SELECT table_name, column_name, true AS is_kept FROM rules WHERE strategy = 'None'),
distinct_rows AS (
    SELECT DISTINCT table_name, list(value ORDER BY column_name) AS whole,
           list(value ORDER BY column_name) FILTER (is_kept) AS visible
    FROM cells LEFT JOIN kept USING (table_name, column_name) GROUP BY table_name, row_no
),
sizes AS (SELECT table_name, count(*) AS size FROM distinct_rows GROUP BY table_name, visible)
SELECT table_name, kept_columns, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS group_count,
       min(size) AS smallest_group, count(*) FILTER (size = 1) AS unique_rows,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS small_group_rows
FROM (SELECT table_name, count(*)::INT AS kept_columns FROM kept GROUP BY ALL) LEFT JOIN sizes USING (table_name)
GROUP BY ALL
"""


def audit_kept_column_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the order comments that contain a person's email address or phone number."""
    orders_df, persons_df = load_tables(spark, data_dir, ORDERS, PERSONS).values()
    leaks_df = find_leaked_values(
        orders_df,
        ORDER_VERSION,
        "order_comment",
        persons_df,
        ["email_address", "phone_number"],
    )
    return leaks_df.withColumnRenamed("owners_exposed", "persons_exposed")


LEAKING_COMMENTS_SQL = r"""
WITH protected AS (
    SELECT business_entity_id, unnest(['email_address', 'phone_number']) AS leaked_column,
           trim(unnest([email_address, phone_number]), ' ') AS value
    FROM persons
),
tokens AS (
    SELECT sales_order_id, revision_number, unnest(regexp_split_to_array(order_comment, '[ \t\r\n,;]')) AS token
    FROM order_headers
)
SELECT sales_order_id, revision_number, leaked_column, count(DISTINCT business_entity_id) AS persons_exposed
FROM tokens JOIN protected
  ON translate(token, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
WHERE value <> ''
GROUP BY ALL
"""


def approx_domain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every mapped column in the linked policy, to size its maps."""
    return domain_sizes(
        *load_tables_and_policy(spark, data_dir, "linked", skip_faulty=True)
    )


def approx_hot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: the offers, products and persons that account for at least 1% of the order rows."""
    columns = [
        ColumnRef(ORDER_LINES, name) for name in ("special_offer_id", "product_id")
    ]
    columns += [
        ColumnRef(ORDERS, name)
        for name in ("customer_id", "ship_to_id", "sales_person_id")
    ]
    return strip_schema_prefix(
        find_heavy_hitters(load_tables(spark, data_dir, ORDER_LINES, ORDERS), columns)
    )


def approx_domain_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise value overlap of eight ID columns, which can indicate undeclared foreign keys."""
    entity_tables = [PERSONS, EMPLOYEES, SALES_PERSONS, STORES]
    columns = [ColumnRef(table, ENTITY_ID) for table in entity_tables]
    columns += [
        ColumnRef(ORDERS, name)
        for name in ("customer_id", "ship_to_id", "store_id", "sales_person_id")
    ]
    tables = load_tables(spark, data_dir, *entity_tables, ORDERS)
    return estimate_domain_overlap(
        tables, columns, label=lambda column: str(column).partition(".")[2]
    )
