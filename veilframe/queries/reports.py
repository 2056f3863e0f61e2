"""Business reports computed from masked tables only. Results must match the same reports on the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.jobs.releases import publish_all
from veilframe.operators.hierarchies import count_reports
from veilframe.operators.lookups import Lookup, look_up
from veilframe.operators.upserts import get_latest_records
from veilframe.plans.policy import Policy
from veilframe.queries.retail import (
    EMPLOYEES,
    ENTITY_ID,
    LINE_ID,
    OFFERS,
    ORDER_LINES,
    ORDERS,
    PERSONS,
    keep,
    load_tables,
    stored_permutation_rules,
    prepare_masking_run,
)
from veilframe.sources.folders import materialize


def masked_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and revenue by market segment, joining on a permuted customer key.

    `moved_orders` counts the orders whose customer key changed, so that a no-op mask can be detected.
    """
    tables = load_tables(spark, data_dir, "customer", "orders")
    policy = Policy(
        {
            "customer": stored_permutation_rules("c_custkey") | keep("c_mktsegment"),
            "orders": stored_permutation_rules("o_custkey") | keep("o_totalprice"),
        },
        {("orders", "o_custkey"): ("customer", "c_custkey")},
    )
    masker, _ = prepare_masking_run(tables, policy)
    customer_totals_df = (
        masker.mask(tables, "orders")
        .groupBy(F.col("o_custkey").alias("c_custkey"))
        .agg(
            F.count("*").alias("orders"),
            F.sum(F.col("o_totalprice").try_cast("decimal(18,2)")).alias("revenue"),
        )
    )
    remapped_order_count = F.when(
        F.col("c_custkey") != F.col("source_key"), F.col("orders")
    ).otherwise(0)
    return (
        masker.mask(tables, "customer", carry={"source_key": "c_custkey"})
        .join(customer_totals_df, "c_custkey")
        .groupBy("c_mktsegment")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.sum(remapped_order_count).alias("moved_orders"),
        )
    )


def masked_star_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema with all keys permuted, and report its sales by segment, brand and supplier nation."""
    rules = {
        "lineitem": stored_permutation_rules("l_orderkey", "l_partkey", "l_suppkey")
        | keep("l_extendedprice"),
        "orders": stored_permutation_rules("o_orderkey", "o_custkey"),
        "customer": stored_permutation_rules("c_custkey") | keep("c_mktsegment"),
        "part": stored_permutation_rules("p_partkey") | keep("p_brand"),
        "supplier": stored_permutation_rules("s_suppkey") | keep("s_nationkey"),
    }
    foreign_keys = {
        ("orders", "o_custkey"): ("customer", "c_custkey"),
        ("lineitem", "l_orderkey"): ("orders", "o_orderkey"),
        ("lineitem", "l_partkey"): ("part", "p_partkey"),
        ("lineitem", "l_suppkey"): ("supplier", "s_suppkey"),
    }
    tables = load_tables(spark, data_dir, *rules)
    masker, site = prepare_masking_run(tables, Policy(rules, foreign_keys))
    masked_tables = publish_all(masker, tables, site.release)

    # Wrap dimension attributes in structs to distinguish a null attribute from a missing parent row.
    line_lookups = {
        "part": Lookup.into(
            "l_partkey", masked_tables["part"], "p_partkey", F.struct("p_brand")
        ),
        "supplier": Lookup.into(
            "l_suppkey", masked_tables["supplier"], "s_suppkey", F.struct("s_nationkey")
        ),
    }
    order_lookups = {
        "customer": Lookup.into(
            "o_custkey",
            masked_tables["customer"],
            "c_custkey",
            F.struct("c_mktsegment"),
        )
    }
    # Pre-aggregate before the join, so each order has one row per brand and nation regardless of its line count.
    order_totals_df = (
        look_up(masked_tables["lineitem"], line_lookups)
        .dropna(subset=list(line_lookups))
        .groupBy(
            F.col("l_orderkey").alias("o_orderkey"),
            "part.p_brand",
            "supplier.s_nationkey",
        )
        .agg(
            F.count("*").alias("lines"),
            F.sum(
                F.when(
                    F.abs("l_extendedprice") < float("inf"), F.col("l_extendedprice")
                )
            ).alias("revenue"),
        )
    )
    return (
        order_totals_df.join(
            look_up(masked_tables["orders"], order_lookups).dropna(
                subset=list(order_lookups)
            ),
            "o_orderkey",
        )
        .groupBy("customer.c_mktsegment", "p_brand", "s_nationkey")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            F.count_distinct("o_custkey").alias("customer_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


SALES_BY_SEGMENT_BRAND_AND_NATION_SQL = """
SELECT c_mktsegment, p_brand, s_nationkey, count(*) AS line_count, count(DISTINCT o_orderkey) AS order_count,
       count(DISTINCT c_custkey) AS customer_count, sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS revenue
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN part ON p_partkey = l_partkey
JOIN supplier ON s_suppkey = l_suppkey
GROUP BY ALL
"""


def masked_revenue_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish orders, lines and offers with permuted keys, and report yearly revenue and customers per offer type."""
    rules = {
        ORDER_LINES: keep(LINE_ID, "line_total")
        | stored_permutation_rules("sales_order_id", "special_offer_id"),
        ORDERS: keep("revision_number", "order_date")
        | stored_permutation_rules("sales_order_id", "customer_id"),
        OFFERS: keep("offer_type") | stored_permutation_rules("special_offer_id"),
    }
    foreign_keys = {
        (ORDER_LINES, "sales_order_id"): (ORDERS, "sales_order_id"),
        (ORDER_LINES, "special_offer_id"): (OFFERS, "special_offer_id"),
        (ORDERS, "customer_id"): (PERSONS, ENTITY_ID),
    }
    tables = load_tables(spark, data_dir, *rules, PERSONS)
    masker, site = prepare_masking_run(tables, Policy(rules, foreign_keys))
    masked_tables = publish_all(masker, tables, site.release)

    offer_lookup = Lookup.into(
        "special_offer_id",
        masked_tables[OFFERS],
        "special_offer_id",
        F.struct("offer_type"),
    )
    order_totals_df = (
        look_up(masked_tables[ORDER_LINES], {"offer": offer_lookup})
        .dropna(subset=["offer"])
        .select(LINE_ID, "sales_order_id", "offer.offer_type", "line_total")
        .distinct()
        .groupBy("sales_order_id", "offer_type")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("revenue"))
    )
    return (
        order_totals_df.join(
            get_latest_records(
                masked_tables[ORDERS], ["sales_order_id"], "revision_number"
            ),
            "sales_order_id",
        )
        .groupBy("offer_type", F.year("order_date").alias("order_year"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


REVENUE_BY_OFFER_TYPE_SQL = """
WITH current_orders AS (
    FROM order_headers QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1
)
SELECT offer_type, year(order_date)::INT AS order_year, count(*) AS line_count,
       count(DISTINCT sales_order_id) AS order_count, count(DISTINCT business_entity_id) AS customer_count,
       sum(line_total) AS revenue
FROM (SELECT DISTINCT * FROM order_details)
JOIN current_orders USING (sales_order_id)
JOIN special_offers USING (special_offer_id)
LEFT JOIN persons ON business_entity_id = customer_id
GROUP BY ALL
"""


def masked_reporting_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same permutation to employee and manager IDs, and count each employee's reports in the masked table."""
    tables = load_tables(spark, data_dir, EMPLOYEES)
    policy = Policy(
        {EMPLOYEES: stored_permutation_rules(ENTITY_ID, "manager_id")},
        {(EMPLOYEES, "manager_id"): (EMPLOYEES, ENTITY_ID)},
    )
    masker, _ = prepare_masking_run(tables, policy)
    employees_df = materialize(
        masker.mask(tables, EMPLOYEES, carry={"source_id": ENTITY_ID})
    )
    return count_reports(employees_df, ENTITY_ID, "manager_id")
