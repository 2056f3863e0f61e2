"""Pseudonymization queries: one pseudonym per distinct value, scoped by type, table, column or secret."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.frames import union_all
from veilframe.functions.columns import named_struct
from veilframe.functions.seeds import Secret
from veilframe.jobs.releases import publish, publish_with_lineage
from veilframe.operators.lookups import with_group_size
from veilframe.operators.masking import Masker
from veilframe.operators.sizing import shuffle_partitions
from veilframe.plans.policy import Match, Policy, Rule
from veilframe.queries.retail import (
    ENTITY_ID,
    OFFERS,
    ORDERS,
    PERSONS,
    STORES,
    keep,
    load_table,
    load_tables,
    prepare_masking_run,
)
from veilframe.session import run_concurrently
from veilframe.sources.tables import without_schema


def mask_pseudonym_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize names consistently across columns of the same declared type, and return the mappings."""
    name_rule = Rule.pseudonym("nvarchar(50)")
    person_rules = {
        "first_name": name_rule,
        "last_name": name_rule,
        "middle_name": Rule.pseudonym("nvarchar(30)"),
    }
    return _publish_and_count_pseudonyms(
        spark,
        data_dir,
        Policy({PERSONS: person_rules, STORES: {"store_name": name_rule}}),
    )


def mask_pseudonym_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize three ID columns independently, so they work as grouping keys but cannot be joined to each other."""
    id_rule = Rule.pseudonym_per_table("bigint")
    rules = {
        PERSONS: {ENTITY_ID: id_rule},
        ORDERS: {"customer_id": id_rule, "ship_to_id": id_rule},
    }
    return _publish_and_count_pseudonyms(spark, data_dir, Policy(rules))


def mask_pseudonym_table_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize dates consistently within each table and independently across tables."""
    date_rule = Rule.pseudonym_per_table("datetime", whole_table=True)
    rules = {
        ORDERS: {"due_date": date_rule, "ship_date": date_rule},
        OFFERS: {"start_date": date_rule, "end_date": date_rule},
    }
    return _publish_and_count_pseudonyms(spark, data_dir, Policy(rules))


def mask_pseudonym_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize email addresses case-insensitively and count the persons sharing each pseudonym."""
    tables = load_tables(spark, data_dir, PERSONS)
    rules = keep(ENTITY_ID) | {
        "email_address": Rule.pseudonym("nvarchar(50)", Match.IGNORE_CASE)
    }
    masker, site = prepare_masking_run(tables, Policy({PERSONS: rules}))
    return with_group_size(
        publish(masker, tables, PERSONS, site.release),
        F.col("email_address"),
        "sharers",
    )


def mask_pseudonym_by_secret(
    spark: SparkSession, data_dir: str, secret: Secret | None = None
) -> DataFrame:
    """Pseudonymize account numbers in three stateless runs: a and b share `secret`, while c uses a different one."""
    accounts = load_table(spark, data_dir, ORDERS).select("account_number")
    policy = Policy({ORDERS: {"account_number": Rule.pseudonym("nvarchar(15)")}})
    secret = secret or Secret()

    def mask_and_count(run_name: str, run_secret: Secret, df: DataFrame) -> DataFrame:
        masked_df = Masker(policy, secret=run_secret).mask(
            {ORDERS: df}, ORDERS, carry={"fromvalue": "account_number"}
        )
        non_null_df = masked_df.filter(F.col("fromvalue").isNotNull())
        return non_null_df.groupBy(
            "fromvalue", F.col("account_number").alias(f"pseudonym_{run_name}")
        ).count()

    repartitioned_df = accounts.repartition(shuffle_partitions(spark) + 1)
    return (
        mask_and_count("a", secret, accounts)
        .join(mask_and_count("b", secret, repartitioned_df).drop("count"), "fromvalue")
        .join(mask_and_count("c", Secret(), accounts).drop("count"), "fromvalue")
        .select(
            "fromvalue",
            "pseudonym_a",
            "pseudonym_b",
            "pseudonym_c",
            F.col("count").alias("row_count"),
            (F.col("pseudonym_a") == F.col("pseudonym_b")).alias("same_ab"),
            (F.col("pseudonym_a") == F.col("pseudonym_c")).alias("same_ac"),
        )
    )


def _publish_and_count_pseudonyms(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    """Publish the policy's tables, and count each column's published rows by source value and pseudonym."""
    tables = load_tables(spark, data_dir, *policy.tables)
    masker, site = prepare_masking_run(tables, policy)

    def publish_and_unpivot(table: str) -> DataFrame:
        source_columns = {f"source_{column}": column for column in policy.tables[table]}
        structs = [
            named_struct(
                table_name=without_schema(table),
                column_name=column,
                fromvalue=F.col(source),
                tovalue=F.col(column),
            )
            for source, column in source_columns.items()
        ]
        return publish_with_lineage(
            masker, tables, table, site.release, carry=source_columns
        ).select(F.inline(F.array(*structs)))

    mappings = union_all(
        run_concurrently(spark, publish_and_unpivot, policy.tables)
    ).filter(F.col("fromvalue").isNotNull())
    return mappings.groupBy(mappings.columns).agg(F.count("*").alias("row_count"))
