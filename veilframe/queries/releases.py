"""Release lifecycle queries: release comparison, pseudonym rotation, policy changes, backfills and upserts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.frames import filter_by_year
from veilframe.jobs.database import install, teardown
from veilframe.jobs.releases import backfill_year, publish_by_year, upsert_batch
from veilframe.operators.maps import with_original
from veilframe.operators.masking import Masker, mask_rows
from veilframe.operators.upserts import UpsertTable
from veilframe.plans.objects import map_name, published_view_name
from veilframe.plans.policy import ColumnRef, Policy, Rule
from veilframe.queries.retail import (
    ENTITY_ID,
    LINE_ID,
    ORDER_LINES,
    ORDER_VERSION,
    ORDERS,
    PERSONS,
    is_before,
    keep,
    load_table,
    load_tables,
    stored_permutation_rules,
    prepare_masking_run,
)
from veilframe.sources.folders import materialize
from veilframe.sources.store import FOLDER, Site


def compare_two_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask order totals for two recipients with four strategies. Only those backed by stored maps must match."""
    strategies = {
        "random": Rule.random("money"),
        "pseudonym": Rule.pseudonym("money"),
        "from_set": Rule.from_set(),
        "stored_set": Rule.pseudonym_from_set(),
    }
    totals = materialize(
        load_table(spark, data_dir, ORDERS)
        .select(*ORDER_VERSION, "total_due")
        .distinct()
    )
    totals = totals.withColumns(dict.fromkeys(strategies, F.col("total_due")))
    rules = keep(*ORDER_VERSION) | strategies
    vault = Site.fresh(spark).vault
    releases = [
        mask_rows(totals, rules, ORDERS, vault=vault),
        Masker(Policy({ORDERS: rules}), vault).mask({ORDERS: totals}, ORDERS),
    ]
    first_release, second_release = (
        release.withColumnsRenamed({name: f"{name}_{number}" for name in strategies})
        for number, release in enumerate(releases, start=1)
    )
    matches = [
        F.col(f"{name}_1").eqNullSafe(F.col(f"{name}_2"))
        for name in ("pseudonym", "stored_set")
    ]
    comparison_columns = [
        f"{name}_{number}" for name in strategies for number in (1, 2)
    ]
    return first_release.join(second_release, list(ORDER_VERSION)).select(
        *ORDER_VERSION,
        *comparison_columns,
        (matches[0] & matches[1]).alias("stored_agree"),
    )


def reinstall_with_new_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate person pseudonyms with a teardown and reinstall, then compare the old and new releases."""
    tables = load_tables(spark, data_dir, PERSONS)
    site = Site.fresh(spark)
    policy = Policy(
        {
            PERSONS: stored_permutation_rules(ENTITY_ID)
            | {"email_address": Rule.pseudonym("nvarchar(50)")}
        }
    )

    def publish_release(prefix: str) -> DataFrame:
        install(site, tables, policy)
        id_map = site.vault.read(map_name(policy, ColumnRef(PERSONS, ENTITY_ID)))
        persons = with_original(
            site.release.read(published_view_name(PERSONS)),
            ENTITY_ID,
            id_map,
            "source_id",
        )
        return persons.withColumnsRenamed(
            {ENTITY_ID: f"{prefix}_id", "email_address": f"{prefix}_email"}
        )

    old_release = materialize(publish_release("old"))
    teardown(site)
    email_changed = (F.col("old_email") != F.col("new_email")).alias("email_changed")
    joined_df = old_release.join(publish_release("new"), "source_id")
    return joined_df.select(
        "source_id", "old_id", "new_id", "old_email", "new_email", email_changed
    )


def republish_after_policy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the persons table, then republish it under a stricter policy. Unchanged rules keep their pseudonyms."""
    tables = load_tables(spark, data_dir, PERSONS)
    site = Site.fresh(spark)
    name_rule = Rule.pseudonym("nvarchar(50)")
    lenient_rules = (
        keep(ENTITY_ID, "title")
        | {"first_name": name_rule}
        | keep("last_name", "email_address")
    )
    strict_rules = lenient_rules | {
        "title": Rule.set_null(),
        "last_name": name_rule,
        "email_address": Rule.omit(),
    }

    install(site, tables, Policy({PERSONS: lenient_rules}))
    old_df = materialize(
        site.release.read(published_view_name(PERSONS)).select(
            ENTITY_ID, F.col("first_name").alias("earlier")
        )
    )
    install(site, tables, Policy({PERSONS: strict_rules}))
    first_name_unchanged = F.col("first_name").eqNullSafe(F.col("earlier"))
    joined_df = site.release.read(published_view_name(PERSONS)).join(old_df, ENTITY_ID)
    return joined_df.withColumn("first_name_kept", first_name_unchanged).drop("earlier")


def backfill_masked_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish order lines exported before December 2023, partitioned by year, then backfill 2023 with late-arriving rows.

    The `written_in` column records the number of the run that wrote each row.
    """
    lines = load_table(spark, data_dir, ORDER_LINES)
    tracking_rules = {"carrier_tracking_number": Rule.pseudonym("nvarchar(25)")}
    policy = Policy(
        {ORDER_LINES: keep(LINE_ID) | tracking_rules | keep("line_total", "written_in")}
    )

    initial_batch = {
        ORDER_LINES: lines.filter(
            is_before(datetime(2023, 12, 1), "exported_at")
        ).withColumn("written_in", F.lit(1))
    }
    masker, site = prepare_masking_run(initial_batch, policy)
    publish_by_year(
        masker,
        initial_batch,
        ORDER_LINES,
        site.release,
        "modified_date",
        reveal_year=True,
    )

    full_batch = {ORDER_LINES: lines.withColumn("written_in", F.lit(2))}
    backfill_year(
        Masker(policy, site.vault),
        full_batch,
        ORDER_LINES,
        site.release,
        "modified_date",
        2023,
    )
    published_df = site.release.read_with_layout(published_view_name(ORDER_LINES))
    return published_df.select(
        LINE_ID,
        *tracking_rules,
        "line_total",
        F.col(FOLDER).alias("modified_year"),
        "written_in",
    )


def upsert_masked_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order export in yearly batches into a masked table of current orders, then replay the first batch."""
    orders = load_table(spark, data_dir, ORDERS)
    site = Site.fresh(spark)
    rules = (
        stored_permutation_rules("sales_order_id")
        | keep("revision_number", "order_status")
        | {"account_number": Rule.pseudonym("nvarchar(15)")}
        | keep("total_due")
    )
    masker = Masker(Policy({ORDERS: rules}), site.vault)
    target = UpsertTable(
        site, published_view_name(ORDERS), ["sales_order_id"], "revision_number"
    )

    years = sorted(
        row[0] for row in orders.select(F.year("exported_at")).distinct().collect()
    ) or [None]
    for year in [*years, years[0]]:
        upsert_batch(
            masker, ORDERS, filter_by_year(orders, "exported_at", year), target
        )
    id_map = masker.stored_pairs(ColumnRef(ORDERS, "sales_order_id"))
    return with_original(target.read(), "sales_order_id", id_map, "source_id")
