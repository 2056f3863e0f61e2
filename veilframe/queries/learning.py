"""ML queries for masked data utility, attribute inference risk and policy suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.audits.inference import predict_flag
from veilframe.audits.suggestions import profile_columns, suggest_strategies
from veilframe.frames import union_all
from veilframe.operators.masking import mask_rows
from veilframe.operators.upserts import get_latest_records
from veilframe.plans.config_files import load_policy
from veilframe.plans.policy import Rule
from veilframe.queries.retail import (
    EMPLOYEES,
    ENTITY_ID,
    ORDER_VERSION,
    ORDERS,
    SOURCE_TABLES,
    is_before,
    filter_config_lines,
    keep,
    load_table,
    load_tables,
)
from veilframe.session import run_concurrently
from veilframe.sources.folders import materialize


def learned_masked_utility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train online order classifiers on source and masked features, and score post-cutoff orders with both."""
    categorical_columns = ["ship_method", "territory_id"]
    unmasked_columns = ["order_date", "online_order_flag", "sub_total"]
    revisions = load_table(spark, data_dir, ORDERS).select(
        *ORDER_VERSION, *unmasked_columns, *categorical_columns
    )
    orders = materialize(
        get_latest_records(revisions, ["sales_order_id"], "revision_number")
    )

    def train_and_score(variant: str) -> DataFrame:
        rules = keep("sales_order_id", *unmasked_columns) | dict.fromkeys(
            categorical_columns, Rule.from_set()
        )
        df = orders if variant == "source" else materialize(mask_rows(orders, rules))
        is_training = is_before(column="order_date")
        scores = predict_flag(
            df,
            "sales_order_id",
            "online_order_flag",
            is_training,
            categorical_columns,
            ["sub_total"],
        )
        return scores.withColumnRenamed("score", f"{variant}_score")

    source_scores, masked_scores = run_concurrently(
        spark, train_and_score, ["source", "masked"]
    )
    return source_scores.join(masked_scores.drop("label"), "sales_order_id")


def learned_attribute_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an attribute inference attack: predict the salaried flag from released columns, given pre-cutoff labels."""
    numeric_columns = ["organization_level", "vacation_hours"]
    # The key, label and split date are only needed to set up the experiment; they are not used as features.
    rules = keep(ENTITY_ID, "salaried_flag", "modified_date", *numeric_columns) | {
        "job_title": Rule.from_set()
    }
    masked_employees = materialize(
        mask_rows(load_table(spark, data_dir, EMPLOYEES), rules)
    )
    scores = predict_flag(
        masked_employees,
        ENTITY_ID,
        "salaried_flag",
        is_before(),
        ["job_title"],
        numeric_columns,
    )
    return scores.withColumnRenamed(ENTITY_ID, "source_id")


def learned_policy_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest strategies for columns missing from the standard or linked policy, based on that policy's existing rules."""
    tables = load_tables(
        spark, data_dir, *SOURCE_TABLES, "config_lines", "column_catalog"
    )
    config_lines = tables.pop("config_lines")
    catalog = tables.pop("column_catalog")
    profiles = materialize(profile_columns(tables))

    def suggest_for_policy(name: str) -> DataFrame:
        config_dfs = filter_config_lines(
            config_lines, "policy", name
        ), filter_config_lines(config_lines, "references", "keys")
        suggestions = suggest_strategies(
            profiles, catalog, load_policy(tables, *config_dfs, skip_faulty=True)
        )
        return suggestions.select(F.lit(name).alias("policy_name"), "*")

    return union_all(
        run_concurrently(spark, suggest_for_policy, ["standard", "linked"])
    )
