"""Line-level validation reports for policy files and references files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.operators.hierarchies import resolve_hierarchy
from veilframe.operators.lookups import Lookup, look_up
from veilframe.plans.config_files import parse_policy_lines, parse_reference_lines
from veilframe.plans.policy import Strategy
from veilframe.sources.folders import materialize

_LINE = ["file_name", "line_no"]
_COLUMN = ["table_name", "column_name"]


def validate_policy_lines(lines_df: DataFrame, type_variants: bool = True) -> DataFrame:
    """Return each policy line with its error code (`fault`), if any, and whether its file is valid (`file_ok`)."""
    parsed_df = parse_policy_lines(lines_df, type_variants).select(
        *_LINE, *_COLUMN, "fault"
    )
    file_status_df = parsed_df.groupBy("file_name").agg(
        (F.count("fault") == 0).alias("file_ok")
    )
    return parsed_df.join(file_status_df, "file_name")


def detect_policy_drift(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Compare each policy file with the database catalog, returning one row per column found in either.

    `presence` indicates which side has the column. For columns in both, three flags report a type
    mismatch, a nullability mismatch, and a required default that neither side defines.
    """
    latest_rule = F.max_by(
        F.struct("strategy", "declared_type", "required", "default_text"), "line_no"
    ).alias("rule")
    rules_df = (
        parse_policy_lines(lines_df)
        .dropna(subset="table_name")
        .groupBy("file_name", *_COLUMN)
        .agg(latest_rule)
    )
    file_names = lines_df.agg(F.collect_set("file_name")).scalar()
    entry = F.struct("data_type", "is_nullable", "column_default").alias("entry")
    entries_df = catalog_df.select(
        *_COLUMN, entry, file_names.alias("files")
    ).withColumn("file_name", F.explode("files"))
    rule, entry = F.col("rule"), F.col("entry")
    needs_catalog_default = (rule["strategy"] == Strategy.DEFAULT.value) & (
        rule["default_text"] == ""
    )
    flags = {
        "type_differs": rule["declared_type"] != entry["data_type"],
        "nullability_differs": rule["required"] != entry["is_nullable"].contains("NO"),
        "default_missing": needs_catalog_default & entry["column_default"].isNull(),
    }
    return rules_df.join(entries_df, ["file_name", *_COLUMN], "full").select(
        "file_name",
        *_COLUMN,
        F.when(rule.isNull(), "catalog_only")
        .when(entry.isNull(), "policy_only")
        .otherwise("both")
        .alias("presence"),
        "rule.strategy",
        "rule.declared_type",
        entry["data_type"].alias("catalog_type"),
        *[
            F.when(rule.isNotNull() & entry.isNotNull(), flag).alias(name)
            for name, flag in flags.items()
        ],
    )


def validate_references(lines_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return each references line with its `verdict` and, if valid, the `root_column` of its foreign key chain.

    `verdict` is the first matching status among field_count, composite, unknown_child, unknown_parent,
    overridden (by a later line for the same child), cycle and ok. `catalog_df` lists the known
    columns as (table_name, column_name).
    """
    columns_df = catalog_df.select(
        named_struct(table=F.col("table_name"), column=F.col("column_name")).alias("id")
    ).distinct()
    endpoints = {
        side: named_struct(table=F.col(f"{side}_table"), column=F.col(f"{side}_column"))
        for side in ("child", "parent")
    }
    parsed_df = parse_reference_lines(lines_df).withColumns(endpoints)
    parsed_df = look_up(
        parsed_df,
        {
            f"{side}_known": Lookup.into(side, columns_df, "id", F.lit(True))
            for side in endpoints
        },
    )

    error_code = F.coalesce(
        "fault",
        F.when(F.concat("child_column", "parent_column").contains(","), "composite")
        .when(F.col("child_known").isNull(), "unknown_child")
        .when(F.col("parent_known").isNull(), "unknown_parent"),
    )
    last_valid_line = F.max(F.when(error_code.isNull(), F.col("line_no"))).over(
        Window.partitionBy("file_name", "child")
    )
    rejection_reason = F.coalesce(
        error_code, F.when(F.col("line_no") < last_valid_line, "overridden")
    )
    file_scoped_ids = {
        side: named_struct(file=F.col("file_name"), id=F.col(side))
        for side in endpoints
    }
    validated_df = materialize(
        parsed_df.withColumn("rejected", rejection_reason).withColumns(file_scoped_ids)
    )

    # A root column has no line of its own, so emit every parent as a node too.
    endpoint_nodes = F.array(
        named_struct(node=F.col("child"), parent=F.col("parent")),
        named_struct(node=F.col("parent"), parent=F.lit(None)),
    )
    edges_df = validated_df.filter(F.col("rejected").isNull()).select(
        F.inline(endpoint_nodes)
    )
    hierarchy_df = resolve_hierarchy(
        edges_df.groupBy("node").agg(F.max("parent").alias("parent"))
    )

    root_id = F.col("root.id")
    return validated_df.join(
        hierarchy_df,
        (F.col("child") == F.col("node")) & F.col("rejected").isNull(),
        "left",
    ).select(
        "file_name",
        "line_no",
        F.coalesce(
            "rejected", F.when(F.col("on_cycle"), "cycle").otherwise("ok")
        ).alias("verdict"),
        F.concat(root_id["table"], F.lit("."), root_id["column"]).alias("root_column"),
    )
