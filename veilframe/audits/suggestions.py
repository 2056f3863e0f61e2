"""Suggest masking strategies for columns missing from a policy, based on its existing rules."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from veilframe.frames import create_local_df, aggregate_to_rows, union_all
from veilframe.functions.columns import sql_literal, quoted, named_struct
from veilframe.functions.declared_types import is_supported_type
from veilframe.plans.policy import (
    RANDOM_VALUE_STRATEGIES,
    ColumnRef,
    Policy,
    PolicyError,
    Strategy,
)
from veilframe.sources.folders import materialize
from veilframe.sources.tables import Tables

# LIKE patterns for text formats that indicate a column's content.
_TEXT_PATTERNS = {
    "email_share": "%@%",
    "code_share": "%-%",
    "prose_share": "% %",
    "markup_share": "<%",
}
_PROFILE_FEATURES = ["null_share", "distinct_share", "variety", "bulk", *_TEXT_PATTERNS]
_WORD_FEATURES = 256


def profile_columns(tables: Tables) -> DataFrame:
    """Compute profile metrics for every column, scaled to roughly [0, 1]. Scans each table once."""

    def build_metric_exprs(table: str, field: StructField) -> dict[str, str]:
        column_sql = quoted(field.name)
        is_text = isinstance(field.dataType, StringType)
        has_length = is_text or isinstance(field.dataType, BinaryType)
        return {
            "table_name": sql_literal(table),
            "column_name": sql_literal(field.name),
            "row_count": "count(*)",
            "filled": f"count({column_sql})",
            "unlike": f"hll_sketch_estimate(hll_sketch_agg(nvl2({column_sql}, xxhash64({column_sql}), NULL)))",
            "bytes": f"avg(octet_length({column_sql}))" if has_length else "0D",
            **{
                name: f"count_if({column_sql} LIKE '{pattern}')" if is_text else "0L"
                for name, pattern in _TEXT_PATTERNS.items()
            },
        }

    metrics_df = union_all(
        aggregate_to_rows(df, [build_metric_exprs(table, field) for field in df.schema])
        for table, df in tables.items()
    )
    non_null_count = F.greatest("filled", F.lit(1))
    return metrics_df.select(
        "table_name",
        "column_name",
        (1 - F.col("filled") / F.greatest("row_count", F.lit(1))).alias("null_share"),
        (F.col("unlike") / non_null_count).alias("distinct_share"),
        (F.log1p("unlike") / F.log1p(non_null_count)).alias("variety"),
        (F.log1p(F.coalesce("bytes", F.lit(0))) / 8).alias("bulk"),
        *[(F.col(name) / non_null_count).alias(name) for name in _TEXT_PATTERNS],
    )


def suggest_strategies(
    profiles_df: DataFrame, catalog_df: DataFrame, policy: Policy
) -> DataFrame:
    """Suggest a strategy for each column without a rule, as (table_name, column_name, data_type, strategy, confidence).

    Trains a classifier on the profiles, names, types and foreign key roles of the columns in the policy.
    Only strategies compatible with the column's type, nullability and default are suggested. `catalog_df`
    has the columns (table_name, column_name, data_type, is_nullable, column_default).
    """
    strategies = sorted({rule.strategy for _, rule in policy.rules()})
    if len(strategies) < 2:
        raise PolicyError(
            "a policy must use at least two strategies to be learned from"
        )
    examples_df = materialize(
        _build_examples(profiles_df, catalog_df, policy, strategies)
    )
    classifier = LogisticRegression(
        family="multinomial", regParam=0.01, standardization=False, tol=1e-3
    )
    model = classifier.fit(examples_df.filter(F.col("label").isNotNull()))

    probabilities = vector_to_array("probability")
    candidates = [
        F.when(
            _is_strategy_allowed(strategy),
            named_struct(confidence=F.get(probabilities, idx), strategy=strategy.value),
        )
        for idx, strategy in enumerate(strategies)
    ]
    best_candidate = F.greatest(
        named_struct(confidence=F.lit(0.0), strategy=Strategy.OMIT.value), *candidates
    )
    return (
        model.transform(examples_df.filter(F.col("label").isNull()))
        .withColumn("best", best_candidate)
        .select(
            "table_name", "column_name", "data_type", "best.strategy", "best.confidence"
        )
    )


def _build_examples(
    profiles_df: DataFrame,
    catalog_df: DataFrame,
    policy: Policy,
    strategies: list[Strategy],
) -> DataFrame:
    """Build `features` for every catalog column, with the strategy index as `label` for those that have a rule."""
    labels = {
        column: float(strategies.index(rule.strategy))
        for column, rule in policy.rules()
    }
    key_columns: set[ColumnRef] = {*policy.foreign_keys, *policy.foreign_keys.values()}
    metadata_df = create_local_df(
        profiles_df.sparkSession,
        [
            (*column, labels.get(column), column in key_columns)
            for column in key_columns | set(labels)
        ],
        "table_name string, column_name string, label double, is_key boolean",
    )
    metadata_tokens = F.array(
        F.concat(F.lit("type:"), F.regexp_extract("data_type", r"\w+", 0)),
        F.concat(F.lit("table:"), "table_name"),
        F.concat(F.lit("nullable:"), "is_nullable"),
        F.when(F.col("column_default").isNotNull(), "has:default"),
        F.when(F.col("is_key"), "is:key"),
    )
    join_keys = ["table_name", "column_name"]
    columns_df = (
        catalog_df.join(profiles_df, join_keys, "left")
        .fillna(0.0, _PROFILE_FEATURES)
        .join(metadata_df, join_keys, "left")
        .withColumn(
            "words",
            F.concat(
                F.split(F.lower("column_name"), "[^a-z0-9]+"),
                F.array_compact(metadata_tokens),
            ),
        )
    )
    hashed_df = HashingTF(
        inputCol="words", outputCol="hashed", numFeatures=_WORD_FEATURES, binary=True
    ).transform(columns_df)
    return VectorAssembler(
        inputCols=["hashed", *_PROFILE_FEATURES], outputCol="features"
    ).transform(hashed_df)


def _is_strategy_allowed(strategy: Strategy) -> Column:
    if strategy in RANDOM_VALUE_STRATEGIES:
        return is_supported_type(F.col("data_type"))
    if strategy is Strategy.SET_NULL:
        return F.col("is_nullable") == "YES"
    return (
        F.col("column_default").isNotNull()
        if strategy is Strategy.DEFAULT
        else F.lit(True)
    )
