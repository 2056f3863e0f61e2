"""Train a binary classifier to predict a boolean column from other columns.

On a masked table, this measures both the table's remaining utility for modelling and how well
an attacker could infer an omitted column (attribute inference).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named
from veilframe.operators.lookups import Lookup, look_up
from veilframe.operators.sizing import materialize_unless_small
from veilframe.sources.folders import materialize

_FOLDS = 5
# Target encoding smoothing: the weight, in rows, of the overall positive rate in each category's rate.
_PRIOR_ROWS = 2.0
_REGULARIZATION = 0.001


def predict_flag(
    df: DataFrame,
    key_col: str,
    label_col: str,
    train_condition: Column,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on rows matching `train_condition` and score the rest as (key, label, score).

    Unlabelled rows are ignored. The score is the positive class probability, or 0.5 if the training
    set is missing a class. Categorical columns are target-encoded with a join, so any cardinality
    is supported, null is its own category, and permuting the categories does not affect the result.
    """
    finite_values = [
        F.when(
            F.abs(named(name).cast("double")) < float("inf"), named(name).cast("double")
        )
        for name in numeric_cols
    ]
    # Include each numeric column both raw and log-scaled, since a log scale suits amounts.
    numeric_features = finite_values + [
        F.signum(value) * F.log1p(F.abs(value)) for value in finite_values
    ]
    examples_df = df.filter(named(label_col).isNotNull()).select(
        named(key_col).alias("key"),
        named(label_col).alias("label"),
        # Rows to score go in a separate holdout fold with no training rows.
        F.when(train_condition, F.pmod(F.hash(named(key_col)), F.lit(_FOLDS)))
        .otherwise(_FOLDS)
        .alias("fold"),
        *[
            F.struct(named(name)).alias(f"category_{i}")
            for i, name in enumerate(categorical_cols)
        ],
        *[value.alias(f"measure_{i}") for i, value in enumerate(numeric_features)],
    )
    is_training = F.col("fold") < _FOLDS
    means = [F.avg(f"measure_{i}") for i in range(len(numeric_features))]
    prior, *means = (
        examples_df.filter(is_training)
        .agg(F.avg(F.col("label").cast("double")), *means)
        .first()
    )
    if prior in (None, 0.0, 1.0):
        return examples_df.filter(~is_training).select(
            F.col("key").alias(key_col), "label", F.lit(0.5).alias("score")
        )

    rate_lookups = {
        f"rates_{i}": _out_of_fold_rates(
            examples_df.filter(is_training), f"category_{i}", prior
        )
        for i in range(len(categorical_cols))
    }
    features = [
        *[
            _log_odds(F.coalesce(F.col(name)[F.col("fold")], F.lit(prior)))
            for name in rate_lookups
        ],
        *[
            F.coalesce(f"measure_{i}", F.lit(mean or 0.0))
            for i, mean in enumerate(means)
        ],
        *[
            F.col(f"measure_{i}").isNull().cast("double")
            for i in range(len(numeric_cols))
        ],
    ]

    train_df = look_up(examples_df.filter(is_training), rate_lookups).select(
        F.col("label").cast("double"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(
        materialize(train_df)
    )
    margin = sum(
        (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        ),
        model.intercept,
    )
    holdout_df = look_up(examples_df.filter(~is_training), rate_lookups)
    return holdout_df.select(
        F.col("key").alias(key_col), "label", (1 / (1 + F.exp(-margin))).alias("score")
    )


def _out_of_fold_rates(train_df: DataFrame, category_col: str, prior: float) -> Lookup:
    """Build a lookup of each category's smoothed positive rates, computed out of fold to avoid target leakage."""
    rates = [
        (F.count_if((F.col("fold") != fold) & F.col("label")) + _PRIOR_ROWS * prior)
        / (F.count_if(F.col("fold") != fold) + _PRIOR_ROWS)
        for fold in range(_FOLDS + 1)
    ]
    rates_df = materialize_unless_small(
        train_df.groupBy(category_col).agg(F.array(*rates).alias("rates"))
    )
    return Lookup.into(category_col, rates_df, category_col, "rates")


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
