"""Replace PII in text with format-preserving pseudonyms.

A pseudonym depends only on the secret and the value, so it is consistent across documents, tasks and runs
without a mapping table or a shuffle. The whole transformation is a single projection of built-in functions.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.functions.seeds import Secret
from veilframe.llm.expressions import unique_column_name, let, with_struct_fields
from veilframe.llm.feistel import FeistelCipher
from veilframe.llm.pii_formats import FORMATS, PREFILTER_PATTERN

_CANDIDATE_PATTERN = (
    "(?<![0-9A-Za-z])(?:" + "|".join(fmt.pattern for fmt in FORMATS) + ")"
)


def pseudonymize(
    docs: DataFrame, secret: Secret, kinds_column: str | None = "pii_kinds"
) -> DataFrame:
    """Pseudonymize every valid match of `pii_formats.FORMATS` in the `text` column, leaving everything else unchanged.

    Text length and nulls are preserved, and duplicate rows produce identical output. As with any random permutation,
    about one value per format maps to itself. Anyone with the secret can recover the original text with `reidentify`.

    Args:
        kinds_column: output column, added or replaced, listing the kind of each pseudonymized value in text order.
    """
    return _permute_pii(docs, secret, kinds_column, inverse=False)


def reidentify(docs: DataFrame, secret: Secret) -> DataFrame:
    """Reverse `pseudonymize` using the same secret."""
    return _permute_pii(docs, secret, None, inverse=True)


def _permute_pii(
    docs: DataFrame, secret: Secret, kinds_column: str | None, inverse: bool
) -> DataFrame:
    key_col = unique_column_name(docs, "key")
    docs_with_key = docs.withColumn(
        key_col, secret.derive("text pseudonyms").as_column(docs.sparkSession)
    )
    return with_struct_fields(
        docs_with_key, _rewritten(key_col, kinds_column, inverse)
    ).drop(key_col)


@lru_cache(maxsize=8)
def _rewritten(key_col: str, kinds_column: str | None, inverse: bool) -> Column:
    """Build a struct of the output columns. Cached because building the expression takes thousands of JVM calls."""
    text = F.col("text")

    def classify_and_permute(value: Column) -> Column:
        cases = [
            F.when(
                value.rlike(f"^(?:{fmt.pattern})$"),
                named_struct(
                    old=value,
                    new=fmt.pseudonym(
                        value, FeistelCipher(F.col(key_col), fmt.kind, inverse)
                    ),
                    kind=fmt.kind,
                ),
            )
            for fmt in FORMATS
        ]
        return F.coalesce(*cases)

    def build_result(new_text: Column, kinds: Column) -> Column:
        return named_struct(
            text=new_text, **({kinds_column: kinds} if kinds_column else {})
        )

    def replace_matches(matches: Column) -> Column:
        values = F.transform(
            matches, lambda match: F.coalesce(match["new"], match["old"])
        )
        parts = F.zip_with(
            F.split(text, _CANDIDATE_PATTERN),
            values,
            lambda prefix, value: F.concat_ws("", prefix, value),
        )
        return build_result(
            F.array_join(parts, ""),
            F.filter(matches, lambda match: match["new"].isNotNull())["kind"],
        )

    candidates = F.transform(
        F.regexp_extract_all(text, F.lit(_CANDIDATE_PATTERN), 0), classify_and_permute
    )
    unchanged = build_result(text, F.array().cast("array<string>"))
    return F.when(
        text.rlike(PREFILTER_PATTERN), let(candidates, replace_matches)
    ).otherwise(unchanged)
