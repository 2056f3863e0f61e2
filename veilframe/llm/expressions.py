"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are delimited by spaces and the ASCII control characters from tab to carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise re-evaluate it per reference and array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split a text into an ordered array of words. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def text_digest(text: Column | str) -> Column:
    """Return 120 bits of a text's SHA-256 as a struct of longs, `high` and `low`. Null is hashed as an empty string."""

    def hex_to_long(hex_digest: Column, start: int) -> Column:
        return F.conv(F.substring(hex_digest, start, 15), 16, 10).cast("long")

    return let(
        F.sha2(null_to_empty(text), 256),
        lambda d: F.struct(
            hex_to_long(d, 1).alias("high"), hex_to_long(d, 16).alias("low")
        ),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_column_evaluated_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add a column through a generator, which prevents Catalyst from inlining its expression into downstream operators."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add each field as a column, replacing any existing column of the same name."""
    temp_col = unique_column_name(df, "result")
    struct_df = with_column_evaluated_once(df, struct_col, temp_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
