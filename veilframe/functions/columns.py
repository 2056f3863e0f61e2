"""Helpers for naming and comparing columns."""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StructField, StructType


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. Handles reserved words and names with dots."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | bool) -> str:
    """Format a value as a SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def type_sql(data_type: DataType) -> str:
    """Format a data type as DDL, with any field names quoted."""
    if isinstance(data_type, AtomicType):
        return data_type.simpleString()
    return (
        StructType([StructField("value", data_type)])
        .toNullable()
        .toDDL()
        .removeprefix("value ")
    )


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quoted(name))


def named_struct(**fields: Column | str | int | bool) -> Column:
    """Build a struct from the given fields. Python values, including strings, become literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def sum_counts(count_column: str, condition: Column | None = None) -> Column:
    """Sum a count column over the rows that match `condition`, returning 0 if there are none."""
    return F.coalesce(
        F.sum(
            count_column
            if condition is None
            else F.when(condition, F.col(count_column))
        ),
        F.lit(0),
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal, which is unaffected by the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def digest(value: Column) -> Column:
    """Return the 32-byte SHA-256 of a full string or binary value, for use as a compact join or grouping key."""
    return F.unhex(F.sha2(value, 256))


def time_of_day_sql(timestamp_sql: str) -> str:
    """Return SQL that extracts HH:mm:ss from a timestamp. Avoids `date_format`, which shifts times in a DST gap."""
    return f"substring(string({timestamp_sql}), 12, 8)"
