"""Read and write tab-separated (TSV) files with a header, in two lossless dialects.

A round trip preserves tabs, line breaks, backslashes, leading and trailing spaces, and null versus empty string.
Fields are read as strings and then cast, so a number in an unexpected format is rejected instead of misparsed.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from veilframe.functions.columns import named
from veilframe.sources.folders import materialize

RAW_RECORD = "raw_record"

_MALFORMED = "_veil_unreadable"
_CSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Escape sequences for null, backslash and line breaks in the splittable dialect.
_NULL = r"\N"
_BACKSLASH = r"\\"
_BREAKS = {"\n": r"\n", "\r": r"\r"}


@dataclass(frozen=True)
class Dialect:
    r"""Record format options. Fields may be quoted, and embedded quotes are escaped by doubling.

    Attributes:
        line_end: the record terminator.
        splittable: write one record per line, so that multiple tasks can read one file. Line breaks and
            backslashes are escaped as `\n`, `\r` and `\\`, and null is `\N` or an empty field.
            If false, null is an empty field, quoted fields may span lines, and each file is read by a single task.
    """

    line_end: str = "\n"
    splittable: bool = False


def write_delimited(df: DataFrame, path: str, dialect: Dialect = Dialect()) -> None:
    """Write TSV files to a new directory. If the path already exists, fail without modifying it."""
    options = {
        "timestampNTZFormat": _WRITE_TIMESTAMP_FORMAT,
        "timestampFormat": _WRITE_TIMESTAMP_FORMAT + "XXX",
    }
    if dialect.splittable:
        # Quote all fields, or a whitespace-only record would be skipped as a blank line.
        options |= {"quoteAll": True, "nullValue": _NULL, "emptyValue": ""}
        string_columns = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        df = df.withColumns(
            {name: _escape_text(named(name)) for name in string_columns}
        )
    df.write.options(**_CSV_OPTIONS, **options, lineSep=dialect.line_end).csv(path)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read TSV files with an explicit schema, failing on any malformed record."""
    is_valid = F.assert_true(
        F.col(_MALFORMED).isNull(), f"a record in {path} does not fit its schema"
    ).isNull()
    return (
        _parse_records(spark, path, schema, dialect).filter(is_valid).drop(_MALFORMED)
    )


def read_delimited_with_rejects(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = Dialect()
) -> tuple[DataFrame, DataFrame]:
    """Return the records that conform to `schema` and the raw text of the rejected records."""
    # Spark parses only the columns a query uses, so materialize to validate each record once against all columns.
    parsed_df = materialize(_parse_records(spark, path, schema, dialect))
    is_malformed = F.col(_MALFORMED).isNotNull()
    return parsed_df.filter(~is_malformed).drop(_MALFORMED), parsed_df.filter(
        is_malformed
    ).select(_MALFORMED).toDF(RAW_RECORD)


def _parse_records(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Parse records into typed columns, storing the raw text in `_MALFORMED` on a wrong field count or failed cast."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*schema.names, _MALFORMED)]
    )
    line_options = (
        {} if dialect.splittable else {"multiLine": True, "lineSep": dialect.line_end}
    )
    # Override `nullValue`, because the default would also read a quoted empty string as null.
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, **line_options, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    string_values = {
        name: _unescape_field(named(name)) if dialect.splittable else named(name)
        for name in schema.names
    }
    typed_values = {
        name: text.try_cast(schema[name].dataType)
        for name, text in string_values.items()
    }
    cast_failures = F.array(
        *[
            string_values[name].isNotNull() & typed_values[name].isNull()
            for name in schema.names
        ]
    )
    raw_record = F.array_join(F.array(*map(named, schema.names)), "\t", "")
    malformed_record = F.coalesce(
        _MALFORMED, F.when(F.array_contains(cast_failures, True), raw_record)
    )
    return reader.csv(path, columnNameOfCorruptRecord=_MALFORMED).withColumns(
        typed_values | {_MALFORMED: malformed_record}
    )


def _escape_text(text: Column) -> Column:
    for character, escape_sequence in {"\\": _BACKSLASH, **_BREAKS}.items():
        text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return text


def _unescape_field(field: Column) -> Column:
    def unescape_line_breaks(part: Column) -> Column:
        for character, escape_sequence in _BREAKS.items():
            part = F.replace(part, F.lit(escape_sequence), F.lit(character))
        return part

    decoded = F.array_join(
        F.transform(F.split(field, r"\\\\"), unescape_line_breaks), "\\"
    )
    return F.when(~field.contains("\\"), field).when(field != _NULL, decoded)
