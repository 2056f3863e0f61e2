"""Translate column defaults from the source database's SQL dialect into Spark expressions."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from veilframe.functions.columns import sql_literal, time_of_day_sql, type_sql
from veilframe.functions.declared_types import TypeFamily, parse_declared_type

_LITERAL_OR_CALL_PATTERN = re.compile(
    r"(?:\bN)?'(?P<text>(?:[^']|'')*)'|\b(?P<call>getdate|newid)\(\s*\)", re.IGNORECASE
)


@dataclass(frozen=True)
class Default:
    """A column's default value expression.

    `expression` is trusted configuration and can be any Spark SQL over the source row. `getdate()`
    evaluates to `run_time`, or to the query time if that is None, and `newid()` generates a new GUID.
    The expression is empty if the column has no default.
    """

    expression: str
    data_type: DataType
    declared_type: str
    run_time: datetime | None

    @property
    def is_new_guid(self) -> bool:
        return self._is_just(r"newid\(\s*\)")

    def value(self) -> Column:
        """Return the default cast to the column's type, or null where the cast fails."""
        return F.expr(self.sql())

    def sql(self) -> str:
        """Return the SQL expression for `value`."""
        value_sql = f"try_cast(({_LITERAL_OR_CALL_PATTERN.sub(self._as_spark_sql, self.expression)}) AS {type_sql(self.data_type)})"
        declared_type = parse_declared_type(self.declared_type)
        if (
            declared_type
            and declared_type.family is TypeFamily.TIME
            and isinstance(self.data_type, StringType)
        ):
            return f"if({value_sql} LIKE '____-__-__ __:%', {time_of_day_sql(value_sql)}, {value_sql})"
        return value_sql

    def is_usable(self, spark: SparkSession, required: bool) -> bool:
        """Return whether the default exists, can be evaluated without a source row and is valid for the column."""
        if self._is_just("null"):
            return not required
        try:
            return (
                not self._is_just("")
                and spark.sql("VALUES (0)").select(self.value().isNotNull()).first()[0]
            )
        except PySparkException:
            return False

    def _is_just(self, pattern: str) -> bool:
        return (
            re.fullmatch(rf"[(\s]*{pattern}[)\s]*", self.expression, re.IGNORECASE)
            is not None
        )

    def _as_spark_sql(self, match: re.Match) -> str:
        if match["call"] is None:
            # Standard SQL escapes a quote by doubling it and treats backslashes as literals.
            return sql_literal(match["text"].replace("''", "'"))
        if match["call"].lower() == "newid":
            return "uuid()"
        return (
            f"TIMESTAMP_NTZ'{self.run_time.isoformat()}'"
            if self.run_time
            else "localtimestamp()"
        )
