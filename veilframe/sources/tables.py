"""Read the tables of a source database, represented as a mapping from table name to DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from veilframe.functions.columns import quoted
from veilframe.session import run_concurrently

Tables = Mapping[str, DataFrame]


def get_session(tables: Tables) -> SparkSession:
    """Return the SparkSession that the tables belong to."""
    return next(iter(tables.values())).sparkSession


def without_schema(table: str) -> str:
    """Strip the schema from a table name, e.g. `crm.persons` becomes `persons`."""
    return table.rpartition(".")[2]


def table_path(template: str, table: str) -> str:
    """Fill the `{schema}` and `{table}` placeholders of a path template."""
    schema, _, name = table.rpartition(".")
    return template.replace("{schema}", schema).replace("{table}", name)


def parquet_tables(
    spark: SparkSession, template: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read Parquet tables using a path template such as `s3a://lake/{schema}/{table}`."""
    names = list(names)
    return dict(
        zip(
            names,
            run_concurrently(
                spark,
                lambda name: spark.read.parquet(table_path(template, name)),
                names,
            ),
        )
    )


def catalog_name(table: str) -> str:
    """Quote a `schema.table` name as a SQL identifier."""
    return ".".join(map(quoted, table.split(".")))


def catalog_tables(spark: SparkSession, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read tables from the Spark catalog, preserving their declared column defaults."""
    return {name: spark.table(catalog_name(name)) for name in names}
