"""Shared test helpers."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from veilframe.frames import create_local_df
from veilframe.queries.retail import SOURCE_TABLES
from veilframe.sources.tables import without_schema

GUID = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

# Test jobs that use lookups with both the small-table and large-table query plans.
on_both_plans = pytest.mark.parametrize("db", ["small", "large"], indirect=True)

_NEVER_NULL = {
    "order_headers": ["sales_order_id", "revision_number", "exported_at"],
    "order_details": ["sales_order_detail_id", "sales_order_id", "exported_at"],
}
_SKEWED_COLUMNS = {
    "customer_id",
    "special_offer_id",
    "account_number",
    "last_name",
    "o_custkey",
    "l_partkey",
}


def random_text_pattern(length):
    return f"[a-zA-Z0-9,.!?:;-]{{{length}}}"


def create_df(spark, schema, *rows):
    return create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def row_multiset(df):
    """Collect a DataFrame's rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def column(df, col_name):
    return [row[col_name] for row in df.select(col_name).collect()]


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def fail_on_condition(df, condition):
    """Return `df` with an assertion that fails the task when it reads a row matching `condition`."""
    return df.filter(F.assert_true(~F.expr(condition), "stopped on purpose").isNull())


def list_stored_files(store):
    """List all Parquet files under the store's directory, including those not tracked by the catalog."""
    location = urlparse(
        store.spark.catalog.getDatabase(store.database).locationUri
    ).path
    return sorted(Path(location).rglob("*.parquet"))


def read_stored_values(store):
    tables = [pq.ParquetFile(path).read() for path in list_stored_files(store)]
    return {
        value
        for table in tables
        for values in table.to_pydict().values()
        for value in values
    }


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def copy_with_nulls_and_skew(source_dir, target_dir):
    """Copy the tables, injecting 3% more nulls and skewing a third of the rows onto one hot key.

    Duplicate rows remain identical.
    """
    connection = duckdb.connect()
    for table in ("config_lines", "column_catalog"):
        connection.execute(
            f"COPY (FROM '{source_dir}/{table}.parquet') TO '{target_dir}/{table}.parquet'"
        )
    for table in [
        *map(without_schema, SOURCE_TABLES),
        "customer",
        "orders",
        "lineitem",
        "part",
        "supplier",
    ]:
        path = f"{source_dir}/{table}.parquet"
        columns = pq.read_schema(path).names
        key_cols = _NEVER_NULL.get(table, columns[:1])
        select_exprs = []
        for col_name in columns:
            bucket_expr = (
                f"hash(md5(concat_ws('/', {', '.join(key_cols)}, '{col_name}'))) % 100"
            )
            skew_clause = (
                f"WHEN {bucket_expr} < 36 THEN (SELECT mode({col_name}) FROM '{path}')"
                if col_name in _SKEWED_COLUMNS
                else ""
            )
            select_exprs.append(
                col_name
                if col_name in key_cols
                else f"CASE WHEN {bucket_expr} < 3 THEN NULL {skew_clause} ELSE {col_name} END AS {col_name}"
            )
        connection.execute(
            f"COPY (SELECT {', '.join(select_exprs)} FROM '{path}') TO '{target_dir}/{table}.parquet'"
        )


class Verifier:
    """Run a Spark job and verify its output in DuckDB, registered as `result` alongside the source tables."""

    def __init__(self, spark, data_dir):
        self.spark, self.data_dir = spark, data_dir
        self.connection = duckdb.connect()
        for path in Path(data_dir).glob("*.parquet"):
            self.connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")

    def run(self, job):
        result_df = job(self.spark, self.data_dir)
        self.connection.register("result", result_df.toArrow())
        return result_df

    def rows(self, sql):
        return self.connection.sql(sql).fetchall()

    def value(self, sql):
        return self.rows(sql)[0][0]

    def assert_matches(self, job, sql):
        """Assert that the job and the SQL query return the same columns, types and rows."""
        self.run(job)
        assert [row[:2] for row in self.rows("DESCRIBE result")] == [
            row[:2] for row in self.rows(f"DESCRIBE {sql}")
        ]
        self.assert_same("FROM result", sql)

    def assert_same(self, actual_sql, expected_sql):
        def fetch_row_multiset(sql):
            return Counter(
                tuple(round(v, 3) if isinstance(v, float) else v for v in row)
                for row in self.rows(sql)
            )

        assert fetch_row_multiset(actual_sql) == fetch_row_multiset(expected_sql)

    def assert_all(self, condition, relation="result"):
        assert (
            self.rows(f"FROM {relation} WHERE ({condition}) IS NOT TRUE LIMIT 3") == []
        )

    def assert_keeps(self, columns, source_relation):
        self.assert_same(
            f"SELECT {columns} FROM result", f"SELECT {columns} FROM {source_relation}"
        )

    def assert_consistent(self, source_expr, masked_expr, relation):
        """Assert that each source value maps to one masked value, which is null exactly when the source is null."""
        pairs_sql = (
            f"(SELECT DISTINCT {source_expr} AS a, {masked_expr} AS b FROM {relation})"
        )
        self.assert_all("(a IS NULL) = (b IS NULL)", pairs_sql)
        self.assert_all(
            "images = 1", f"(SELECT a, count(*) AS images FROM {pairs_sql} GROUP BY a)"
        )

    def assert_one_to_one(self, source_expr, masked_expr, relation):
        self.assert_consistent(source_expr, masked_expr, relation)
        self.assert_consistent(masked_expr, source_expr, relation)

    def assert_permuted(self, source_expr, masked_expr, relation, domain_sql, loads=1):
        """Assert that the mapping is one-to-one within the domain and has few fixed points.

        Values outside the domain must map to null.
        """
        self.assert_one_to_one(
            f"CASE WHEN {source_expr} IN ({domain_sql}) THEN {source_expr} END",
            masked_expr,
            relation,
        )
        self.assert_all(
            f"b IS NULL OR b IN ({domain_sql})",
            f"(SELECT {masked_expr} AS b FROM {relation})",
        )
        assert (
            self.value(
                f"SELECT count(DISTINCT {source_expr}) FILTER ({source_expr} = {masked_expr}) FROM {relation}"
            )
            <= 12 * loads
        )

    def assert_unique(self, expr):
        assert self.value(f"SELECT count(*) - count(DISTINCT {expr}) FROM result") == 0
