"""Catalog databases for mapping tables and masked tables, where readers never see a partial write.

Each name is a view over a managed Parquet table. Replacing writes a new backing table and then repoints the
view; appending adds a partition, called a *load*, which the catalog lists only once its files are complete.
Loads of the same generation are compacted as they accumulate, so even a long-lived table has only a few dozen.
Old data is removed with `DROP TABLE` and `DROP PARTITION`; this module never deletes a path directly.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from copy import copy
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from veilframe.functions.columns import sql_literal, named, quoted
from veilframe.sources.folders import contains_files, new_temp_path

# Partition columns hidden by views: the load ID, and an optional column for writer-defined partitioning.
LOAD, FOLDER = "veil_load", "veil_folder"
# Object types created by masking jobs: mapping tables, published tables or views, and private tables such as quarantines.
MAP, VIEW, SIDE_TABLE = "map", "view", "table"
# Number of loads in one generation that triggers compaction into a single load of the next generation.
LOADS_PER_MERGE = 16

_FIRST_LOAD = "0"
_OWNER_PREFIX = "veilframe "


class Load(NamedTuple):
    """Identifies a batch from one writer, such as a streaming query. Only a writer's latest batch may be rewritten."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"batch-{self.writer}-{self.number}"


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs write to a table concurrently and this job's rows are discarded."""


class Store:
    """A Spark catalog database. If missing, it is created at `location`, or in the warehouse directory by default."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self._comment = ""
        if spark.catalog.databaseExists(database):
            return
        path = (
            location
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database.lower()}.db"
        )
        if contains_files(spark, path):
            # Creating an empty database over existing data would silently give every value a new pseudonym.
            raise RuntimeError(
                f"{path} holds data that this catalog does not know; use the metastore that does"
            )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :folder",
            args={"folder": path},
        )

    def creating(self, object_type: str) -> Store:
        """Return a copy of this store that tags the objects it creates with `object_type`, so teardown can find them."""
        tagged_store = copy(self)
        tagged_store._comment = f"COMMENT {sql_literal(_OWNER_PREFIX + object_type)}"
        return tagged_store

    def created(self) -> dict[str, str]:
        """Return the type of each object tagged by `creating`, keyed by lowercase name. Includes incomplete writes."""
        tables = [
            table
            for table in self.spark.catalog.listTables(quoted(self.database))
            if table.description
        ]
        tags = {
            re.sub("__v[0-9a-f]{8}$", "", table.name.lower()): table.description
            for table in tables
        }
        return {
            name: tag.removeprefix(_OWNER_PREFIX)
            for name, tag in tags.items()
            if tag.startswith(_OWNER_PREFIX)
        }

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified SQL identifier for `name`."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def names(self) -> list[str]:
        """Return the sorted names of all permanent views, in lowercase as the catalog stores them."""
        views = self.spark.sql(f"SHOW VIEWS IN {quoted(self.database)}").collect()
        return sorted(view.viewName for view in views if not view.isTemporary)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def read_with_layout(self, name: str) -> DataFrame:
        """Read the visible rows, including the partition columns hidden by the view."""
        df = self.read(self._existing_table(name))
        return (
            df.filter(_visible_partitions_filter(self._hidden_loads(name)))
            if LOAD in df.columns
            else df
        )

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (LOAD,)
    ) -> None:
        """Overwrite the table's data and schema with `df`, which may be derived from the current data."""
        table = self.stage(name, df, partition_by)
        self.define_view(name, self._query_over(table, df.columns), keep=table)

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (LOAD,)
    ) -> str:
        """Write a staging table that no view exposes yet and return its name. This is the first step of `replace`.

        The table is registered before it is written, so data left by an interrupted run is found
        and dropped by the next `replace` or `drop`.
        """
        table = f"{name.lower()}__v{uuid.uuid4().hex[:8]}"
        is_single_load = LOAD in partition_by and LOAD not in df.columns
        schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        ).toNullable()
        columns_ddl = schema.toDDL() + (f", {LOAD} string" if is_single_load else "")
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} ({columns_ddl}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {partition_clause} {self._comment}"
        )
        if is_single_load and len(partition_by) == 1:
            # A static partition insert stops Spark from sorting the whole table by the partition column.
            target = f"{self.qualified(table)} PARTITION ({LOAD} = '{_FIRST_LOAD}')"
            df.sparkSession.sql(f"INSERT INTO {target} SELECT * FROM {{rows}}", rows=df)
        else:
            self._insert(
                table, df, _FIRST_LOAD if is_single_load else None, overwrite=False
            )
        return table

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append `df` as a single load."""
        self.extend(name, lambda _existing_df: df, partition_by)

    def extend(
        self,
        name: str,
        build_new_rows: Callable[[DataFrame | None], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append one load built by `build_new_rows`, which receives the current data, or None for a new table.

        If another writer appends concurrently, the two loads may contain duplicate rows. This load is then
        rolled back and `ConcurrentWriteError` is raised; it is safe to retry.
        """
        table = self._current_table(name)
        if table is None:
            self._create(name, build_new_rows(None), [LOAD, *partition_by])
            return
        existing_loads = self._compact(name, table)
        new_load = _new_load_id(0)
        self._insert(table, build_new_rows(self.read(name)), new_load)
        added_loads = self._loads(table) - existing_loads
        if new_load in added_loads and len(added_loads) > 1:
            self.drop_partition(name, LOAD, new_load)
            raise ConcurrentWriteError(
                f"another writer added to {self.qualified(name)}"
            )

    def put_batch(
        self, name: str, df: DataFrame, load: Load, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a load idempotently. A retry overwrites it and preserves other writers' loads."""
        table = self._current_table(name)
        if table is None:
            self._create(
                name, df.withColumn(LOAD, F.lit(str(load))), [LOAD, *partition_by]
            )
            return
        if str(load) in self._compact(name, table):
            self.drop_partition(name, LOAD, str(load))
        self._insert(table, df, str(load))

    def latest_batch(self, name: str, writer: str) -> Load | None:
        """Return the writer's latest non-empty load, if any."""
        table = self._current_table(name)
        return _latest_batches(self._loads(table)).get(writer) if table else None

    def rewrite(self, name: str, df: DataFrame) -> None:
        """Overwrite the table, preserving its partitioning. `df` becomes a single load unless it has a `LOAD` column."""
        columns = self.spark.catalog.listColumns(
            self.qualified(self._existing_table(name))
        )
        self.replace(
            name, df, [column.name for column in columns if column.isPartition]
        )

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._insert(self._existing_table(name), df)

    def drop_partition(self, name: str, column: str, value: object) -> None:
        """Drop the partition where `column` equals `value`, if it exists."""
        table = self.qualified(self._existing_table(name))
        partition_spec = f"PARTITION ({quoted(column)} = :value)"
        self.spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {partition_spec}",
            args={"value": value},
        )

    def define_view(self, name: str, query: str, keep: str | None = None) -> None:
        """Create a view, or alter it in place so that it stays available to readers.

        All backing tables for `name` except `keep` are dropped.
        """
        if self.exists(name):
            self.spark.sql(f"ALTER VIEW {self.qualified(name)} AS {query}")
        else:
            self.spark.sql(
                f"CREATE VIEW {self.qualified(name)} {self._comment} AS {query}"
            )
        self._drop_tables(name, keep)

    def drop(self, name: str) -> None:
        """Drop the view and its backing tables, if they exist."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(name)}")
        self._drop_tables(name)

    def _create(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        table = self.stage(name, df, partition_by)
        if self.exists(name):
            raise ConcurrentWriteError(f"another writer created {self.qualified(name)}")
        query = self._query_over(table, df.columns)
        self.spark.sql(f"CREATE VIEW {self.qualified(name)} {self._comment} AS {query}")
        self._drop_tables(name, keep=table)

    def _query_over(
        self, table: str, columns: Sequence[str], hidden_loads: Collection[str] = ()
    ) -> str:
        select_list = ", ".join(
            quoted(column) for column in columns if column not in (LOAD, FOLDER)
        )
        where_clause = (
            f" WHERE {_visible_partitions_filter(hidden_loads)}"
            if LOAD in self.read(table).columns
            else ""
        )
        return f"SELECT {select_list} FROM {self.qualified(table)}{where_clause}"

    def _insert(
        self, table: str, df: DataFrame, load: str | None = None, overwrite: bool = True
    ) -> None:
        df = df.withColumn(LOAD, F.lit(load)) if load else df
        columns = self.read(table).columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(
                f"{self.qualified(table)} has the columns {columns}, not {df.columns}"
            )
        df.select(*map(named, columns)).write.insertInto(
            self.qualified(table), overwrite
        )
        # Micro-batches are written by a separate session, which refreshes only its own cached file listings.
        self.spark.catalog.refreshTable(self.qualified(table))

    def _compact(self, name: str, table: str) -> set[str]:
        """Compact each full generation of loads and return the remaining load IDs.

        The view excludes a compacted load until it is fully written, then excludes its source loads instead.
        Any hidden loads already present were left by a run interrupted between these steps.
        """
        loads = self._loads(table)
        if len(loads) < LOADS_PER_MERGE:
            return loads
        columns = self.read(name).columns
        hidden_loads = self._hidden_loads(name)
        for generation in count():
            for load in loads & hidden_loads:
                self.drop_partition(name, LOAD, load)
            loads = self._loads(table)
            finalized_loads = loads - set(map(str, _latest_batches(loads).values()))
            hidden_loads = {
                load
                for load in finalized_loads
                if _compaction_generation(load) == generation
            }
            if len(hidden_loads) < LOADS_PER_MERGE:
                return loads
            compacted_load = _new_load_id(generation + 1)
            self.define_view(
                name, self._query_over(table, columns, [compacted_load]), keep=table
            )
            self._insert(
                table,
                self.read(table).filter(F.col(LOAD).isin(*hidden_loads)).drop(LOAD),
                compacted_load,
            )
            self.define_view(
                name, self._query_over(table, columns, hidden_loads), keep=table
            )

    def _definition(self, name: str) -> str:
        return self.spark.sql(f"SHOW CREATE TABLE {self.qualified(name)}").first()[0]

    def _hidden_loads(self, name: str) -> set[str]:
        return set(re.findall(rf"{LOAD} != '([\w-]+)'", self._definition(name)))

    def _tables(self, name: str) -> list[str]:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"{name!r} may hold only letters, digits and underscores")
        candidates = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.database)} LIKE '{name}__v*'"
        ).collect()
        return [
            row.tableName
            for row in candidates
            if re.fullmatch(name.lower() + "__v[0-9a-f]{8}", row.tableName)
        ]

    def _current_table(self, name: str) -> str | None:
        tables = self._tables(name) if self.exists(name) else []
        if len(tables) > 1:
            definition = self._definition(name)
            tables = [table for table in tables if table in definition]
        return tables[0] if tables else None

    def _existing_table(self, name: str) -> str:
        table = self._current_table(name)
        if table is None:
            raise LookupError(f"{self.qualified(name)} does not exist")
        return table

    def _loads(self, table: str) -> set[str]:
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        return {re.match(f"{LOAD}=([^/]+)", row.partition)[1] for row in partitions}

    def _drop_tables(self, name: str, keep: str | None = None) -> None:
        for table in self._tables(name):
            if table != keep:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)} PURGE")


def _visible_partitions_filter(hidden_loads: Collection[str]) -> str:
    """Build a SQL predicate that excludes `hidden_loads`.

    A predicate is returned even if no loads are hidden, because Spark estimates a table's size
    from its files only when there is a partition filter.
    """
    return " AND ".join(f"{LOAD} != '{load}'" for load in sorted(hidden_loads) or [""])


def _new_load_id(generation: int) -> str:
    return f"load-{generation}-{uuid.uuid4().hex[:12]}"


def _compaction_generation(load: str) -> int | None:
    """Return the number of times a load's rows have been compacted.

    Return None for the initial load, which often holds most of the table and is never compacted.
    """
    if load == _FIRST_LOAD:
        return None
    return int(load.split("-")[1]) if load.startswith("load-") else 0


def _latest_batches(loads: Collection[str]) -> dict[str, Load]:
    matches = filter(None, (re.fullmatch(r"batch-(.+)-(\d+)", load) for load in loads))
    return {
        batch.writer: batch
        for batch in sorted(Load(match[1], int(match[2])) for match in matches)
    }


@dataclass(frozen=True)
class Site:
    """The two databases of a masking job.

    The vault holds mapping tables, quarantined rows and the journal. It contains original values and must
    stay private. The release database holds only masked tables and is shared with recipients.
    """

    vault: Store
    release: Store

    @classmethod
    def open(cls, spark: SparkSession, name: str, location: str | None = None) -> Site:
        """Open or create the databases `<name>_vault` and `<name>_release`."""
        vault = Store(spark, f"{name}_vault", location and f"{location}/vault")
        return cls(
            vault, Store(spark, f"{name}_release", location and f"{location}/release")
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Site:
        """Create an empty, uniquely named site in the session's shared directory."""
        return cls.open(
            spark, f"veilframe_{uuid.uuid4().hex[:12]}", new_temp_path(spark, "site")
        )
