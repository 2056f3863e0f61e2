"""A merge-on-read table that holds the latest version of each key.

Masked keys are randomly distributed, so a batch touches every file of the table, and rewriting it
for each batch would cost as much as a full load. A merge therefore only appends the rows that are
new or supersede compacted ones to a log in the vault, and the published view exposes the log's
current rows. Once the appended rows reach a size threshold, the log is compacted again. Compaction
does not change the data that consumers see.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named, quoted
from veilframe.operators.lookups import prefilter_by_keys
from veilframe.operators.sizing import estimate_size_in_bytes
from veilframe.sources.store import SIDE_TABLE, VIEW, Site

_COMPACTED = "veil_settled"


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest version for each key.

    Unlike a window function, this partially aggregates hot keys before the shuffle.
    """
    row_struct = F.struct(*map(named, df.columns))
    # Inside a struct, a null version ranks lowest instead of being skipped.
    latest_row = F.max_by(row_struct, F.struct(named(version_column)))
    return (
        df.groupBy(*map(named, key_columns))
        .agg(latest_row.alias("_veil_best"))
        .select("_veil_best.*")
    )


@dataclass(frozen=True)
class UpsertTable:
    """The published table `name`, deduplicated on `keys` by keeping the highest `version` ever merged.

    `settle_at` is the ratio of appended to compacted data size above which the log is compacted.
    """

    site: Site
    name: str
    keys: Sequence[str]
    version: str
    settle_at: float = 1.0

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert rows with a new key or a higher version. Duplicate, stale and replayed rows have no effect."""
        vault = self.site.vault.creating(SIDE_TABLE)
        latest_df = get_latest_records(batch_df, self.keys, self.version)
        is_published = self.site.release.exists(self.name)
        if is_published and not vault.exists(self._versions):
            raise ValueError(
                f"{self.name} was not published by merges; withdraw it and merge its rows instead"
            )

        def get_rows_to_append(log_df: DataFrame | None) -> DataFrame:
            changes_df = (
                latest_df
                if log_df is None
                else self._beating(latest_df, log_df.filter(F.col(_COMPACTED) == 1))
            )
            return changes_df.withColumn(_COMPACTED, F.lit(int(log_df is None)))

        vault.extend(self._versions, get_rows_to_append, [_COMPACTED])
        if not is_published:
            self.site.release.creating(VIEW).define_view(
                self.name, self._current_rows(batch_df.columns)
            )
        log_df = vault.read(self._versions)
        appended_bytes, compacted_bytes = (
            estimate_size_in_bytes(log_df.filter(F.col(_COMPACTED) == flag))
            for flag in (0, 1)
        )
        if appended_bytes > compacted_bytes * self.settle_at:
            self.settle()

    def settle(self) -> None:
        """Compact the log to its current rows, which also deletes superseded rows from the vault."""
        self.site.vault.rewrite(
            self._versions, self.read().withColumn(_COMPACTED, F.lit(1))
        )

    def read(self) -> DataFrame:
        return self.site.release.read(self.name)

    def drop(self) -> None:
        self.site.release.drop(self.name)
        self.site.vault.drop(self._versions)

    @property
    def _versions(self) -> str:
        return f"{self.name}_versions"

    def _beating(self, incoming_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
        """Return incoming rows with a new key or a higher version. Reads only keys and versions from `compacted_df`."""
        key = F.struct(*map(named, self.keys))
        version = F.struct(named(self.version))
        existing_df = compacted_df.select(
            key.alias("_veil_key"), version.alias("_veil_version")
        )
        existing_df = prefilter_by_keys(
            existing_df, incoming_df.select(key.alias("_veil_key"))
        )
        return incoming_df.join(
            existing_df,
            (key == F.col("_veil_key")) & (version <= F.col("_veil_version")),
            "left_anti",
        )

    def _current_rows(self, columns: Sequence[str]) -> str:
        """Build the view SQL that selects the current row for each key.

        An appended row always supersedes the compacted row with the same key, so compacted rows are
        scanned once and need no version comparison.
        """
        columns_sql = ", ".join(map(quoted, columns))
        keys_sql = ", ".join(map(quoted, self.keys))
        join_condition = " AND ".join(
            f"settled.{key} <=> appended.{key}" for key in map(quoted, self.keys)
        )
        log_table = self.site.vault.qualified(self._versions)
        return f"""
            WITH settled AS (SELECT {columns_sql} FROM {log_table} WHERE {_COMPACTED} = 1),
            appended AS (SELECT {columns_sql} FROM {log_table} WHERE {_COMPACTED} = 0),
            winners AS (
                SELECT max_by(struct({columns_sql}), struct({quoted(self.version)})) AS best FROM appended GROUP BY {keys_sql}
            )
            SELECT {columns_sql} FROM settled LEFT ANTI JOIN appended ON {join_condition}
            UNION ALL
            SELECT best.* FROM winners
        """
