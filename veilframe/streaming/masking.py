"""Mask streaming DataFrames.

Mapping tables are stored in the vault, not in streaming state, so batch and streaming jobs share pseudonyms.
Each micro-batch writes its new mappings before any row that uses them, and its rows are stored under the query
ID and batch ID. Retries are therefore idempotent: a batch reuses its mappings and overwrites its own rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veilframe.jobs.releases import require_stable_rules, upsert_batch
from veilframe.operators.lookups import Unmatched
from veilframe.operators.masking import Masker
from veilframe.operators.upserts import UpsertTable
from veilframe.plans.objects import auxiliary_table_name, published_view_name
from veilframe.session import run_concurrently
from veilframe.sources.folders import scratch_scope
from veilframe.sources.store import LOAD, SIDE_TABLE, VIEW, Load, Store
from veilframe.streaming.arrivals import StreamConfig, deduplicate_across_batches

# Writer ID for loads replayed from a quarantine table.
REPLAY = "replay"


def mask_streams(
    masker: Masker,
    streams: Mapping[str, DataFrame],
    release: Store,
    config: StreamConfig,
    dedup_keys: Mapping[str, Sequence[str]] | None = None,
) -> StreamingQuery:
    """Mask one stream per table and append each to its published table, extending the mapping tables as needed.

    All streams run as one query, so a shared mapping table has a single writer, and a child row
    that arrives before its parent gets the same pseudonym that the parent will get.

    `dedup_keys` gives the non-null key columns for each table that may deliver duplicate rows. Rows are
    deduplicated before masking, since newly generated random values would make duplicates look distinct.
    """
    dedup_keys = dedup_keys or {}
    if dedup_keys and masker.vault is None:
        raise ValueError("dropping repeats needs a vault in which to remember the keys")
    struct_cols = {table: f"lane_{index}" for index, table in enumerate(streams)}
    union_df = None
    for table, stream_df in streams.items():
        require_stable_rules(masker, table)
        pruned_df = masker.needed_part(stream_df, table, also=dedup_keys.get(table, ()))
        struct_df = pruned_df.select(F.struct("*").alias(struct_cols[table]))
        union_df = (
            struct_df
            if union_df is None
            else union_df.unionByName(struct_df, allowMissingColumns=True)
        )

    def write_masked_table(table: str, df: DataFrame, load: Load) -> None:
        if table in dedup_keys:
            df = deduplicate_across_batches(
                df,
                dedup_keys[table],
                masker.vault,
                auxiliary_table_name(table, "delivered"),
                load,
            )
        release.creating(VIEW).put_batch(
            published_view_name(table), masker.mask({table: df}, table), load
        )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        tables = {
            table: batch_df.filter(F.col(col).isNotNull()).select(f"{col}.*")
            for table, col in struct_cols.items()
        }
        masker.extend_maps(tables, admit_children=True)
        run_concurrently(
            release.spark,
            lambda table: write_masked_table(table, tables[table], load),
            tables,
        )

    return config.for_each_batch(union_df, process_batch)


def mask_with_fixed_maps(
    masker: Masker,
    table: str,
    stream_df: DataFrame,
    release: Store,
    config: StreamConfig,
) -> StreamingQuery:
    """Mask a stream without modifying any mapping table, quarantining rows that contain unmapped values.

    Those rows are written unmasked to the vault table `quarantine_name(table)`. Call `release_quarantine`
    to publish them once the mapping tables have been extended.
    """
    _require_quarantine_support(masker, table)
    stream_df = masker.needed_part(stream_df, table)
    source_aliases = _passthrough_aliases(stream_df)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        df = masker.mask(
            {table: batch_df},
            table,
            carry=source_aliases,
            count_unmatched="_veil_unmatched",
        )
        is_matched = F.col("_veil_unmatched") == 0
        unmatched_df = (
            df.filter(~is_matched).select(*source_aliases).toDF(*stream_df.columns)
        )
        writes = [
            (
                release.creating(VIEW),
                published_view_name(table),
                df.filter(is_matched).drop("_veil_unmatched", *source_aliases),
            ),
            (masker.vault.creating(SIDE_TABLE), quarantine_name(table), unmatched_df),
        ]
        run_concurrently(
            release.spark, lambda write_args: Store.put_batch(*write_args, load), writes
        )

    return config.for_each_batch(stream_df, process_batch)


@scratch_scope()
def release_quarantine(masker: Masker, table: str, release: Store) -> None:
    """Publish the quarantined rows that are now fully mapped, and remove them from the quarantine table.

    Those rows are first moved atomically to a separate load in the quarantine table. That load is published
    under the same ID and then dropped, so a replay interrupted at any point is completed by the next one.
    Run this only while the stream is idle after a completed batch.
    """
    _require_quarantine_support(masker, table)
    vault = masker.vault
    quarantine = quarantine_name(table)

    def publish_staged_rows() -> None:
        if load := vault.latest_batch(quarantine, REPLAY):
            staged_df = vault.read_with_layout(quarantine).filter(
                F.col(LOAD) == str(load)
            )
            release.creating(VIEW).put_batch(
                published_view_name(table), masker.mask({table: staged_df}, table), load
            )
            vault.drop_partition(quarantine, LOAD, str(load))

    if not vault.exists(quarantine):
        return
    publish_staged_rows()
    quarantine_df = vault.read_with_layout(quarantine)
    last_load = release.latest_batch(published_view_name(table), REPLAY)
    source_aliases = _passthrough_aliases(quarantine_df)
    checked_df = masker.mask(
        {table: quarantine_df},
        table,
        carry=source_aliases,
        count_unmatched="_veil_unmatched",
    )
    checked_df = checked_df.select(*source_aliases, "_veil_unmatched").toDF(
        *quarantine_df.columns, "_veil_unmatched"
    )
    replay_load = Load(REPLAY, last_load.number + 1 if last_load else 0)
    target_load = F.when(F.col("_veil_unmatched") == 0, str(replay_load)).otherwise(
        F.col(LOAD)
    )
    vault.rewrite(
        quarantine, checked_df.withColumn(LOAD, target_load).drop("_veil_unmatched")
    )
    publish_staged_rows()


def mask_into_replica(
    masker: Masker,
    table: str,
    stream_df: DataFrame,
    replica: UpsertTable,
    config: StreamConfig,
) -> StreamingQuery:
    """Mask a stream of row versions and upsert each micro-batch into a replica.

    Versions may be late, duplicated or out of order.
    """
    require_stable_rules(masker, table)
    pruned_df = masker.needed_part(stream_df, table)
    return config.for_each_batch(
        pruned_df,
        lambda batch_df, _load: upsert_batch(masker, table, batch_df, replica),
    )


def quarantine_name(table: str) -> str:
    """Return the name of the vault table that holds the quarantined rows of `table`."""
    return auxiliary_table_name(table, "quarantine")


def _require_quarantine_support(masker: Masker, table: str) -> None:
    require_stable_rules(masker, table)
    if masker.vault is None or masker.unmatched is not Unmatched.NULL:
        raise ValueError(
            "a quarantine needs a masker that has a vault and keeps unmatched rows"
        )


def _passthrough_aliases(df: DataFrame) -> dict[str, str]:
    """Map an internal alias to each column, so its original values can pass through masking unchanged."""
    return {f"_veil_source_{index}": column for index, column in enumerate(df.columns)}
