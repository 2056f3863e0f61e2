"""Read incoming files as a stream, start streaming queries, and deduplicate rows across micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType, StructType

from veilframe.functions.columns import named
from veilframe.operators.lookups import prefilter_by_keys
from veilframe.sources.folders import scratch_scope
from veilframe.sources.store import LOAD, SIDE_TABLE, Load, Store


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory with the given schema, at most `files_per_batch` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as "1 minute", the query runs until stopped. Without one, it processes
    the available data and then terminates. A new checkpoint starts a new query, which leaves existing
    output unchanged and appends whatever its source delivers.
    """

    checkpoint: str
    interval: str | None = None

    def for_each_batch(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, Load], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its `Load` to `process_batch`.

        The last batch may be reprocessed after a restart.
        """

        @scratch_scope()
        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            try:
                process_batch(
                    batch_df.persist(), Load(query_id.replace("-", ""), batch_id)
                )
            finally:
                batch_df.unpersist()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
        return writer.foreachBatch(process_cached_batch).start()


def deduplicate_across_batches(
    df: DataFrame, keys: Sequence[str], vault: Store, keys_table: str, load: Load
) -> DataFrame:
    """Return one row per key not seen in an earlier batch, recording the new keys in the vault's `keys_table`.

    Duplicates may arrive arbitrarily late, so no watermark could bound the streaming state, and
    stateful deduplication would shuffle all copies of a row to one task. With an integer leading key, only
    the files of `keys_table` in the batch's key range are read, which are few if IDs increase over time.
    """
    new_keys_df = df.select(*map(named, keys)).distinct()
    if vault.exists(keys_table):
        seen_df = vault.read_with_layout(keys_table).filter(F.col(LOAD) != str(load))
        if isinstance(df.schema[keys[0]].dataType, IntegralType):
            leading_key = named(keys[0])
            seen_df = seen_df.filter(
                leading_key.between(
                    *df.agg(F.min(leading_key), F.max(leading_key)).first()
                )
            )
        new_keys_df = new_keys_df.join(
            prefilter_by_keys(seen_df, new_keys_df), list(keys), "left_anti"
        )
    vault.creating(SIDE_TABLE).put_batch(keys_table, new_keys_df, load)
    inserted_keys_df = vault.read_with_layout(keys_table).filter(
        F.col(LOAD) == str(load)
    )
    return df.dropDuplicates(list(keys)).join(inserted_keys_df, list(keys), "left_semi")
