"""Monitor a stream for keys missing from a mapping table, to show when the table must be extended."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from veilframe.functions.columns import named
from veilframe.operators.lookups import prefilter_by_keys
from veilframe.sources.store import SIDE_TABLE, Load, Store
from veilframe.streaming.arrivals import StreamConfig


def monitor_unmapped(
    stream_df: DataFrame,
    column: str,
    day_expr: Column,
    vault: Store,
    map_name: str,
    report_table: str,
    config: StreamConfig,
) -> StreamingQuery:
    """Maintain daily metrics on unmapped keys in the vault's `report_table`.

    The report's columns are (event_day, row_count, null_rows, unmapped_rows, unmapped_values).

    Each micro-batch writes its counts per day and unmapped key to a ledger table partitioned by month, and the
    affected days are re-aggregated from that table. Distinct counts therefore stay exact for arbitrarily late
    data, no streaming state accumulates, and batch retries are idempotent.
    """
    vault, ledger_table = vault.creating(SIDE_TABLE), f"{report_table}_ledger"
    event_day = F.col("event_day")
    key = F.col("key")
    row_count = F.col("count")

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        counts_df = batch_df.groupBy(event_day, key).count()
        mapped_keys_df = vault.read(map_name).select(
            F.col("fromvalue").alias("key"), F.lit(True).alias("mapped")
        )
        joined_df = counts_df.join(
            prefilter_by_keys(mapped_keys_df, batch_df.select(key).distinct()),
            "key",
            "left",
        )
        unmapped_key = F.when(F.col("mapped").isNull(), key)
        month = F.trunc(event_day, "month").alias("month")
        grouped = joined_df.groupBy(
            month,
            event_day,
            key.isNull().alias("is_null"),
            unmapped_key.alias("unmapped"),
        )
        vault.put_batch(
            ledger_table, grouped.agg(F.sum(row_count).alias("count")), load, ["month"]
        )

        affected_days = [
            row.event_day
            for row in batch_df.select(event_day).dropna().distinct().collect()
        ]
        is_affected_day = _is_null_or_in("event_day", affected_days)
        metrics_df = (
            vault.read(ledger_table)
            .filter(
                is_affected_day
                & _is_null_or_in("month", {day.replace(day=1) for day in affected_days})
            )
            .groupBy(event_day)
            .agg(
                F.sum(row_count).alias("row_count"),
                F.sum(F.when(F.col("is_null"), row_count).otherwise(0)).alias(
                    "null_rows"
                ),
                F.sum(
                    F.when(F.col("unmapped").isNotNull(), row_count).otherwise(0)
                ).alias("unmapped_rows"),
                F.count_distinct("unmapped").alias("unmapped_values"),
            )
        )
        if vault.exists(report_table):
            metrics_df = metrics_df.union(
                vault.read(report_table).filter(~is_affected_day.eqNullSafe(True))
            )
        vault.replace(report_table, metrics_df)

    return config.for_each_batch(
        stream_df.select(day_expr.alias("event_day"), named(column).alias("key")),
        process_batch,
    )


def _is_null_or_in(column: str, days: Iterable[date]) -> Column:
    date_literals = ", ".join(["NULL", *[f"DATE'{day}'" for day in days]])
    return F.expr(f"{column} IS NULL OR {column} IN ({date_literals})")
