"""Pack training examples into sequences using vector bin packing.

A sequence is a bin with three capacities: tokens, segments and loss tokens. The dot-product heuristic
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) fills one bin at a time, always choosing the piece
whose demand vector best aligns with the remaining capacity, so no dimension is exhausted long before the others.

The pipeline is `documents_as_examples` or `conversations_as_examples`, followed by `tokenize_and_split_examples`,
`pack` and `assemble_sequences`.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from veilframe.llm.staging import stored
from veilframe.llm.tokenizing import ID_TYPE, TokenizerFile
from veilframe.llm.workers import (
    to_binary_array,
    map_slices,
    lengths_to_offsets,
    ship_library,
)

_PIECE_SCHEMA = "example_id long, start long, length long, loss_tokens long, example_tokens long, ids binary, loss_mask binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single packed sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be positive: {self}")


def documents_as_examples(docs: DataFrame) -> DataFrame:
    """Convert each (doc_id, text) row to an example with loss on every token. Null text is treated as empty."""
    part = F.struct("text", F.lit(True).alias("bears_loss"))
    return docs.select(
        F.col("doc_id").alias("example_id"), F.array(part).alias("parts")
    )


def conversations_as_examples(
    turns: DataFrame, loss_role: str = "assistant", max_turns: int = 512
) -> DataFrame:
    """Group (conv_id, turn, role, text) rows into one example per conversation, with loss only on `loss_role` turns.

    A new example starts every `max_turns` turn numbers to bound the size of each group. Duplicate rows are
    dropped, and a row with a null conv_id or turn becomes its own example.
    """
    has_null_key = F.col("conv_id").isNull() | F.col("turn").isNull()
    turn_bucket = F.when(has_null_key, F.xxhash64("turn", "role", "text")).otherwise(
        F.floor(F.col("turn") / max_turns)
    )
    part = F.struct(
        "turn", "role", "text", F.col("role").eqNullSafe(loss_role).alias("bears_loss")
    )
    return (
        turns.select("conv_id", "turn", "role", "text")
        .groupBy(F.col("conv_id").alias("example_id"), turn_bucket.alias("stretch"))
        .agg(F.sort_array(F.collect_set(part)).alias("parts"))
        .drop("stretch")
    )


def tokenize_and_split_examples(
    examples: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize (example_id, parts) rows, appending `end_id` to each part, and split only examples that exceed a limit.

    Returns one row per piece: example_id, start (token offset within the example), length, loss_tokens,
    example_tokens, ids (little-endian 32-bit) and loss_mask (one byte per token). Every token belongs to exactly
    one piece. Null and duplicate example ids are passed through unchanged.
    """

    def tokenize_and_split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = batch["parts"].flatten()
        token_ids, part_offsets = tokenizer.encode(parts.field("text"), end_id)
        has_loss = (
            parts.field("bears_loss").fill_null(False).to_numpy(zero_copy_only=False)
        )
        loss_mask = np.repeat(has_loss.astype(np.uint8), np.diff(part_offsets))
        example_offsets = part_offsets[
            lengths_to_offsets(batch["parts"].value_lengths().fill_null(0).to_numpy())
        ]
        loss_prefix_sums = lengths_to_offsets(loss_mask)
        split_points = _find_split_points(example_offsets, loss_prefix_sums, limits)
        example_indices = (
            np.searchsorted(example_offsets, split_points[:-1], "right") - 1
        )
        return pa.record_batch(
            {
                "example_id": batch["example_id"].take(example_indices),
                "start": split_points[:-1] - example_offsets[example_indices],
                "length": np.diff(split_points),
                "loss_tokens": np.diff(loss_prefix_sums[split_points]),
                "example_tokens": np.diff(example_offsets)[example_indices],
                "ids": to_binary_array(token_ids, split_points),
                "loss_mask": to_binary_array(loss_mask, split_points),
            }
        )

    return map_slices(
        examples.select(F.col("example_id").cast("long"), "parts"),
        tokenize_and_split_batch,
        _PIECE_SCHEMA,
    )


def pack(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 4096
) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have `length` and `loss_tokens`. Other columns are preserved.

    Pieces are hash-partitioned evenly into pools of about `pool_size`, regardless of source or content, and each
    pool is packed independently. Every row, including duplicates, is assigned once; equal pieces are packed in
    input order. The job fails if a single piece exceeds a limit or has a null size.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    row_id = F.monotonically_increasing_id().alias("serial")
    indexed = stored(pieces.select(F.struct("*").alias("piece"), row_id))
    n_pools = max(1, math.ceil(indexed.count() / pool_size))

    def pack_pool(table: pa.Table) -> pa.Table:
        pool_pieces = table.sort_by("serial")["piece"].combine_chunks()
        demands = np.stack(
            [
                pool_pieces.field("length"),
                np.ones(len(table)),
                pool_pieces.field("loss_tokens"),
            ]
        )
        bins, offsets = bin_pack_by_dot_product(
            demands, np.array(astuple(limits), float)
        )
        return pa.table(
            {
                "piece": pool_pieces,
                "sequence_id": bins * n_pools + table["pool"][0].as_py(),
                "offset": offsets,
            }
        )

    ship_library(spark)
    pooled = indexed.withColumn("pool", F.pmod(F.xxhash64("serial"), F.lit(n_pools)))
    schema = (
        StructType([indexed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    # Packing is far more expensive than a pool's size in bytes suggests, so set the partition count explicitly.
    n_partitions = max(
        n_pools // 32, min(n_pools, 2 * spark.sparkContext.defaultParallelism)
    )
    packed = (
        pooled.repartition(n_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence: sequence_id, padded ids and loss_mask, and the example_ids and lengths of its pieces."""

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        concatenated = F.aggregate(
            F.col("pieces")[field], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return F.rpad(
            concatenated, limits.tokens * len(pad_bytes), F.lit(pad_bytes)
        ).alias(field)

    piece = F.struct("offset", "example_id", "length", "ids", "loss_mask")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        concat_and_pad("ids", np.array(pad_id, ID_TYPE).tobytes()),
        concat_and_pad("loss_mask", b"\0"),
        F.col("pieces.example_id").alias("example_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def bin_pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index of each column of `demands` and its offset along the bin's first dimension."""
    if not (demands <= capacity[:, None]).all():
        raise ValueError(
            "a piece has no size or exceeds the limits; cut it under the same limits first"
        )
    # Sort by length so the pieces short enough to fit form a prefix that can be sliced without copying.
    order = np.argsort(demands[0], kind="stable")
    demands = np.ascontiguousarray(demands[:, order], float)
    normalized = demands / capacity[:, None]
    # Weight each dimension by its mean demand across the pool, so scarcer dimensions count more.
    weighted = normalized * normalized.mean(axis=1, keepdims=True)
    bins, offsets = np.full((2, len(order)), -1, np.int64)
    is_unassigned = np.ones(len(order), bool)
    bin_idx = 0
    while is_unassigned.any():
        remaining, fits = capacity.copy(), is_unassigned
        while fits.any():
            best = np.where(
                fits, (remaining / capacity) @ weighted[:, : len(fits)], -1
            ).argmax()
            bins[order[best]], offsets[order[best]], is_unassigned[best] = (
                bin_idx,
                capacity[0] - remaining[0],
                False,
            )
            remaining -= demands[:, best]
            cutoff = demands[0].searchsorted(remaining[0], "right")
            fits = is_unassigned[:cutoff] & (
                demands[1:, :cutoff] <= remaining[1:, None]
            ).all(axis=0)
        bin_idx += 1
    return bins, offsets


def _find_split_points(
    example_offsets: np.ndarray, loss_prefix_sums: np.ndarray, limits: SequenceLimits
) -> np.ndarray:
    """Return the example boundaries plus the split points that make each piece as long as the limits allow."""
    split_points = [0]
    for end in example_offsets[1:].tolist():
        while (start := split_points[-1]) < end:
            loss_limit_end = (
                int(
                    loss_prefix_sums.searchsorted(
                        loss_prefix_sums[start] + limits.loss_tokens, "right"
                    )
                )
                - 1
            )
            split_points.append(min(end, start + limits.tokens, loss_limit_end))
    return np.array(split_points, np.int64)
