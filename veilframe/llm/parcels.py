"""A batched, multi-hop shuffle that co-locates equal keys when a corpus has one key per word.

As Spark rows, these keys would take several times their own size. Each slice of texts therefore pre-aggregates
its duplicate keys and emits one entry per distinct key, batched into one compressed block (a parcel) per hash
bucket. Partial results (findings) from slices and buckets are also shuffled in parcels, then merged with the other
findings for the same text. A large corpus needs several shuffle hops, each of which combines duplicate keys. This
bounds skew: however many texts contain a key, a task receives at most a small multiple of `_MAX_FAN_OUT` copies.

Entries and findings are stored in int64 matrices with one record per column. The first row holds the keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from veilframe.llm.workers import map_slices

Step = Callable[[np.ndarray], np.ndarray]

# Each bucket receives the keys from this much text, which bounds the memory of the task that matches them.
_TEXT_BYTES_PER_BUCKET = 10 << 20
# Maximum number of parcels a task fills, so that each holds roughly 50 entries or more.
_MAX_FAN_OUT = 8192
# Multiplying by a large odd constant distributes patterned keys, such as ids, across buckets.
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_PARCEL_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "is_finding": pa.bool_(),
        "width": pa.int64(),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class _ShuffleRoute:
    """A multi-hop shuffle plan. A bucket id has `hops` digits in base `fan_out`, and each shuffle resolves one digit."""

    fan_out: int
    hops: int
    key_bits: int

    @classmethod
    def to(cls, n_buckets: int, key_bits: int) -> _ShuffleRoute:
        hops = max(1, math.ceil(math.log(n_buckets, _MAX_FAN_OUT)))
        return cls(math.ceil(n_buckets ** (1 / hops)), hops, key_bits)

    def parcels(
        self, matrix: np.ndarray, is_finding: bool, source_bucket: int, hop: int = 0
    ) -> pa.RecordBatch:
        """Partition records into parcels. The target is `source_bucket` with this hop's digit taken from the key's hash."""
        stride = self.fan_out**hop
        hashes = (matrix[0].view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(24)).view(
            np.int64
        )
        digits = (hashes // stride % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        partitions = np.split(order, np.flatnonzero(run_starts(digits[order])))[1:]
        buckets = [
            source_bucket
            + (int(digits[indices[0]]) - source_bucket // stride % self.fan_out)
            * stride
            for indices in partitions
        ]
        key_bits = 64 if is_finding or hop < self.hops - 1 else self.key_bits
        payloads = [
            _compress_matrix(matrix[:, indices], key_bits) for indices in partitions
        ]
        return pa.record_batch(
            [
                buckets,
                [is_finding] * len(partitions),
                [*map(len, partitions)],
                payloads,
            ],
            _PARCEL_SCHEMA,
        )

    def deliver(
        self, parcels: DataFrame, match: Step, merge: Step, hop: int = 1
    ) -> GroupedData:
        """Shuffle parcels through the remaining hops, partially aggregating at each one, and group them by bucket."""

        def combine_and_forward(table: pa.Table) -> pa.Table:
            source_bucket = table["bucket"][0].as_py()
            kinds = table["is_finding"].unique().to_pylist()
            output_batches = []
            all_findings = (
                [_unpack_parcels(table, is_finding=True)] if True in kinds else []
            )
            if False in kinds:
                entries, findings = _deduplicate_and_match(
                    _unpack_parcels(table, is_finding=False), match
                )
                output_batches.append(self.parcels(entries, False, source_bucket, hop))
                all_findings.append(findings)
            return pa.Table.from_batches(
                [
                    *output_batches,
                    self.parcels(
                        merge(np.hstack(all_findings)), True, source_bucket, hop
                    ),
                ]
            )

        grouped = parcels.groupBy("bucket")
        if hop == self.hops:
            return grouped
        return self.deliver(
            grouped.applyInArrow(combine_and_forward, parcels.schema),
            match,
            merge,
            hop + 1,
        )


def match_keys(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    match: Step,
    merge: Step,
    columns: Sequence[str],
    key_bits: int,
) -> DataFrame:
    """Match equal keys across texts and return the merged findings as a DataFrame with the given columns.

    Args:
        texts: rows with a `text` column, read directly from files so that a retried task produces the same slices.
        extract: returns the entries and findings for one slice.
        match: returns the findings for a bucket's entries with duplicate keys.
            The smallest entry per key then represents that key in any later hop.
        merge: combines findings that share a key, preserving their layout so the output can be merged again.
        key_bits: number of key bits shuffled per entry. Buckets are assigned using the full key and hold about
            two million entries each, so the key collision rate is 2^(21 - key_bits) regardless of corpus size.
    """
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(total_bytes / _TEXT_BYTES_PER_BUCKET),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    route = _ShuffleRoute.to(n_buckets, key_bits)

    def partition_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        entries, findings = extract(batch)
        source_bucket = int(entries.sum()) % route.fan_out**route.hops
        return pa.concat_batches(
            [
                route.parcels(entries, False, source_bucket),
                route.parcels(findings, True, source_bucket),
            ]
        )

    def match_bucket(table: pa.Table) -> pa.Table:
        kinds = table["is_finding"].unique().to_pylist()
        all_findings = [
            (
                _unpack_parcels(table, kind)
                if kind
                else match(_select_duplicate_key_entries(_unpack_parcels(table, kind)))
            )
            for kind in kinds
        ]
        return pa.Table.from_batches(
            [route.parcels(np.hstack(all_findings), True, table["bucket"][0].as_py())]
        )

    def merge_bucket(table: pa.Table) -> pa.Table:
        return pa.table(
            list(merge(_unpack_parcels(table, is_finding=True))), names=list(columns)
        )

    schema = from_arrow_schema(_PARCEL_SCHEMA)
    findings = route.deliver(
        map_slices(texts, partition_slice, schema), match, merge
    ).applyInArrow(match_bucket, schema)
    return route.deliver(findings, match, merge).applyInArrow(
        merge_bucket, ", ".join(f"{name} long" for name in columns)
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values, or matrix columns, that differ from their predecessor."""
    values = np.atleast_2d(values)
    starts = np.ones(values.shape[1], bool)
    starts[1:] = (values[:, 1:] != values[:, :-1]).any(axis=0)
    return starts


def is_unique(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur exactly once."""
    starts = run_starts(sorted_values)
    return starts & np.roll(starts, -1)


def distinct_columns(matrix: np.ndarray) -> np.ndarray:
    """Return the distinct columns of a matrix in lexicographic order."""
    sorted_matrix = matrix[:, np.lexsort(matrix[::-1])]
    return sorted_matrix[:, run_starts(sorted_matrix)]


def _compress_matrix(matrix: np.ndarray, key_bits: int) -> bytes:
    """XOR-delta encode each row, split it into byte planes and compress. Apart from the keys, the deltas are mostly zero."""
    deltas = np.array(matrix, order="C")
    deltas[0] = deltas[0].view(np.uint64) & np.uint64(2**key_bits - 1)
    deltas[:, 1:] ^= deltas[:, :-1].copy()
    return zstandard.compress(
        deltas.view(np.uint8).reshape(len(matrix), -1, 8).transpose(0, 2, 1).tobytes(),
        1,
    )


def _decompress_matrix(content: bytes, width: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(
        -1, 8, width
    )
    return np.bitwise_xor.accumulate(
        byte_planes.transpose(0, 2, 1).copy().view(np.int64)[:, :, 0], axis=1
    )


def _unpack_parcels(parcels: pa.Table, is_finding: bool) -> np.ndarray:
    parcels = parcels.filter(pc.field("is_finding") == is_finding)
    return np.hstack(
        [
            *map(
                _decompress_matrix,
                parcels["content"].to_pylist(),
                parcels["width"].to_pylist(),
            )
        ]
    )


def _deduplicate_and_match(
    entries: np.ndarray, match: Step
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest entry per key and the findings for duplicate keys. Unique keys keep their order to compress well."""
    order = np.argsort(entries[0])
    has_unique_key = is_unique(entries[0, order])
    duplicates = distinct_columns(entries[:, order[~has_unique_key]])
    return np.hstack(
        [
            entries[:, np.sort(order[has_unique_key])],
            duplicates[:, run_starts(duplicates[0])],
        ]
    ), match(duplicates)


def _select_duplicate_key_entries(entries: np.ndarray) -> np.ndarray:
    order = np.argsort(entries[0])
    return entries[:, order[~is_unique(entries[0, order])]]
