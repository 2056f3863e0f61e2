"""A Bloom filter cascade for exact membership tests over known sets of members and non-members.

The first level contains the members. Each subsequent level contains the previous level's false positives, so
levels alternate between members and non-members until one has no false positives. A key is a member if the first
level that rejects it is a non-member level (Larisch et al., "CRLite", 2017). Results are unreliable for keys
outside both sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.staging import stored
from veilframe.llm.workers import flatten_bytes, map_slices
from veilframe.sources.folders import scratch_scope

# A rate of 1/2 would minimize the cascade size. This uses more bits but needs a quarter as many levels and jobs.
_LATER_LEVEL_FALSE_POSITIVE_RATE = 1 / 16
_MAX_LEVELS = 32
# The multipliers of the SplitMix64 mixer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def fingerprints(keys: Column) -> Column:
    """Concatenate the first 128 bits of the SHA-256 hash of each string in an array."""
    return F.unhex(
        F.array_join(
            F.transform(keys, lambda key: F.substring(F.sha2(key, 256), 1, 32)), ""
        )
    )


def fingerprint_matrix(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column of `fingerprints` as an (n, 2) uint64 matrix, along with each value's row offset."""
    data, offsets = flatten_bytes(packed)
    return data.view(np.uint64).reshape(-1, 2), offsets // 16


@dataclass(frozen=True, eq=False)
class BloomCascade:
    """A sequence of Bloom filters, each stored as (bit array of 64-bit words, number of hash functions)."""

    levels: tuple[tuple[np.ndarray, int], ...]

    @property
    def nbytes(self) -> int:
        return sum(words.nbytes for words, _ in self.levels)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each row of a `fingerprint_matrix` is a member."""
        is_member = np.zeros(len(keys), bool)
        undecided = np.arange(len(keys))
        for depth, (words, n_hashes) in enumerate(self.levels):
            undecided = undecided[
                _might_contain(words, n_hashes, depth, keys[undecided])
            ]
            is_member[undecided] = depth % 2 == 0
        return is_member


@scratch_scope()
def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int
) -> BloomCascade:
    """Build a cascade that is exact for all keys in `members` and `universe`. Both need a string column `key`.

    The universe may contain duplicates and members. It is scanned but never shuffled, apart from the few keys
    that pass the first level. The cascade uses about 1.44 * log2(universe / members) + 13 bits per member.
    Raises `ValueError` before building a level that would push the total size over `max_bytes`.
    """
    included, excluded = (
        df.select(fingerprints(F.array("key")).alias("key"))
        for df in (members, universe)
    )
    included = stored(included.distinct())
    cascade = BloomCascade(())
    while n_keys := included.count():
        depth = len(cascade.levels)
        error_rate = (
            _LATER_LEVEL_FALSE_POSITIVE_RATE
            if depth
            else min(
                _LATER_LEVEL_FALSE_POSITIVE_RATE, n_keys / max(1, excluded.count())
            )
        )
        n_hashes = math.ceil(-math.log2(error_rate))
        n_words = max(4, math.ceil(n_keys * n_hashes / math.log(2) / 64))
        if cascade.nbytes + 8 * n_words > max_bytes or depth == _MAX_LEVELS:
            raise ValueError(
                f"the cascade needs more than {max_bytes} bytes or {_MAX_LEVELS} levels"
            )
        words = _build_bloom_filter(included, n_words, n_hashes, depth)
        cascade = BloomCascade((*cascade.levels, (words, n_hashes)))
        positives = _apply_bloom_filter(excluded, words, n_hashes, depth)
        included, excluded = (
            stored(positives if depth else _exclude_members(positives, included)),
            included,
        )
    return cascade


def _probe_positions(
    keys: np.ndarray, n_words: int, n_hashes: int, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys' word indices and bit masks for each hash function. Each level uses different hash functions."""
    for hash_index in range(n_hashes):
        hashes = keys[:, 0] + keys[:, 1] * np.uint64(depth * 64 + hash_index)
        for multiplier in _HASH_MULTIPLIERS:
            hashes = (hashes ^ hashes >> np.uint64(29)) * multiplier
        yield ((hashes >> np.uint64(16)) % np.uint64(n_words)).astype(
            np.int64
        ), np.uint64(1) << (hashes >> np.uint64(58))


def _might_contain(
    words: np.ndarray, n_hashes: int, depth: int, keys: np.ndarray
) -> np.ndarray:
    return np.logical_and.reduce(
        [
            words[indices] & masks != 0
            for indices, masks in _probe_positions(keys, len(words), n_hashes, depth)
        ]
    )


def _build_bloom_filter(
    keys: DataFrame, n_words: int, n_hashes: int, depth: int
) -> np.ndarray:
    def compute_bit_masks(batch: pa.RecordBatch) -> pa.RecordBatch:
        indices, masks = zip(
            *_probe_positions(
                fingerprint_matrix(batch["key"])[0], n_words, n_hashes, depth
            )
        )
        return pa.record_batch(
            {
                "word": np.concatenate(indices),
                "bits": np.concatenate(masks).view(np.int64),
            }
        )

    merged = (
        map_slices(keys, compute_bit_masks, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[merged[0].to_numpy()] = merged[1].to_numpy()
    return words.view(np.uint64)


def _apply_bloom_filter(
    keys: DataFrame, words: np.ndarray, n_hashes: int, depth: int
) -> DataFrame:
    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(
            _might_contain(words, n_hashes, depth, fingerprint_matrix(batch["key"])[0])
        )

    return map_slices(keys, filter_batch, "key binary")


def _exclude_members(keys: DataFrame, members: DataFrame) -> DataFrame:
    flagged_keys = keys.withColumn("is_member", F.lit(False)).union(
        members.withColumn("is_member", F.lit(True))
    )
    return (
        flagged_keys.groupBy("key")
        .agg(F.bool_or("is_member").alias("is_member"))
        .filter("NOT is_member")
        .select("key")
    )
