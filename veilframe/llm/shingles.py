"""Compute hashed word shingles (n-grams) for a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from veilframe.llm.workers import lengths_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier with well-mixed bits.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """Parallel arrays of each shingle's 64-bit hash, source row index and zero-based word offset."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


def compute_shingles(texts: pa.Array, width: int, keep_short: bool = False) -> Shingles:
    """Return the `width`-word shingles in text order. With `keep_short`, a shorter non-blank text is one shingle."""
    words, offsets = _word_hashes(texts)
    lengths = np.diff(offsets)
    if keep_short:
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        words = np.insert(words, np.repeat(offsets[1:], padding), 0)
        lengths = lengths + padding
        offsets = lengths_to_offsets(lengths)
    hashes = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        hashes *= _HASH_BASE
        hashes += words[i : i + len(hashes)]
    counts = np.maximum(lengths - width + 1, 0)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(row_indices)) - lengths_to_offsets(counts)[row_indices]
    return Shingles(
        hashes[offsets[row_indices] + starts].view(np.int64), row_indices, starts
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    hashes = vocab_hashes[encoded.indices.to_numpy()]
    is_word = hashes != xxh3_64_intdigest(b"")
    return hashes[is_word], lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
