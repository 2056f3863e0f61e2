"""Cluster documents whose word shingle sets meet a Jaccard similarity threshold.

Exact duplicates are processed as one text. A pass over all shingles then counts how many of each text's shingles
also occur in another text. A text with too few has only unshared shingles in its prefix under any rarest-first
ordering, so it cannot match. The remaining texts go to `prefix_filters`. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.llm.expressions import (
    with_column_evaluated_once,
    unique_column_name,
    text_digest,
)
from veilframe.llm.graphs import with_component_id
from veilframe.llm.parcels import distinct_columns, is_unique, match_keys, run_starts
from veilframe.llm.prefix_filters import min_overlap, similar_set_links
from veilframe.llm.shingles import compute_shingles
from veilframe.llm.sparse_joins import might_contain_key, sparse_join
from veilframe.llm.staging import (
    ensure_file_backed,
    stored,
    stores_result,
    join_group_aggregates,
)
from veilframe.llm.workers import map_slices, lengths_to_offsets

# Marks the absence of a specific text. Digest halves are never negative, so it cannot collide with one.
_NO_TEXT_SENTINEL = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    A document is represented by its set of `shingle_words`-word shingles, with ASCII letters lowercased. A shorter
    document has one shingle of all its words. Two documents match if their Jaccard similarity is at least `threshold`.
    `orders` is the number of global orderings whose prefix filters a pair must pass; it does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(
                f"the threshold must lie in (0, 1], and the counts be positive: {self}"
            )


def jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the connected component's minimum doc_id) per (doc_id, text) row.

    A text that is null or has no words has no shingles and matches nothing. Each row is compared by its own text,
    even if its doc_id is duplicated. A row with a null doc_id is matched normally but never supplies a component_id.
    """
    return _compute_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component of `jaccard_components`, preserving all columns.

    Ties are broken by the smaller text digest, and rows with the same doc_id and text are deduplicated.
    Documents with no words match nothing, so they are all retained.

    Rows to keep are selected using only ids and digests, and the texts are then filtered in place. Only component
    representatives with a duplicated doc_id are shuffled, along with a few Bloom filter false positives.
    """
    docs, key_col = ensure_file_backed(docs), unique_column_name(docs, "row")
    components = _compute_components(docs, similarity).withColumn(
        "leads", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    id_stats = components.groupBy("doc_id").agg(
        F.count("*").alias("rows"), F.bool_and("leads").alias("leads")
    )
    maybe_duplicate = might_contain_key(
        stored(id_stats.filter("rows > 1 OR NOT leads"))
    )

    leader_groups = components.filter(maybe_duplicate & F.col("leads")).groupBy(
        "component", "component_id"
    )
    keys_to_keep = stored(
        leader_groups.agg(
            F.min(_document_key(F.col("doc_id"), F.col("digest"))).alias(key_col)
        ).select(key_col)
    )
    candidate_docs = with_column_evaluated_once(
        docs.filter(maybe_duplicate),
        _document_key(F.col("doc_id"), text_digest("text")),
        key_col,
    )
    retained_docs = (
        candidate_docs.filter(might_contain_key(keys_to_keep))
        .dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "left_semi")
    )
    return docs.filter(~maybe_duplicate).union(retained_docs.drop(key_col))


def _document_key(doc_id: Column, digest: Column) -> Column:
    return named_struct(doc_id=doc_id, digest=digest)


@stores_result
def _compute_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    threshold = Fraction(similarity.threshold).limit_denominator(10**6)
    docs = ensure_file_backed(docs.select("doc_id", "text")).withColumn(
        "digest", text_digest("text")
    )
    doc_digests = stored(docs.select("doc_id", "digest"))
    text_stats = stored(
        _compute_text_stats(docs, doc_digests, similarity.shingle_words).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    has_words = F.col("n_shingles") > 0
    candidates = text_stats.filter(
        has_words
        & (F.col("most_shared") >= min_overlap(F.col("n_shingles"), threshold))
    )
    candidate_keys = candidates.select(
        _document_key(F.col("first_id"), F.col("digest")).alias("row"), "node"
    )
    candidate_docs = sparse_join(
        with_column_evaluated_once(
            docs, _document_key(F.col("doc_id"), F.col("digest")), "row"
        ),
        stored(candidate_keys),
    )
    to_shingle_sets = partial(_shingle_sets, similarity.shingle_words)
    shingle_sets = map_slices(
        candidate_docs.select("node", "text"),
        to_shingle_sets,
        "node long, elements array<long>",
    )
    edges = similar_set_links(stored(shingle_sets), threshold, similarity.orders)

    text_components = with_component_id(text_stats, edges).select(
        "digest", "copies", "n_shingles", "component", "component_id"
    )
    component_id = F.when(has_words, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        join_group_aggregates(doc_digests, text_components, "copies")
        .drop("copies")
        .withColumn("component_id", component_id)
    )


def _compute_text_stats(
    docs: DataFrame, doc_digests: DataFrame, width: int
) -> DataFrame:
    """Return copies, first_id, n_shingles and most_shared (an upper bound on shingles shared with other texts) per digest."""
    steps = (
        partial(_count_shared_within_slice, width),
        _count_shared_across_slices,
        _merge_shared_counts,
    )
    columns = ["high", "low", "n_shingles", "nearby", "afar"]
    # Short keys are sufficient: a hash collision at worst sends an extra candidate to the exact join.
    counts = match_keys(docs.select("digest", "text"), *steps, columns, key_bits=32)
    counts = counts.selectExpr(
        "struct(high, low) AS digest", "n_shingles", "nearby + afar AS most_shared"
    )
    digest_stats = doc_digests.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return digest_stats.join(counts, "digest")


def _distinct_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Return the distinct (hash, row) pairs as matrix columns, sorted by hash."""
    shingles = compute_shingles(pc.ascii_lower(texts), width, keep_short=True)
    order = np.argsort(shingles.hashes, kind="stable")
    pairs = np.stack([shingles.hashes[order], shingles.rows[order]])
    return pairs[:, run_starts(pairs)]


def _count_shared_within_slice(
    width: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's shared shingles within a slice. A shingle's entry identifies its text if only one here contains it."""
    digests = np.stack([batch["digest"].field(half) for half in ("high", "low")])
    digests, first_indices = np.unique(digests, axis=1, return_index=True)
    hashes, rows = _distinct_shingles(batch["text"].take(first_indices), width)
    is_unshared = is_unique(hashes)
    set_sizes, shared_counts = (
        np.bincount(indices, minlength=len(first_indices))
        for indices in (rows, rows[~is_unshared])
    )
    # Keep entries from the same text adjacent to improve compression.
    entry_indices = np.flatnonzero(run_starts(hashes))
    entry_indices = entry_indices[
        np.argsort(rows[entry_indices].astype(np.uint16), kind="stable")
    ]
    text_ids = np.where(
        is_unshared[entry_indices], digests[0, rows[entry_indices]], _NO_TEXT_SENTINEL
    )
    return np.stack([hashes[entry_indices], text_ids]), np.vstack(
        [digests, set_sizes, shared_counts, np.zeros_like(set_sizes)]
    )


def _count_shared_across_slices(entries: np.ndarray) -> np.ndarray:
    """Count, per text, the shingles that are unique within its slice but also occur in another text."""
    hashes, text_ids = distinct_columns(entries)
    text_ids, counts = np.unique(
        text_ids[~is_unique(hashes) & (text_ids != _NO_TEXT_SENTINEL)],
        return_counts=True,
    )
    zeros = np.zeros_like(counts)
    return np.stack([text_ids, zeros + _NO_TEXT_SENTINEL, zeros, zeros, counts])


def _merge_shared_counts(findings: np.ndarray) -> np.ndarray:
    """Merge partial counts per text, taking the minimum within-slice count and summing the cross-slice counts.

    Cross-slice counts are keyed by only half of a digest, so they stay separate until merged with a full-digest finding.
    """
    findings = findings[:, np.lexsort(findings[[3, 1, 0]])]
    text_indices = np.cumsum(run_starts(findings[0])) - 1
    findings[4] = np.bincount(text_indices, findings[4])[text_indices]
    totals = findings[:, run_starts(findings[:2])]
    return totals[:, (totals[1] != _NO_TEXT_SENTINEL) | is_unique(totals[0])]


def _shingle_sets(width: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, rows = _distinct_shingles(batch["text"], width)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=batch.num_rows)).astype(
        np.int32
    )
    elements = pa.ListArray.from_arrays(
        offsets, hashes[np.argsort(rows, kind="stable")]
    )
    return pa.record_batch({"node": batch["node"], "elements": elements})
