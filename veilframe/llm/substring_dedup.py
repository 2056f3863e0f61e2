"""Deduplicate repeated substrings across a corpus using relative Lempel-Ziv parsing.

The corpus serves as its own reference. Each document is split into blocks of words that overlap by the window size
minus one, and every window of every block is indexed by its hash. For each block, the index identifies earlier
blocks that together contain all of its repeated windows. The block is then parsed greedily, by exact word
comparison, into the longest factors found in those reference blocks or earlier in the block itself (Kuruppu et al.,
"Relative Lempel-Ziv Compression of Genomes", 2010). A factor at least one window long is a duplicate span. A greedy
parse can split a repeated window in two, so windows that cross a factor boundary are checked as well.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.llm.expressions import WHITESPACE_PATTERN, WORD_PATTERN, let, split_words
from veilframe.llm.parcels import distinct_columns, match_keys, run_starts
from veilframe.llm.shingles import compute_shingles
from veilframe.llm.spans import remove_spans, without_spans
from veilframe.llm.sparse_joins import might_contain_key
from veilframe.llm.staging import lookup_structs, stored
from veilframe.llm.workers import map_slices

# A block ID is two integers: the document number, and the document variant packed above a block index of this many bits.
_BLOCK_BITS = 31


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, block_words: int = 512
) -> DataFrame:
    """Remove from `text` every sequence of `min_words` words that also starts earlier, ordered by doc_id and position.

    Duplicates are detected on the original input, and the remaining words keep their leading whitespace. All rows
    are returned. Adds `removed_spans` (zero-based word offsets, end exclusive) and `n_removed`, replacing any
    existing columns with those names. Null texts stay null, and null doc_ids sort last. Rows with the same doc_id
    and text are treated as one document and get identical results.

    Args:
        block_words: number of windows per block. Bounds the cost of each parse without affecting the result.
    """
    if min(min_words, block_words) < 1:
        raise ValueError("min_words and block_words must be positive")

    def remove_from_text(text: Column, spans: Column) -> Column:
        spaced_words = F.regexp_extract_all(
            text, F.lit(f"{WHITESPACE_PATTERN}*+(?:{WORD_PATTERN}|\\z)"), 0
        )
        return F.array_join(without_spans(spaced_words, spans), "")

    return remove_spans(
        docs, partial(_duplicate_spans, min_words, block_words), remove_from_text
    )


def repeated_spans(
    words: Sequence[str], references: Sequence[Sequence[str]], width: int
) -> Iterator[tuple[int, int]]:
    """Yield spans covering every window of `width` words that occurs in a reference or starts earlier in `words`."""
    # Encode each word as one character so that word sequences can be matched by substring search.
    word_to_char = {
        word: chr(code_point) for code_point, word in enumerate(dict.fromkeys(words), 1)
    }
    ref_text = "".join(
        [
            word_to_char.get(word, "\0")
            for reference in references
            for word in (*reference, None)
        ]
    )
    text = ref_text + "".join(map(word_to_char.get, words))

    def occurs_earlier(start: int, length: int) -> bool:
        return (
            start + length <= len(text)
            and text.find(text[start : start + length], 0, start + length - 1) >= 0
        )

    def find_factor_length(start: int) -> int:
        upper_bound = 1
        while occurs_earlier(start, upper_bound):
            upper_bound *= 2
        lengths = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            lengths, True, key=lambda length: not occurs_earlier(start, length)
        )

    prev_boundary = boundary = len(ref_text)
    while boundary < len(text):
        end = boundary + find_factor_length(boundary)
        for start in range(
            max(prev_boundary, boundary - width) + 1, min(boundary, end - width + 1)
        ):
            if occurs_earlier(start, width):
                yield start - len(ref_text), start + width - len(ref_text)
        if end - boundary >= width:
            yield boundary - len(ref_text), end - len(ref_text)
        prev_boundary = boundary
        boundary = max(end, boundary + 1)


def _duplicate_spans(width: int, block_words: int, docs: DataFrame) -> DataFrame:
    columns = ["number", "part", "earlier_number", "earlier_part"]
    steps = (
        partial(_index, width, block_words),
        _find_first_occurrences,
        distinct_columns,
    )
    matches = match_keys(docs, *steps, columns, key_bits=64)
    pairs = stored(
        matches.select(
            _decode_block_id(*columns[:2]).alias("block"),
            _decode_block_id(*columns[2:]).alias("reference"),
        )
    )
    block_ids = pairs.select(F.explode(F.array("block", "reference")).alias("block"))
    blocks = _extract_block_texts(docs, block_ids, width, block_words)

    # A block has at most one reference per window, so the collected lists are bounded.
    enriched_pairs = lookup_structs(
        pairs,
        blocks,
        earlier=F.when(F.col("reference") != F.col("block"), F.col("reference")),
    )
    parse_inputs = (
        enriched_pairs.groupBy("block")
        .agg(F.collect_list("earlier.words").alias("references"))
        .join(blocks, "block")
    )
    schema = "place struct<number: long, variant: long>, start int, end int"
    return _merge_spans(
        map_slices(
            parse_inputs, partial(_find_spans_in_batch, width, block_words), schema
        )
    )


def _decode_block_id(number_col: str, part_col: str) -> Column:
    doc_key = named_struct(
        number=F.col(number_col), variant=F.shiftright(part_col, _BLOCK_BITS)
    )
    return named_struct(
        place=doc_key, index=(F.col(part_col) % 2**_BLOCK_BITS).cast("int")
    )


def _index(
    width: int, block_words: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's first block in the batch, and pairs linking its later occurrences to that block."""
    doc_numbers, variants = (
        batch["place"].field(name).to_numpy() for name in ("number", "variant")
    )
    doc_order = np.lexsort([variants, doc_numbers])
    windows = compute_shingles(batch["text"].take(doc_order), width)
    rows = doc_order[windows.rows]
    entries = np.stack(
        [
            windows.hashes,
            doc_numbers[rows],
            (variants[rows] << _BLOCK_BITS) + windows.starts // block_words,
        ]
    )
    hash_order = np.argsort(windows.hashes, kind="stable")
    is_first = np.zeros(len(hash_order), bool)
    is_first[hash_order[run_starts(windows.hashes[hash_order])]] = True
    return entries[:, is_first], _pair_with_first_occurrence(entries[:, hash_order])


def _find_first_occurrences(entries: np.ndarray) -> np.ndarray:
    return _pair_with_first_occurrence(distinct_columns(entries))


def _pair_with_first_occurrence(sorted_entries: np.ndarray) -> np.ndarray:
    is_first = run_starts(sorted_entries[0])
    first_indices = np.flatnonzero(is_first)[np.cumsum(is_first)[~is_first] - 1]
    return distinct_columns(
        np.vstack([sorted_entries[1:, ~is_first], sorted_entries[1:, first_indices]])
    )


def _extract_block_texts(
    docs: DataFrame, block_ids: DataFrame, width: int, block_words: int
) -> DataFrame:
    """Return (block, words) for the requested blocks, with words joined by single spaces. May include false positives."""

    def split_into_blocks(words: Column) -> Column:
        def build_block(index: Column) -> Column:
            word_slice = F.slice(
                words, index * block_words + 1, block_words + width - 1
            )
            return named_struct(
                block=named_struct(place=F.col("place"), index=index),
                words=F.array_join(word_slice, " "),
            )

        return F.transform(
            F.sequence(F.lit(0), F.floor(F.size(words) / block_words).cast("int")),
            build_block,
        )

    candidate_docs = docs.filter(might_contain_key(block_ids.select("block.place")))
    return stored(
        candidate_docs.select(F.inline(let(split_words("text"), split_into_blocks)))
        .filter(might_contain_key(block_ids))
        .distinct()
    )


def _find_spans_in_batch(
    width: int, block_words: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    batch_spans = []
    for row_index, row in enumerate(batch.to_pylist()):
        block_offset = row["block"]["index"] * block_words
        spans = repeated_spans(
            row["words"].split(" "),
            [reference.split(" ") for reference in row["references"]],
            width,
        )
        batch_spans += [
            (row_index, block_offset + start, block_offset + end)
            for start, end in spans
        ]
    rows, starts, ends = np.array(batch_spans, np.int32).reshape(-1, 3).T
    return pa.record_batch(
        {
            "place": batch["block"].field("place").take(rows),
            "start": starts,
            "end": ends,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return a sorted list per document."""
    doc_window = Window.partitionBy("place").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    grouped = flagged.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        "place", "run"
    )
    merged = grouped.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("place").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
