"""Deduplicate runs of lines using content-defined chunking.

A text is split after each line where a rolling hash of the last few lines is a local minimum. A boundary depends
only on nearby lines, so a passage is split the same way wherever it appears, and its interior chunks are identical
in every document. Chunks are counted by hash, but only removed if they match an earlier chunk byte for byte.

A line that occurs once in the corpus cannot be part of a duplicate chunk, so only the runs between such lines are
chunked. This keeps most text out of the shuffles and allows a passage's first and last chunks to match as well.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.llm.expressions import WORD_PATTERN, with_column_evaluated_once, let
from veilframe.llm.spans import remove_spans, without_spans
from veilframe.llm.sparse_joins import might_contain_key
from veilframe.llm.staging import stored, join_group_aggregates


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = 2, window: int = 2
) -> DataFrame:
    """Remove duplicate chunks from `text`, keeping the first occurrence in the corpus by doc_id and then line number.

    All rows are returned. `removed_spans` (zero-based line numbers, end exclusive) and `n_removed` are added,
    replacing any columns of those names. Nulls are preserved, and a text with all its lines removed becomes empty.
    Null doc_ids sort last. Rows with the same doc_id and text are treated as one document and get the same result.

    Args:
        min_lines: minimum number of non-blank lines in a removed chunk. Chunks average about twice as many.
        window: number of lines covered by the rolling hash.
    """
    if min(min_lines, window) < 1:
        raise ValueError("min_lines and window must be positive")

    def remove_lines(text: Column, spans: Column) -> Column:
        return F.array_join(without_spans(F.split(text, "\n"), spans), "\n")

    return remove_spans(
        docs, partial(_find_duplicate_spans, min_lines, window), remove_lines
    )


def line_chunks(lines: Column, min_lines: int = 2, window: int = 2) -> Column:
    """Split an array of lines into chunks, each a struct of (start, end, lines).

    Only non-blank lines are hashed and counted; blank lines belong to the preceding chunk. Every chunk therefore
    has at least `min_lines` non-blank lines, unless the whole array has fewer.
    """

    def find_boundaries(lines: Column, non_blank_indices: Column) -> Column:
        hashes = F.transform(
            non_blank_indices, lambda idx: F.xxhash64(F.get(lines, idx))
        )
        rolling_hashes = let(hashes, lambda values: _rolling_hashes(values, window))
        return F.transform(
            let(
                rolling_hashes, lambda values: _find_chunk_boundaries(values, min_lines)
            ),
            lambda idx: F.get(non_blank_indices, idx),
        )

    def build_chunks(lines: Column) -> Column:
        non_blank_indices = F.array_compact(
            F.transform(lines, lambda line, idx: F.when(line.rlike(WORD_PATTERN), idx))
        )
        return _split_at_boundaries(
            lines, let(non_blank_indices, partial(find_boundaries, lines))
        )

    return let(lines, build_chunks)


def _split_at_boundaries(lines: Column, boundaries: Column) -> Column:
    def slice_lines(boundaries: Column) -> Column:
        starts = F.array_prepend(boundaries, 0)
        ends = F.array_append(boundaries, F.size(lines))
        return F.zip_with(
            starts,
            ends,
            lambda s, e: named_struct(
                start=s, end=e, lines=F.slice(lines, s + 1, e - s)
            ),
        )

    return let(boundaries, slice_lines)


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) per line: the XOR of the window's line hashes, each rotated by its lag."""

    def hash_window(value: Column, idx: Column) -> Column:
        for lag in range(1, window):
            prev_hash = F.coalesce(F.get(hashes, idx - lag), F.lit(0))
            value = value.bitwiseXOR(
                F.shiftleft(prev_hash, lag).bitwiseOR(
                    F.shiftrightunsigned(prev_hash, 64 - lag)
                )
            )
        return value

    return F.transform(hashes, hash_window)


def _find_chunk_boundaries(rolling_hashes: Column, min_lines: int) -> Column:
    """Return the line indices that follow a local minimum and leave at least `min_lines` lines on each side.

    Consecutive repeats of the same line produce tied minima. Such a run is split every `min_lines` lines.
    """

    def get_boundary(value: Column, idx: Column) -> Column:
        is_boundary = (idx + 1).between(min_lines, F.size(rolling_hashes) - min_lines)
        allow_ties = (idx + 1) % min_lines == 0
        for distance in range(1, min_lines):
            neighbour_min = F.least(
                F.get(rolling_hashes, idx - distance),
                F.get(rolling_hashes, idx + distance),
            )
            is_boundary &= F.when(allow_ties, value <= neighbour_min).otherwise(
                value < neighbour_min
            )
        return F.when(is_boundary, idx + 1)

    return F.array_compact(F.transform(rolling_hashes, get_boundary))


def _find_repeated_line_runs(docs: DataFrame, min_lines: int) -> DataFrame:
    """Return maximal runs of duplicated lines as (place, offset, stretch), trimming leading and trailing blank lines."""
    lines = docs.select(
        "place", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("hash", F.xxhash64("line"))
    duplicate_hashes = stored(lines.groupBy("hash").count().filter("count > 1"))
    duplicate_lines = join_group_aggregates(
        lines.filter(might_contain_key(duplicate_hashes)), duplicate_hashes, "count"
    )
    lines_by_doc = duplicate_lines.groupBy("place").agg(
        F.sort_array(F.collect_set(F.struct("number", "line"))).alias("shared")
    )

    def get_run_start(line: Column, idx: Column) -> Column:
        return F.when(line["number"] > F.get("shared", idx - 1)["number"] + 1, idx)

    run_boundaries = F.array_compact(F.transform("shared", get_run_start))
    runs = lines_by_doc.select(
        "place", F.inline(_split_at_boundaries(F.col("shared"), run_boundaries))
    )
    runs = with_column_evaluated_once(
        runs,
        F.filter("lines", lambda line: line["line"].rlike(WORD_PATTERN))["number"],
        "worded",
    )
    first = F.array_min("worded")
    last = F.array_max("worded")
    trimmed_run = F.slice(
        "lines.line", first - F.col("lines")[0]["number"] + 1, last - first + 1
    )
    return runs.filter(F.size("worded") >= min_lines).select(
        "place", first.alias("offset"), trimmed_run.alias("stretch")
    )


def _find_duplicate_spans(min_lines: int, window: int, docs: DataFrame) -> DataFrame:
    runs = _find_repeated_line_runs(docs, min_lines)
    chunks = runs.select(
        "place", "offset", F.inline(line_chunks(F.col("stretch"), min_lines, window))
    )
    span = named_struct(
        start=F.col("offset") + F.col("start"), end=F.col("offset") + F.col("end")
    )
    chunks = stored(
        chunks.select(
            F.xxhash64("lines").alias("hash"), "place", span.alias("span"), "lines"
        )
    )
    first_chunk = F.min(F.struct("place", "span", "lines")).alias("first")
    first_occurrences = (
        chunks.groupBy("hash")
        .agg(F.count("*").alias("count"), first_chunk)
        .filter("count > 1")
    )
    is_later = F.struct("place", "span") > F.struct("first.place", "first.span")
    duplicates = join_group_aggregates(chunks, first_occurrences, "count").filter(
        is_later & (F.col("lines") == F.col("first.lines"))
    )
    return duplicates.groupBy("place").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
