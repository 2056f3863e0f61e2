"""Remove spans of lines or words from documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.expressions import (
    with_column_evaluated_once,
    unique_column_name,
    let,
    null_to_empty,
)
from veilframe.llm.sparse_joins import might_contain_key, sparse_join
from veilframe.llm.staging import ensure_file_backed, stores_result


def without_spans(items: Column, spans: Column) -> Column:
    """Drop the array items covered by `spans`: sorted, disjoint structs of zero-based `start` and exclusive `end`."""

    def concat_remaining(items: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.size(items)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
            )
        )

    return let(items, concat_remaining)


def remove_spans(
    docs: DataFrame,
    find_fn: Callable[[DataFrame], DataFrame],
    remove_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Remove spans from each document's text, and add `removed_spans` and `n_removed` columns.

    Args:
        find_fn: Maps (place, text) rows to one (place, spans) row per document with spans to remove. `place` is
            a document key that sorts by doc_id, nulls last, and is shared only by rows with the same doc_id and text.
        remove_fn: Returns a text with the given spans removed.
    """
    docs = ensure_file_backed(docs)
    key_col = unique_column_name(docs, "place")
    spans_col = unique_column_name(docs, "found")
    keyed_docs = with_column_evaluated_once(docs, _document_key(docs), key_col)
    doc_spans = stores_result(find_fn)(
        keyed_docs.select(F.col(key_col).alias("place"), "text")
    )
    spans = F.coalesce(spans_col, F.array().cast("array<struct<start: int, end: int>>"))
    output_cols = {
        "text": F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(
            remove_fn(F.col("text"), spans)
        ),
        "removed_spans": spans,
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    }
    return (
        sparse_join(keyed_docs, doc_spans.toDF(key_col, spans_col), "left")
        .withColumns(output_cols)
        .drop(key_col, spans_col)
    )


def _document_key(docs: DataFrame) -> Column:
    """Build a key of `number` (the doc_id) and `variant` (a 32-bit text hash if the id may be duplicated, else 0)."""
    id_counts = docs.groupBy("doc_id").agg(F.count("*").alias("rows"))
    variant = F.when(
        might_contain_key(id_counts.filter("rows > 1")),
        F.shiftrightunsigned(F.xxhash64(null_to_empty("text")), 32),
    )
    numeric_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return F.struct(numeric_id.alias("number"), variant.otherwise(0).alias("variant"))
