import hashlib
import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    query_sample_tables,
    sample_dir,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset
from veilframe.llm.queries import REPEATED_PASSAGES_SQL, repeated_passage_report
from veilframe.llm.substring_dedup import remove_repeated_passages, repeated_spans


def find_duplicate_positions(sequence, seen, window_size):
    """Return the positions covered by previously seen windows, adding each window to `seen` as it is scanned."""
    positions = set()
    for start in range(len(sequence) - window_size + 1):
        if (window := tuple(sequence[start : start + window_size])) in seen:
            positions.update(range(start, start + window_size))
        seen.add(window)
    return positions


def reference_dedup_words(rows, window_size):
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        duplicate_positions = find_duplicate_positions(words(text), seen, window_size)
        words_by_doc[doc_id] = [
            word for i, word in enumerate(words(text)) if i not in duplicate_positions
        ]
    return words_by_doc


@settings(max_examples=500, deadline=None)
@given(
    st.text("ab", max_size=30),
    st.lists(st.text("abc", max_size=12), max_size=3),
    st.integers(1, 6),
)
def test_repeated_spans_exactly_cover_duplicate_windows(block, references, window_size):
    seen = {
        tuple(reference[i : i + window_size])
        for reference in references
        for i in range(len(reference))
    }
    actual = {
        i
        for start, end in repeated_spans(block, references, window_size)
        for i in range(start, end)
    }
    assert actual == find_duplicate_positions(block, seen, window_size)


def test_sample_dedup_matches_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    word_counts = {doc_id: len(words(text)) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(deduped_words),
            hashlib.sha256(" ".join(deduped_words).encode()).hexdigest(),
        )
        for doc_id, deduped_words in reference_dedup_words(rows, 20).items()
    ]
    report = row_multiset(repeated_passage_report(spark, sample_dir()))
    assert report == Counter(expected) == query_sample_tables(REPEATED_PASSAGES_SQL)


def test_matches_brute_force_with_small_blocks_multistage_shuffle_and_edge_cases(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr("veilframe.llm.parcels._TEXT_BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr("veilframe.llm.parcels._MAX_FAN_OUT", 3)
    texts = [
        " ".join(random_words(seed, 5 * seed, vocabulary=5)) for seed in range(40)
    ] + EDGE_CASE_TEXTS * 2
    texts += [" ".join(random_words(0, 15_000) * 2), "again " * 100]
    random.Random(0).shuffle(texts)
    rows = [((i * 37 % 101 - 50) * 2**50, text) for i, text in enumerate(texts)]
    deduped_rows = remove_repeated_passages(
        create_documents_df(spark, rows), min_words=6, block_words=7
    ).collect()
    assert {
        row.doc_id: words(row.text) for row in deduped_rows
    } == reference_dedup_words(rows, 6)


def test_distinguishes_window_hashes_differing_only_in_high_bits(spark, monkeypatch):
    def fake_index(width, block_words, batch):
        # Synthetic hashes: one per text, all with the same lower 48 bits.
        doc_ids = batch["place"].field("number").to_numpy()
        return np.stack(
            [doc_ids % 200 << 48, doc_ids, np.zeros_like(doc_ids)]
        ), np.zeros((4, 0), np.int64)

    monkeypatch.setattr("veilframe.llm.substring_dedup._index", fake_index)
    rows = [(doc_id, f"text number {doc_id % 200}") for doc_id in range(400)]
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, rows), min_words=3
    ).select("doc_id", "n_removed")
    assert dict(deduped_df.collect()) == {
        doc_id: 3 * (doc_id >= 200) for doc_id in range(400)
    }


def test_handles_whitespace_clashing_columns_and_null_or_duplicate_ids(spark):
    rows = [
        (None, "x a b c"),
        (2, "new\ta b c\n\nend\n"),
        (1, "a  b c"),
        (1, "a  b c"),
        (2, "p q r"),
        (3, None),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "place", "_found", "n_removed"
    )
    deduped_df = remove_repeated_passages(docs, min_words=3)
    assert deduped_df.columns == [*docs.columns, "removed_spans"]
    assert row_multiset(
        deduped_df.filter("_found = '_found'").select("doc_id", "text", "n_removed")
    ) == Counter(
        [(None, "x", 3), (2, "new\n\nend\n", 3), *[(*row, 0) for row in rows[2:]]]
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
