from collections import Counter, defaultdict
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    sample_dir,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset
from veilframe.llm.line_chunks import line_chunks, remove_repeated_chunks
from veilframe.llm.queries import remove_repeated_lines


def lines(label, count):
    return [f"{label} {i} " + " ".join(random_words(i, 5)) for i in range(count)]


def get_chunks_by_doc(spark, rows):
    chunked_rows = (
        create_documents_df(spark, rows)
        .select("doc_id", line_chunks(F.split("text", "\n")))
        .collect()
    )
    return {
        doc_id: [tuple(chunk.lines) for chunk in chunks or []]
        for doc_id, chunks in chunked_rows
    }


def find_repeated_line_runs(lines_by_doc):
    line_counts = Counter(
        line for doc_lines in lines_by_doc.values() for line in doc_lines
    )
    for doc_id, doc_lines in sorted(lines_by_doc.items()):
        for is_repeated, run in groupby(
            enumerate(doc_lines), lambda item: line_counts[item[1]] > 1
        ):
            if is_repeated and (
                nonblank_indices := [i for i, line in run if words(line)]
            ):
                yield doc_id, nonblank_indices[0], "\n".join(
                    doc_lines[nonblank_indices[0] : nonblank_indices[-1] + 1]
                )


def brute_force(spark, rows):
    lines_by_doc = {
        doc_id: [] if text is None else text.split("\n") for doc_id, text in rows
    }
    runs = list(find_repeated_line_runs(lines_by_doc))
    seen = set()
    removed = defaultdict(set)
    chunks = get_chunks_by_doc(
        spark, [(run_id, run_text) for run_id, (_, _, run_text) in enumerate(runs)]
    )
    for run_id, (doc_id, start, _) in enumerate(runs):
        for chunk in chunks[run_id]:
            if chunk in seen and sum(bool(words(line)) for line in chunk) >= 2:
                removed[doc_id].update(range(start, start + len(chunk)))
            seen.add(chunk)
            start += len(chunk)

    def get_deduped_text(doc_id):
        return "\n".join(
            line
            for i, line in enumerate(lines_by_doc[doc_id])
            if i not in removed[doc_id]
        )

    return Counter(
        (doc_id, text and get_deduped_text(doc_id), len(removed[doc_id]))
        for doc_id, text in rows
    )


def test_chunks_are_multiline_and_shift_resistant(spark):
    passage = lines("shared", 200)
    rows = [
        (shift, "\n".join(lines(shift, shift) + passage + lines(-shift, 3)))
        for shift in range(8)
    ]
    chunks = get_chunks_by_doc(spark, rows)
    for doc_id, text in rows:
        assert (
            "\n".join(sum(chunks[doc_id], ())) == text
            and min(map(len, chunks[doc_id])) >= 2
        )
    assert sum(map(len, set.intersection(*map(set, chunks.values())))) >= 188


def test_removes_entire_duplicate_passage_between_unique_lines(spark):
    rows, expected = [], {}
    for length in (2, 3, 5, 8, 30):
        for shift in range(4):
            doc_id = 10 * length + shift
            before = lines(f"before {doc_id}", shift) + [""] * (shift % 2)
            after = lines(f"after {doc_id}", 3 - shift)
            rows.append(
                (doc_id, "\n".join(before + lines(f"shared {length}", length) + after))
            )
            expected[doc_id] = "\n".join(before + after) if shift else rows[-1][1]
    assert (
        dict(
            remove_repeated_chunks(create_documents_df(spark, rows))
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize("min_lines", [2, 3])
def test_removes_standalone_and_embedded_duplicates_spanning_blank_lines(
    spark, min_lines
):
    rows, expected = [], {}
    for i, (length, separator) in enumerate(
        product((3, 10, 40), ("\n\n", "\n\n\n", "\n \t\n", "\r\n\r\n"))
    ):
        passage = separator.join(lines(f"shared {i}", length))
        before = f"before {i}"
        after = f"after {i}"
        rows += enumerate(
            [passage, passage, f"{before}\n\n{passage}\n\n{after}"], 3 * i
        )
        expected.update(enumerate([passage, "", f"{before}\n\n\n{after}"], 3 * i))
    deduped_df = remove_repeated_chunks(create_documents_df(spark, rows), min_lines)
    assert dict(deduped_df.select("doc_id", "text").collect()) == expected


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_collapses_long_run_of_identical_lines(spark, min_lines):
    deduped_row = remove_repeated_chunks(
        create_documents_df(spark, [(1, "\n".join(["buy now"] * 500))]), min_lines
    ).first()
    remaining_lines = deduped_row.text.split("\n")
    assert (
        set(remaining_lines) == {"buy now"}
        and len(remaining_lines) == 500 - deduped_row.n_removed < 5 * min_lines
    )


def test_keeps_first_occurrence_of_each_chunk_in_sample(spark):
    result = remove_repeated_lines(spark, sample_dir()).drop("removed_spans")
    assert row_multiset(result) == brute_force(
        spark, read_sample_rows("documents", "doc_id", "text")
    )


def test_edge_case_long_and_self_repeating_texts_match_brute_force(spark):
    passage = lines("shared", 40)
    texts = [
        lines("a", 3) + passage,
        passage + lines("b", 5) + passage,
        lines("long", 20_000) + passage,
        [""] * 9,
    ]
    rows = list(enumerate([*map("\n".join, texts), *EDGE_CASE_TEXTS] * 2, -5))
    result = remove_repeated_chunks(create_documents_df(spark, rows)).drop(
        "removed_spans"
    )
    assert row_multiset(result) == brute_force(spark, rows)


def test_handles_clashing_columns_and_null_or_duplicate_ids(spark, nothing_is_small):
    rows = [
        (None, "a\nb"),
        (7, "a\nb"),
        (5, "a\nb"),
        (5, "a\nb"),
        (7, "a\nB"),
        (8, "a"),
        (9, "a"),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows),
        "hash",
        "lines",
        "start",
        "_found",
        "N_REMOVED",
    )
    deduped_df = remove_repeated_chunks(docs).filter("hash = 'hash' AND `a.b` = 'a.b'")
    assert row_multiset(deduped_df.select("doc_id", "text", "n_removed")) == Counter(
        [(None, "", 2), (7, "", 2), *[(*row, 0) for row in rows[2:]]]
    )
