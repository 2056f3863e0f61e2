from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    random_words,
    with_clashing_columns,
)
from tests.support import create_df
from veilframe.llm.staging import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def random_paragraphs(seed, count):
    return "\n".join(" ".join(random_words(1000 * seed + i, 30)) for i in range(count))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    single_line = " ".join(random_words(1, 200))
    texts = {doc_id: random_paragraphs(doc_id, 4) for doc_id in range(100, 112)}
    texts |= {
        doc_id: " | ".join(random_words(doc_id, 60)) for doc_id in range(200, 206)
    }
    texts |= {
        1: single_line,
        2: single_line + " more",
        3: texts[100],
        4: random_paragraphs(4, 30),
        5: random_paragraphs(5, 9),
    }
    # The email address is synthetic.
    texts[5] += " write to jo@example.com\n" + texts[4]
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in [*texts.items(), *enumerate(EDGE_CASE_TEXTS, 50)]
    ]
    labels = create_df(
        spark, LABELS_SCHEMA, *[(doc_id, int(doc_id < 200), 0) for doc_id in texts]
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    docs = with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, *rows, rows[1]),
        "others",
        "n_removed",
        "kept",
        "pii_kinds",
    )
    expected_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)))
        assert (
            docs.dtypes == expected_dtypes
            and docs.filter("n_chars != length(text) OR others != 'others'").isEmpty()
        )
        ids_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    assert ids_by_stage[0] == Counter([1, 2, 3, 4, 5, 101, *range(100, 112)])
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [{100: 1}, {2: 1, 101: 1}, {}]

    final_texts = dict(docs.select("doc_id", "text").collect())
    assert (
        final_texts[4] == texts[4]
        and len(final_texts[5]) < 0.6 * len(texts[5])
        and "jo@example.com" not in final_texts[5]
    )
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id: piece.length for piece in pieces} == {
        doc_id: len(reference_token_ids("word_bpe_49k.json", text)) + 1
        for doc_id, text in final_texts.items()
    }


def test_drops_duplicate_document_with_blank_lines_between_paragraphs(spark, tmp_path):
    texts = [
        random_paragraphs(seed, 10).replace("\n", "\n\n") + "\n" for seed in range(8)
    ]
    rows = [
        (doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts * 2)
    ]
    deduped_df = corpus_pipeline.deduplicate_lines(
        spark, create_df(spark, DOCUMENTS_SCHEMA, *rows), str(tmp_path)
    )
    assert sorted(map(tuple, deduped_df.collect())) == rows[:8]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    create_df(spark, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.collect() == [] and "sequence_id" in pieces.columns
