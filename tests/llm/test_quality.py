import re
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    sample_dir,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset, executed_plan, create_df
from veilframe.llm.decision_lists import Condition, DecisionList, learn_decision_list
from veilframe.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    learn_quality_rules,
)
from veilframe.llm.queries import quality_verdicts, table

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(doc_id, text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        doc_words
    ) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_metrics_match_brute_force_in_single_projection(spark):
    evaluated_df = quality_verdicts(spark, sample_dir())
    assert row_multiset(evaluated_df.select(BASE_COLUMNS)) == Counter(
        brute_force(*row) for row in read_sample_rows("documents", "doc_id", "text")
    )
    assert not re.search("Python|Arrow|Exchange|Join", executed_plan(evaluated_df))


def test_handles_edge_case_long_and_duplicate_rows_with_clashing_columns(spark):
    half_repeated = " ".join(random_words(1, 15) * 2 + random_words(2, 30))
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        "a a a",
        "a a a a",
        "#*$%&|<>^[]",
        " ".join(random_words(0, 100_000, vocabulary=40)),
    ]
    rows = [(None, text) for text in texts + texts[:5]]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "n_words", "kept", "_result"
    )
    assert row_multiset(
        evaluate_quality(docs, DecisionList()).select(BASE_COLUMNS)
    ) == Counter(brute_force(*row) for row in rows)
    assert row_multiset(filter_by_quality(docs, DecisionList())) == {
        (None, half_repeated, "n_words", "kept", "_result", "a.b"): 1
    }


def test_learned_rules_are_accurate_on_held_out_documents(spark):
    docs, labels = (
        table(spark, sample_dir(), name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 2 = 0"), max_examples=180)
    evaluated_df = evaluate_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), rules
    ).filter("NOT base_failed")
    confusion_matrix = row_multiset(evaluated_df.select("quality", "kept"))
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.2 * confusion_matrix[0, False]
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = np.rec.fromarrays(rng.random((4, 8000)), names="a,b,c,noise")
    y_true = (examples.a > 0.7) & (examples.b <= 0.4) | (examples.c > 0.9)
    model = learn_decision_list(
        examples[:4000], (y_true ^ (rng.random(8000) < 0.03))[:4000]
    )
    y_pred = np.any(
        [
            np.all([condition.holds(examples) for condition in rule], axis=0)
            for rule in model.rules
        ],
        axis=0,
    )
    assert (y_pred == y_true)[4000:].mean() > 0.985 and len(model.rules) <= 4


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        (
            (Condition("capital_share", True, 0.5),),
            (Condition("symbols_per_word", True, 0.1),),
        )
    )
    evaluated_df = evaluate_quality(
        create_documents_df(spark, [(1, "A#"), (2, "a#"), (3, "a")]), rules
    )
    assert [row.rejected_by for row in evaluated_df.collect()] == [
        "capital_share > 0.5",
        "symbols_per_word > 0.1",
        None,
    ]


def test_unusable_labels_produce_no_rules(spark):
    labels = create_df(
        spark, "doc_id long, quality int", (None, 0), (1, None), (2, 0), (2, 1), (77, 0)
    )
    assert (
        learn_quality_rules(
            create_documents_df(spark, [(1, " ".join(random_words(0, 60))), (2, None)]),
            labels,
        )
        == DecisionList()
    )
