import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    query_sample_tables,
    sample_dir,
    read_sample_rows,
    measure_shuffle_bytes,
    reference_connected_components,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset, create_df
from veilframe.llm.graphs import connected_components
from veilframe.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
)
from veilframe.llm.prefix_filters import similar_set_links
from veilframe.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from veilframe.llm.staging import stored


def find_similar_pairs(shingle_sets, threshold_pct):
    pairs = combinations([item for item in shingle_sets.items() if item[1]], 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if (100 + threshold_pct) * len(x & y) >= threshold_pct * (len(x) + len(y))
    ]


def brute_force(rows, shingle_size, threshold_pct):
    shingle_sets = {}
    for doc_id, text in rows:
        lowercase_words = words(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        starts = range(
            max(bool(lowercase_words), len(lowercase_words) - shingle_size + 1)
        )
        shingle_sets[doc_id] = {
            " ".join(lowercase_words[i : i + shingle_size]) for i in starts
        }
    component_ids = reference_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold_pct)
    )
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    )


def test_sample_groups_match_brute_force(spark):
    expected = brute_force(read_sample_rows("documents", "doc_id", "text"), 4, 85)
    assert (
        row_multiset(near_duplicate_groups(spark, sample_dir()))
        == expected
        == query_sample_tables(NEAR_DUPLICATE_GROUPS_SQL)
    )


@pytest.mark.parametrize("fan_out", [8192, 2])
def test_chains_clusters_threshold_ties_and_edge_cases_match_brute_force(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr("veilframe.llm.parcels._MAX_FAN_OUT", fan_out)
    rng = random.Random(1)
    base_doc = random_words(1, 150)
    long_doc = random_words(2, 30_000)
    cluster = [
        [word if rng.random() > 0.015 else rng.choice("xyz") for word in base_doc]
        for _ in range(150)
    ]
    chain = [random_words(3, 400)[start : start + 100] for start in range(0, 300, 9)]
    threshold_cases = [
        random_words(4, 14),
        random_words(4, 12),
        random_words(5, 14),
        random_words(5, 11),
    ]
    texts = [
        *map(" ".join, [*cluster, *chain, *threshold_cases, long_doc, long_doc[50:]]),
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    rows = [(i * 2**33 - 5, text) for i, text in enumerate(texts)]
    rows += rows[:20]
    assert row_multiset(
        jaccard_components(create_documents_df(spark, rows))
    ) == brute_force(rows, 5, 80)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (" ".join(random_words(seed, 80)) for seed in range(3))
    rows = [
        (4, text_a),
        (4, text_a),
        (9, text_a + " x"),
        (None, text_a),
        (9, text_b),
        (None, text_c),
    ]
    rows += [(1, None), (2, ""), (3, "")]
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "digest", "_row", "component_id", "node"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df.select("doc_id", "text")) == Counter(
        [(4, text_a), (9, text_b), (None, text_c), *rows[6:]]
    )


def test_drops_near_duplicates_and_skewed_duplicates_without_shuffling_text(
    spark, nothing_is_small
):
    originals = [(doc_id, " ".join(random_words(doc_id, 400))) for doc_id in range(300)]
    near_duplicates = [(1000 + doc_id, text + " x") for doc_id, text in originals[:100]]
    deduped_df = drop_near_duplicates(
        create_documents_df(spark, [*originals, *near_duplicates, *originals[:1] * 200])
    )
    assert row_multiset(deduped_df) == Counter(originals)
    assert measure_shuffle_bytes(deduped_df) < 0.1 * sum(
        len(text) for _, text in originals
    )


def test_connects_dense_cluster_without_enumerating_all_pairs(spark):
    cluster_df = spark.range(3000).selectExpr(
        "id AS node", "concat(sequence(-40L, -1L), array(id)) AS elements"
    )
    edges = list(
        row_multiset(similar_set_links(stored(cluster_df), Fraction(4, 5), orders=1))
    )
    assert len(edges) < 2 * 3000 and set(
        reference_connected_components(range(3000), edges).values()
    ) == {0}


def test_contracts_graph_too_large_for_one_task(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(150)] + [(500, 501 + i) for i in range(50)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(200)
    ]
    actual = dict(
        connected_components(
            create_df(spark, "a long, b long", *edges), max_task_links=100
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert reference_connected_components(actual, actual.items()) == expected
    assert len(set(actual.values())) == len(set(expected.values()))


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)
