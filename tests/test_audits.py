import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, column, create_df
from veilframe import ColumnRef, Policy, Rule, Strategy
from veilframe.audits.copies import compare_with_source, count_pseudonym_collisions
from veilframe.audits.exposure import (
    measure_frequency_exposure,
    find_leaked_values,
    small_groups,
)
from veilframe.audits.inference import predict_flag
from veilframe.audits.integrity import (
    lookup_row_loss,
    null_counts,
    count_orphans,
    overlong_values,
    surviving_links,
)
from veilframe.audits.sketches import (
    estimate_domain_overlap,
    domain_sizes,
    find_heavy_hitters,
)

FOREIGN_KEYS = {ColumnRef("child", "ref"): ColumnRef("parent", "id")}


@pytest.fixture
def tables(spark):
    child_rows = [(1, "ab"), (1, "abc"), (9, "abc"), (9, None), (8, "😀😀"), (None, "")]
    return {
        "parent": create_df(spark, "id int", 1, 1, 2, None),
        "child": create_df(spark, "ref int, name string", *child_rows),
    }


def test_integrity_audits_count_policy_violations(tables):
    rules = {
        "ref": Rule.from_set(),
        "name": Rule(Strategy.PSEUDONYM, "nchar(2)", required=True),
    }
    policy = Policy({"child": rules}, FOREIGN_KEYS)

    def collect_metrics(tables):
        return [
            {row[1:] for row in row_multiset(null_counts(tables, policy))},
            {row[1:] for row in row_multiset(overlong_values(tables, policy))},
            {row[4:] for row in row_multiset(count_orphans(tables, FOREIGN_KEYS))},
            {
                (row[1], *row[3:])
                for row in row_multiset(lookup_row_loss(tables, policy))
            },
        ]

    assert collect_metrics(tables) == [
        {("ref", False, 6, 1, False), ("name", True, 6, 1, True)},
        {("name", 2, 3, 2, 1)},
        {(6, 1, 3, 2, 3)},
        {("ref", 1, 3, 3, 6, 4), ("name", 1, 0, 0, 6, 4)},
    ]
    assert collect_metrics(tables | {"child": tables["child"].limit(0)}) == [
        {("ref", False, 0, 0, False), ("name", True, 0, 0, False)},
        {("name", 2, None, 0, 0)},
        {(0, 0, 0, 0, 0)},
        {("ref", 0, 0, 0, 0, 0), ("name", 0, 0, 0, 0, 0)},
    ]


@pytest.mark.parametrize(
    "report",
    [
        null_counts,
        overlong_values,
        lookup_row_loss,
        surviving_links,
        small_groups,
        domain_sizes,
    ],
)
def test_empty_policy_returns_empty_report_with_same_schema(tables, report):
    rules = {"ref": Rule.keep(), "name": Rule.pseudonym("nchar(2)")}
    populated_df = report(
        tables, Policy({"child": rules, "parent": {"id": Rule.keep()}}, FOREIGN_KEYS)
    )
    empty_df = report(tables, Policy({}))
    assert empty_df.isEmpty() and empty_df.dtypes == populated_df.dtypes


@pytest.mark.parametrize(
    ("child", "parent", "linked_after", "safe"),
    [
        (Rule.keep(), Rule.keep(), 2, True),
        (Rule.pseudonym("bigint"), Rule.pseudonym("bigint"), 2, True),
        (Rule.pseudonym_from_set(), Rule.pseudonym_from_set(), 2, True),
        (Rule.pseudonym("bigint"), Rule.pseudonym("char(9)"), 0, False),
        (
            Rule.pseudonym_per_table("bigint"),
            Rule.pseudonym_per_table("bigint"),
            0,
            False,
        ),
        (Rule.keep(), Rule.random("bigint"), 0, False),
        (Rule.set_null(), Rule.default_value(), 0, False),
        (Rule.default_value("4"), Rule.default_value("4"), 2, False),
    ],
)
def test_surviving_links_identifies_join_preserving_rule_pairs(
    tables, child, parent, linked_after, safe
):
    report = surviving_links(
        tables,
        Policy({"child": {"ref": child}, "parent": {"id": parent}}, FOREIGN_KEYS),
    )
    assert tuple(report.first())[4:] == (2, linked_after, safe)


def test_compare_with_source_detects_weak_masking(spark):
    df = create_df(
        spark,
        "real int, masked int",
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 2),
        (3, 9),
        (4, None),
        (None, 8),
        (5, 4),
    )
    assert tuple(compare_with_source(df, {"real": "masked"}).first()) == (
        "real",
        6,
        3,
        1,
        1,
        1,
        1,
    )


def test_counts_pseudonym_collisions(spark):
    report = count_pseudonym_collisions(
        create_df(spark, "fromvalue int, tovalue int", (1, 0), (2, 0), (3, 1)), 2
    )
    assert tuple(report.first()) == (3, pytest.approx(1.75), 2, 2)


def test_only_values_with_unique_frequency_are_exposed(spark):
    df = create_df(spark, "count string", *"abccddeee", None)
    assert tuple(measure_frequency_exposure(df, "count").first()) == (5, 9, 1, 3)


def test_small_groups_deduplicates_rows_and_treats_nulls_as_equal(spark):
    df = create_df(
        spark,
        "id int, town string",
        *[(0, "a")] * 9,
        (1, None),
        (2, None),
        *zip(range(3, 8), "bbbbb"),
    )
    report = small_groups(
        {"t": df}, Policy({"t": {"town": Rule.keep()}}), {"t": ["id"]}
    )
    assert tuple(report.first()) == ("t", 1, 8, 3, 1, 1, 3)


def test_leak_detection_matches_whole_tokens_ignoring_ascii_case(spark):
    # The email addresses and phone numbers are synthetic test data.
    contacts_df = create_df(
        spark,
        "email string, phone string",
        (" Ann@Example.org ", "555-0100"),
        ("ann@example.org", ""),
        ("Émile@example.org", None),
    )
    texts_df = create_df(
        spark,
        "id int, text string",
        *[(1, "ANN@example.org;ann@example.org\r\n555-0100")] * 2,
        (2, "émile@example.org  (555-0100)"),
        (3, "x " * 50000 + "Émile@EXAMPLE.org,ann@example.org"),
        (4, None),
    )
    leaks_df = find_leaked_values(
        texts_df, ["id"], "text", contacts_df, ["email", "phone"]
    )
    assert row_multiset(leaks_df) == {
        (1, "email", 2): 1,
        (1, "phone", 1): 1,
        (3, "email", 3): 1,
    }


@pytest.fixture
def wide(spark):
    """Provide a table whose cardinality far exceeds the capacity of any sketch."""
    skewed_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 99 = 1 THEN -2 WHEN id % 210 = 2 THEN -3 ELSE id END AS hot"
    return {
        "t": spark.range(0, 400_000, 1, 70).selectExpr(
            "id", "id + 300000 AS later", skewed_expr, "bigint(NULL) AS void"
        )
    }


def test_estimates_domain_sizes(wide):
    report = domain_sizes(
        wide, Policy({"t": dict.fromkeys(["id", "void"], Rule.from_set())})
    ).orderBy("column_name")
    assert [row[3:] for row in report.collect()] == [
        (400_000, pytest.approx(400_000, rel=0.05)),
        (0, 0),
    ]


def test_finds_heavy_hitters(wide):
    report = find_heavy_hitters(
        wide, [ColumnRef("t", name) for name in ("id", "hot", "void")]
    ).orderBy("hot_value")
    assert [row[1:] for row in report.collect()] == [
        ("hot", -2, pytest.approx(400_000 / 99, abs=2000), 400_000),
        ("hot", -1, pytest.approx(400_000 / 3, abs=2000), 400_000),
    ]


def test_estimates_domain_overlap(wide):
    report = estimate_domain_overlap(
        wide, [ColumnRef("t", name) for name in ("void", "later", "id")]
    )
    assert [tuple(row) for row in report.collect()] == [
        (
            "t.id",
            "t.later",
            pytest.approx(700_000, rel=0.05),
            pytest.approx(100_000, abs=35_000),
        ),
        ("t.id", "t.void", pytest.approx(400_000, rel=0.05), 0),
        ("t.later", "t.void", pytest.approx(400_000, rel=0.05), 0),
    ]


def create_examples_df(spark, label_expr):
    kind_expr = "CASE WHEN id = 399 THEN 'unseen' WHEN id % 4 > 0 THEN string(id % 4) END AS kind"
    amount_expr = "CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id % 7 END AS amount"
    return spark.range(400).selectExpr(
        "id", kind_expr, amount_expr, f"{label_expr} AS flag"
    )


def scores(df):
    return column(
        predict_flag(df, "id", "flag", F.col("id") < 300, ["kind"], ["amount"]).orderBy(
            "id"
        ),
        "score",
    )


def test_predict_flag_learns_without_label_leakage(spark):
    predictions = scores(create_examples_df(spark, "id % 2 = 0"))
    assert (
        min(predictions[0::2]) > 0.9
        and max(predictions[1:-1:2]) < 0.1
        and 0.2 < predictions[-1] < 0.8
    )
    assert scores(
        create_examples_df(spark, "id % 2 = int(id >= 300)")
    ) == pytest.approx(predictions)


def test_predict_flag_scores_one_half_with_single_training_class(spark):
    assert scores(create_examples_df(spark, "id >= 300")) == [0.5] * 100
