import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import GUID, row_multiset, column, executed_plan, create_df, settings
from veilframe import (
    MapError,
    Masker,
    Match,
    MissingDefaultError,
    Policy,
    PolicyError,
    Rule,
    Secret,
    Site,
    Unmatched,
    mask_rows,
)
from veilframe.sources.folders import materialize

# Dummy secret used only in tests.
SECRET = Secret("correct horse battery staple")
RUN_TIME = datetime(2024, 3, 10, 2, 30, 5)
RULES_BY_DRAW_KIND = {
    "random": Rule.random("bigint"),
    "shared": Rule.pseudonym("nvarchar(12)"),
    "private": Rule.pseudonym_per_table("bigint"),
    "shuffled": Rule.from_set(),
    "picked": Rule.from_set(per_row=True),
    "permuted": Rule.pseudonym_from_set(),
}


@pytest.fixture(scope="module")
def source(spark):
    """Return 300 rows in which every column to be masked holds the same 100 values, three times each."""
    return materialize(
        spark.range(300).selectExpr(
            "id", *[f"id % 100 AS {name}" for name in RULES_BY_DRAW_KIND], "0 AS other"
        )
    )


def test_random_strategies_differ_in_consistency_stability_and_domain(source, site):
    rules = {"id": Rule.keep()} | RULES_BY_DRAW_KIND
    first_run, second_run = (
        mask_rows(source, rules, vault=site.vault).orderBy("id").toPandas()
        for _ in range(2)
    )
    properties = {
        name: (
            first_run[name][:100].tolist() == first_run[name][100:200].tolist(),
            first_run[name].tolist() == second_run[name].tolist(),
            set(first_run[name]) <= set(range(100)),
        )
        for name in RULES_BY_DRAW_KIND
    }
    # Each tuple is (equal inputs give equal outputs, stable across runs, within the source domain).
    assert properties == {
        "random": (False, False, False),
        "shared": (True, True, False),
        "private": (True, True, False),
        "shuffled": (True, False, True),
        "picked": (False, False, True),
        "permuted": (True, True, True),
    }
    assert (
        Counter(first_run["shuffled"])
        == Counter(first_run["permuted"])
        == dict.fromkeys(range(100), 3)
    )


def test_selects_only_listed_columns_in_rule_order(source):
    masked_df = mask_rows(
        source, {"shared": Rule.set_null(), "random": Rule.omit(), "id": Rule.keep()}
    )
    assert masked_df.dtypes == [("shared", "bigint"), ("id", "bigint")]
    assert "ReadSchema: struct<id:bigint>" in executed_plan(masked_df)


def test_masked_result_is_stable_across_evaluations(source):
    masked_df = mask_rows(source, {"id": Rule.keep()} | RULES_BY_DRAW_KIND)
    assert row_multiset(masked_df) == row_multiset(masked_df.select("*"))


def test_secret_and_row_keys_make_masking_deterministic_with_or_without_vault(
    spark, source
):
    def run_masking(df, **options):
        return row_multiset(
            mask_rows(
                df,
                {"id": Rule.keep()} | RULES_BY_DRAW_KIND,
                "t",
                row_keys={"t": ["id"]},
                **options,
            )
        )

    expected = run_masking(source, secret=SECRET)
    assert run_masking(source, secret=SECRET, vault=Site.fresh(spark).vault) == expected
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert run_masking(source.repartition(7), secret=SECRET) == expected
    assert not run_masking(source, secret=Secret()) & expected


def test_per_row_sampling_from_large_domain_covers_all_values(source, nothing_is_small):
    value_counts = Counter(
        column(
            mask_rows(
                source.selectExpr("id % 5 AS v"), {"v": Rule.from_set(per_row=True)}
            ),
            "v",
        )
    )
    assert set(value_counts) == set(range(5)) and sum(value_counts.values()) == 300


def test_duplicate_rows_get_distinct_random_values(spark):
    duplicates_df = create_df(spark, "a string, b string", *[(None, None)] * 50)
    masked_rows = mask_rows(
        duplicates_df,
        {"a": Rule.random("uniqueidentifier"), "b": Rule.default_value("(newid())")},
    ).collect()
    guids = {guid for row in masked_rows for guid in row}
    assert len(guids) == 100 and all(re.fullmatch(GUID, guid) for guid in guids)


def test_pseudonyms_are_scoped_by_type_table_or_column(source, site):
    whole_table_rule = Rule.pseudonym_per_table("int", whole_table=True)
    variants = [
        Rule.pseudonym("int"),
        whole_table_rule,
        Rule.pseudonym_per_table("int"),
    ]
    rules = dict(zip(RULES_BY_DRAW_KIND, [rule for rule in variants for _ in range(2)]))
    tables = {"a": source.where("id = 5"), "b": source.where("id = 105")}
    masker = Masker(Policy({"a": rules, "b": rules}), site.vault)
    masker.extend_maps(tables)
    row_a, row_b = (masker.mask(tables, table).first() for table in tables)
    assert [len({*row_a[i : i + 2], *row_b[i : i + 2]}) for i in (0, 2, 4)] == [1, 2, 4]


@pytest.mark.parametrize(
    ("match", "distinct"), [(Match.EXACT, 7), (Match.DIGEST, 7), (Match.IGNORE_CASE, 4)]
)
@pytest.mark.parametrize("stored", [True, False])
def test_match_mode_determines_which_strings_share_a_pseudonym(
    spark, site, match, distinct, stored
):
    names_df = create_df(
        spark, "name string", "Éva", "ÉVA  ", "éva", " Éva", " ÉvA", "", " ", None
    )
    masked_df = mask_rows(
        names_df,
        {"name": Rule.pseudonym("char(20)", match)},
        vault=site.vault if stored else None,
    )
    values = column(masked_df, "name")
    assert values.count(None) == 1 and len(set(values) - {None}) == distinct


def test_unmatched_mode_controls_null_and_orphan_handling(spark, site):
    tables = {
        "parent": create_df(spark, "id int", 1, None),
        "child": create_df(spark, "ref int", 1, 9, None),
    }
    policy = Policy(
        {"child": {"ref": Rule.pseudonym_from_set()}},
        {("child", "ref"): ("parent", "id")},
    )
    Masker(policy, site.vault).extend_maps(tables)

    def mask_child(unmatched, **options):
        return row_multiset(
            Masker(policy, site.vault, unmatched=unmatched).mask(
                tables, "child", **options
            )
        )

    assert mask_child(Unmatched.NULL, count_unmatched="misses") == {
        (1, 0): 1,
        (None, 1): 1,
        (None, 0): 1,
    }
    assert mask_child(Unmatched.DROP) == {(1,): 1}
    with pytest.raises(Exception, match="child.ref holds a value that its map lacks"):
        mask_child(Unmatched.ERROR)


@pytest.mark.parametrize("values", [[], [None, None], [4]])
def test_handles_empty_and_single_value_domains(spark, site, values):
    df = create_df(spark, "id long", *values).selectExpr(
        *[f"id AS {name}" for name in RULES_BY_DRAW_KIND]
    )
    masked_rows = mask_rows(df, RULES_BY_DRAW_KIND, vault=site.vault).collect()
    assert [(row.shuffled, row.picked, row.permuted) for row in masked_rows] == [
        (value,) * 3 for value in values
    ]


def test_handles_special_column_names_and_nested_types(spark, site):
    df = spark.sql(
        "SELECT 1 AS `a.b`, 2 AS `group`, 3 AS fromvalue, 4 AS `x``y`, array(1) AS list, map(1, 2) AS m"
    )
    rules = dict(
        zip(
            df.columns,
            [Rule.pseudonym_from_set(), Rule.from_set(), Rule.from_set(), Rule.keep()],
        )
    )
    rules |= {"list": Rule.default_value("array(7)"), "m": Rule.set_null()}
    masked_df = mask_rows(df, rules, "odd table", vault=site.vault)
    assert masked_df.columns == df.columns and tuple(masked_df.first()) == (
        1,
        2,
        3,
        4,
        [7],
        None,
    )


@pytest.mark.parametrize(
    ("column_type", "default", "expected"),
    [
        ("decimal(19,4)", "((4.50))", Decimal("4.5")),
        ("boolean", "((1))", True),
        ("string", "(N'it''s (not) getdate() \\n!')", "it's (not) getdate() \\n!"),
        ("string", "''", ""),
        ("timestamp_ntz", "(GETDATE())", RUN_TIME),
        ("date", "getdate() + INTERVAL 1 DAY", date(2024, 3, 11)),
        ("int", "hidden + 1", 42),
        ("smallint", "hidden * 1000", None),
        ("int", "NULL", None),
    ],
)
def test_default_is_evaluated_on_source_row_and_cast_to_column_type(
    spark, column_type, default, expected
):
    df = create_df(spark, f"hidden int, value {column_type}", (41, None))
    masked_df = mask_rows(
        df,
        {"hidden": Rule.set_null(), "value": Rule.default_value(default)},
        run_time=RUN_TIME,
    )
    assert masked_df.dtypes == df.dtypes and masked_df.first().value == expected


def test_run_time_as_time_of_day_is_unaffected_by_dst_gap(spark):
    rules = {
        "a": Rule.default_value("getdate()", "time(7)"),
        "b": Rule.default_value("'06:00:00'", "time(7)"),
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        masked_df = mask_rows(
            create_df(spark, "a string, b string", ("", "")), rules, run_time=RUN_TIME
        )
        assert tuple(masked_df.first()) == ("02:30:05", "06:00:00")


def test_uses_defaults_declared_on_spark_table(spark, site):
    table = site.vault.qualified("with_defaults")
    spark.sql(f"CREATE TABLE {table} (status INT DEFAULT 3) USING parquet")
    spark.sql(f"INSERT INTO {table} VALUES (8)")
    assert column(
        mask_rows(spark.table(table), {"status": Rule.default_value()}), "status"
    ) == [3]


def test_reports_all_missing_or_invalid_defaults(spark):
    df = create_df(spark, "absent int, unfit int, garbled int, fine int")
    catalog_defaults = {
        ("t", "unfit"): "('many')",
        ("t", "garbled"): "((1)",
        ("t", "fine"): "((0))",
    }
    policy = Policy(
        {"t": dict.fromkeys(df.columns, Rule.default_value())},
        catalog_defaults=catalog_defaults,
    )
    with pytest.raises(MissingDefaultError) as exc_info:
        Masker(policy).mask({"t": df}, "t")
    assert [ref.column for ref in exc_info.value.columns] == [
        "absent",
        "unfit",
        "garbled",
    ]


def test_error_identifies_missing_column_or_unpopulated_map(source, site):
    with pytest.raises(PolicyError, match="t.nickname"):
        mask_rows(source, {"nickname": Rule.keep()}, "t")
    with pytest.raises(MapError, match="int_RandomPseudonymMap"):
        Masker(Policy({"t": {"id": Rule.pseudonym("int")}}), site.vault).mask(
            {"t": source}, "t"
        )


def test_masking_runs_in_jvm_and_allows_predicate_pushdown(source, site):
    plan = executed_plan(mask_rows(source, RULES_BY_DRAW_KIND, vault=site.vault))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    rules = {"id": Rule.keep(), "shared": RULES_BY_DRAW_KIND["shared"]}
    assert "EqualTo(id,5)" in executed_plan(
        mask_rows(source, rules, vault=site.vault).where("id = 5")
    )


def test_keyed_pseudonyms_avoid_joins_and_do_not_leak_secret_in_plan(source):
    masked_df = mask_rows(source, {"id": Rule.pseudonym("bigint")}, secret=SECRET)
    assert "Join" not in executed_plan(masked_df) and "Exchange" not in executed_plan(
        masked_df
    )
    assert not re.search(
        "[0-9A-Fa-f]{64}|horse",
        masked_df._jdf.queryExecution().toString() + repr(SECRET),
    )
