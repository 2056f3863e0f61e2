import pytest

from tests.support import row_multiset, create_df
from veilframe import (
    ColumnRef,
    Match,
    Policy,
    PolicyError,
    Rule,
    Strategy,
    load_policy,
    read_lines,
)
from veilframe.audits.configuration import validate_policy_lines, validate_references
from veilframe.plans.objects import published_views, stored_maps, published_view_name

PERMUTATION_RULE = Rule.pseudonym_from_set()
FOREIGN_KEY_CHAIN = {("s.c", "id"): ("s.b", "id"), ("s.b", "id"): ("s.a", "id")}


def config(spark, *lines, name="file"):
    rows = [
        (name, line_no, line.replace("|", "\t"))
        for line_no, line in enumerate(["header", *lines], start=1)
    ]
    return create_df(spark, "file_name string, line_no int, line_text string", *rows)


@pytest.mark.parametrize(
    "arguments",
    [
        {"strategy": "Scramble"},
        {"strategy": Strategy.SET_NULL, "required": True},
        {"strategy": Strategy.DEFAULT, "required": True, "default": "NULL"},
        {"strategy": Strategy.RANDOM, "declared_type": "geography"},
        {"strategy": Strategy.PSEUDONYM, "declared_type": "decimal"},
        {"strategy": Strategy.FROM_SET, "match": Match.DIGEST},
        {"strategy": Strategy.PSEUDONYM_FROM_SET, "per_row": True},
    ],
)
def test_rejects_invalid_rule(arguments):
    with pytest.raises(PolicyError):
        Rule(**arguments)


def test_domain_is_direct_parent_unless_follow_chains_is_set():
    tables = {name: {"id": PERMUTATION_RULE} for name in ("s.a", "s.b", "s.c")}
    assert Policy(tables, FOREIGN_KEY_CHAIN).domain_of(ColumnRef("s.c", "id")) == (
        "s.b",
        "id",
    )
    assert not Policy(tables, FOREIGN_KEY_CHAIN).keeps_join(ColumnRef("s.c", "id"))
    assert Policy(tables, FOREIGN_KEY_CHAIN, follow_chains=True).domain_of(
        ColumnRef("s.c", "id")
    ) == ("s.a", "id")
    assert Policy(tables, FOREIGN_KEY_CHAIN, follow_chains=True).keeps_join(
        ColumnRef("s.c", "id")
    )


def test_foreign_key_chain_stops_at_parent_with_different_strategy():
    policy = Policy(
        {"s.b": {"id": Rule.keep()}, "s.c": {"id": PERMUTATION_RULE}},
        FOREIGN_KEY_CHAIN,
        follow_chains=True,
    )
    assert policy.domain_of(ColumnRef("s.c", "id")) == ("s.b", "id")


def test_rejects_cycle_of_permuted_keys():
    tables = {name: {"id": PERMUTATION_RULE} for name in ("s.a", "s.b", "s.c")}
    with pytest.raises(PolicyError, match="cycle"):
        Policy(
            tables,
            FOREIGN_KEY_CHAIN | {("s.a", "id"): ("s.b", "id")},
            follow_chains=True,
        )


def test_each_map_is_planned_once():
    rules = {
        "buyer": PERMUTATION_RULE,
        "seller": PERMUTATION_RULE,
        "price": Rule.pseudonym("numeric(38, 6)"),
        "cost": Rule.pseudonym("numeric(38,6)"),
        "code": Rule.pseudonym_per_table("nchar(2)"),
        "email": Rule.pseudonym("nchar(2)", Match.IGNORE_CASE),
    }
    foreign_keys = {
        ("s.deals", name): ("s.people", "id") for name in ("buyer", "seller")
    }
    assert {
        spec.name: len(spec.users)
        for spec in stored_maps(Policy({"s.deals": rules}, foreign_keys))
    } == {
        "s_people_id_RandomPseudonymFromSetMap": 2,
        "numeric_38_6_RandomPseudonymMap": 2,
        "nchar_2_RandomPseudonymPerTableMap": 1,
        "nchar_2_IgnoreCase_RandomPseudonymMap": 1,
    }


def test_rejects_colliding_map_and_view_names():
    with pytest.raises(PolicyError, match="both be stored"):
        stored_maps(
            Policy({"a.b": {"c_d": PERMUTATION_RULE}, "a.b_c": {"d": PERMUTATION_RULE}})
        )
    with pytest.raises(PolicyError, match="both be published"):
        published_views(
            Policy({"a.b_c": {"x": Rule.keep()}, "a_b.c": {"x": Rule.keep()}})
        )


def test_table_names_with_special_characters_get_unique_valid_view_names():
    view_names = {
        published_view_name(table)
        for table in ("s.order lines", "s.order-lines", "s.order_lines")
    }
    assert len(view_names) == 3 and all(name.isidentifier() for name in view_names)


def test_load_policy_handles_crlf_and_lf_and_duplicate_or_interleaved_rules(
    spark, tmp_path
):
    policy_text = (
        "table|column|type|nullable|strategy|default\r\n"
        's.a|price|"decimal(8,2)"|NOT NULL|None|\r\n'
        "s.b|id|int|NO|None|\r\n"
        "s.a|id|int|NULL|Set Null|\r\n"
        "s.a|nickname|int|NULL|None|\r\n"
        's.a|price|"decimal(8,2)"|NOT NULL|Random|\r\n'
    )
    references_text = "c|c|p|p\ns.a|id|s.a|price\ns.a|id|s.b|id\ns.a|id|s.gone|id"
    (tmp_path / "policy.tsv").write_bytes(policy_text.replace("|", "\t").encode())
    (tmp_path / "references.tsv").write_bytes(
        references_text.replace("|", "\t").encode()
    )
    tables = {
        "s.a": create_df(spark, "id int, price decimal(8,2)"),
        "s.b": create_df(spark, "id int"),
    }

    policy = load_policy(
        tables,
        *(
            read_lines(spark, f"{tmp_path}/{name}.tsv")
            for name in ("policy", "references")
        ),
    )

    assert list(policy.tables["s.a"].items()) == [
        ("price", Rule(Strategy.RANDOM, "decimal(8,2)", required=True)),
        ("id", Rule(Strategy.SET_NULL, "int")),
    ]
    assert policy.output_tables() == ["s.a", "s.b"]
    assert policy.foreign_keys == {("s.a", "id"): ("s.b", "id")}


def test_all_invalid_lines_are_reported_together(spark):
    tables = {"t": create_df(spark, "a int")}
    config_dfs = config(
        spark, "t|a|int|NO|Set Null|", "t|a|int|NO|None|", name="policy"
    ), config(spark, "t|a", name="keys")
    with pytest.raises(
        PolicyError, match="policy line 2: set_null\nkeys line 2: field_count"
    ):
        load_policy(tables, *config_dfs)
    assert load_policy(tables, *config_dfs, skip_faulty=True).output_tables() == ["t"]


def test_validate_policy_lines_reports_first_error_per_line(spark):
    expected = {
        "": "field_count",
        "t|a|int|NO|None||": "field_count",
        "t|a|int|NO|none|NULL": "unknown_strategy",
        "t|a|int|NO|Set Null|NULL": "null_default",
        "t|a|int|NOT NULL|Set Null|\r": "set_null",
        "t|a|decimal|NULL|Random|": "no_draw",
        "t|a|geography|NULL|RandomFromSet|NULL": None,
    }
    report_df = validate_policy_lines(
        config(spark, *expected).union(config(spark, "t|a|int|NO|None|", name="good"))
    )
    rows = report_df.orderBy("file_name", "line_no").collect()
    assert [row.fault for row in rows] == [*expected.values(), None]
    assert [row.file_ok for row in rows] == [False] * len(expected) + [True]


def test_validate_references_reports_status_and_root_column(spark):
    catalog_df = create_df(
        spark,
        "table_name string, column_name string",
        *[("t", name) for name in "abcdefgh"],
    )
    expected = {
        "t|a|t|h": ("overridden", None),
        "t|a|t|b": ("ok", "t.c"),
        "t|b|t|c": ("ok", "t.c"),
        "t|b|t|gone": ("unknown_parent", None),
        "t|A|t|gone": ("unknown_child", None),
        "t|a,b|t|c": ("composite", None),
        "t|a|t": ("field_count", None),
        "t|d|t|e": ("cycle", None),
        "t|e|t|d": ("cycle", None),
        "t|f|t|e": ("ok", None),
        "t|g|t|g": ("cycle", None),
    }
    lines_df = config(spark, *expected).union(config(spark, "t|c|t|a", name="other"))
    expected_rows = [
        ("file", line_no, *result)
        for line_no, result in enumerate(expected.values(), start=2)
    ]
    assert set(row_multiset(validate_references(lines_df, catalog_df))) == {
        *expected_rows,
        ("other", 2, "ok", "t.a"),
    }
