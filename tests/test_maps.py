import pytest
from pyspark.sql import functions as F

from tests.support import (
    row_multiset,
    fail_on_condition,
    create_df,
    list_stored_files,
    read_stored_values,
)
from veilframe import MapError, Unmatched
from veilframe.operators import maps
from veilframe.operators.maps import (
    apply_map,
    extend_permutation,
    extend_pseudonyms,
    extend_unique_numbers,
    merge_map,
    permute_composite_key,
    prune_map,
    unmask_columns,
)
from veilframe.operators.permutations import permutation

MAPPING_SCHEMA = "fromvalue int, tovalue string"
MAP_EXTENDERS = {
    "pseudonyms": lambda vault, values_df: extend_pseudonyms(
        vault, "map", values_df, "bigint"
    ),
    "permutation": lambda vault, values_df: extend_permutation(vault, "map", values_df),
    "unique": lambda vault, values_df: extend_unique_numbers(
        vault, "map", values_df, 1000
    ),
}


def create_values_df(spark, *bounds):
    return spark.range(*bounds).toDF("fromvalue")


def read_stored_map(site, name="map"):
    pairs = site.vault.read(name).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


@pytest.mark.parametrize("kind", MAP_EXTENDERS)
def test_extending_map_preserves_existing_entries_even_after_failure(spark, site, kind):
    extend = MAP_EXTENDERS[kind]
    extend(site.vault, create_values_df(spark, 200))
    initial_map = read_stored_map(site)
    with pytest.raises(Exception, match="stopped on purpose"):
        extend(
            site.vault,
            fail_on_condition(create_values_df(spark, 100, 400), "fromvalue = 399"),
        )
    assert read_stored_map(site) == initial_map

    extend(site.vault, create_values_df(spark, 100, 400))
    extended_map = read_stored_map(site)
    files = list_stored_files(site.vault)
    assert (
        initial_map.items() < extended_map.items()
        and set(extended_map) == set(range(400))
        and len(set(extended_map.values())) == 400
    )
    extend(site.vault, create_values_df(spark, 400))
    assert list_stored_files(site.vault) == files
    if kind == "permutation":
        assert {extended_map[value] for value in range(200, 400)} == set(
            range(200, 400)
        )


def test_failed_write_commits_no_new_entries(spark, site, monkeypatch):
    extend_permutation(site.vault, "map", create_values_df(spark, 10))
    monkeypatch.setattr(
        maps,
        "permutation",
        lambda *args: fail_on_condition(permutation(*args), "tovalue = 500"),
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        extend_permutation(site.vault, "map", create_values_df(spark, 5000))
    assert len(read_stored_map(site)) == 10


def test_unique_numbers_fill_range_and_raise_when_exhausted(spark, site):
    extend_unique_numbers(site.vault, "map", create_values_df(spark, 60), 100)
    extend_unique_numbers(site.vault, "map", create_values_df(spark, 100), 100)
    assert set(read_stored_map(site).values()) == set(range(100))
    with pytest.raises(MapError, match="do not fit"):
        extend_unique_numbers(site.vault, "map", create_values_df(spark, 101), 100)


def test_scopes_are_mapped_and_extended_independently(spark, site):
    def extend_scope(scope, count):
        extend_pseudonyms(
            site.vault,
            "map",
            create_values_df(spark, count).withColumn("scope", F.lit(scope)),
            "bigint",
        )

    extend_scope("a", 50)
    files = set(list_stored_files(site.vault))
    extend_scope("b", 60)
    assert files < set(list_stored_files(site.vault))
    assert site.vault.read("map").select("tovalue").distinct().count() == 110


def test_rejects_values_wider_than_stored_map_type(spark, site):
    extend_pseudonyms(site.vault, "map", spark.sql("SELECT 1.5 AS fromvalue"), "int")
    with pytest.raises(MapError, match="too narrow"):
        extend_pseudonyms(
            site.vault, "map", spark.sql("SELECT 1.54 AS fromvalue"), "int"
        )


def test_merge_map_adds_missing_values_and_reports_conflicts(spark, site):
    site.vault.append(
        "map", create_df(spark, MAPPING_SCHEMA, (1, "a"), (2, "b"), (3, "c"))
    )
    incoming_df = create_df(
        spark, MAPPING_SCHEMA, (2, "b"), (3, "C"), (4, "d"), (None, "e")
    )
    assert set(row_multiset(merge_map(site.vault, "map", incoming_df))) == {
        (1, "a", "kept", None),
        (2, "b", "kept", None),
        (3, "c", "conflict", "C"),
        (4, "d", "added", None),
    }
    merge_map(site.vault, "map", incoming_df)
    assert read_stored_map(site) == {1: "a", 2: "b", 3: "c", 4: "d"}
    assert row_multiset(site.vault.read("map_conflicts")) == {(3, "c", "C"): 1}


def test_prune_map_purges_values_from_all_files_and_preserves_map_on_failure(
    spark, site
):
    for batch in (["gone", "kept"], ["also gone"]):
        extend_pseudonyms(
            site.vault, "map", create_df(spark, "fromvalue string", *batch), "char(9)"
        )
    initial_map = read_stored_map(site)
    with pytest.raises(Exception, match="stopped on purpose"):
        prune_map(
            site.vault,
            "map",
            fail_on_condition(spark.range(1), "id = 0").selectExpr(
                "string(id) AS fromvalue"
            ),
        )
    assert read_stored_map(site) == initial_map

    prune_map(
        site.vault, "map", create_df(spark, "fromvalue string", "kept", "never mapped")
    )
    assert read_stored_values(site.vault) == {"kept", initial_map["kept"]}
    extend_pseudonyms(
        site.vault, "map", create_df(spark, "fromvalue string", "gone"), "char(9)"
    )
    assert read_stored_map(site)["gone"] != initial_map["gone"]


def test_apply_map_never_leaks_unmapped_values(spark):
    df = create_df(spark, "value int", 1, 1, 2, 3, None)
    mapping_df = create_df(spark, MAPPING_SCHEMA, (1, "a"), (2, None))
    assert row_multiset(apply_map(df, "value", mapping_df, outcome="outcome")) == {
        ("a", "mapped"): 2,
        (None, "mapped"): 1,
        (None, "unmapped"): 1,
        (None, "null_input"): 1,
    }
    assert row_multiset(apply_map(df, "value", mapping_df, Unmatched.DROP)) == {
        ("a",): 2,
        (None,): 1,
    }
    assert apply_map(
        df.filter("value IS DISTINCT FROM 3"), "value", mapping_df, Unmatched.ERROR
    ).collect()
    with pytest.raises(Exception, match="its map lacks"):
        apply_map(df, "value", mapping_df, Unmatched.ERROR).collect()


def test_apply_map_rejects_duplicate_keys(spark):
    with pytest.raises(MapError, match="fromvalue"):
        apply_map(
            create_df(spark, "value int", 1),
            "value",
            create_df(spark, MAPPING_SCHEMA, (1, "a"), (1, "a")),
        )


def test_unmask_columns_requires_one_to_one_map(spark):
    masked_df = create_df(spark, "value string, other int", ("a", 5), (None, 6))
    assert row_multiset(
        unmask_columns(masked_df, {"value": create_df(spark, MAPPING_SCHEMA, (1, "a"))})
    ) == {(1, 5): 1, (None, 6): 1}
    with pytest.raises(MapError, match="tovalue"):
        unmask_columns(
            masked_df, {"value": create_df(spark, MAPPING_SCHEMA, (1, "a"), (2, "a"))}
        )


def test_composite_key_columns_are_permuted_together(spark, site):
    df = create_df(
        spark, "a int, b string", (1, "x"), (2, "y"), (3, "z"), (1, None), (None, "y")
    )
    masked_df = permute_composite_key(df, ["a", "b"], site.vault, "map")
    assert row_multiset(masked_df) == {
        (1, "x"): 1,
        (2, "y"): 1,
        (3, "z"): 1,
        (None, None): 2,
    }
