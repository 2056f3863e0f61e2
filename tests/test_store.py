import pytest

from tests.support import (
    row_multiset,
    column,
    fail_on_condition,
    create_df,
    list_stored_files,
    read_stored_values,
)
from veilframe import Site, Store
from veilframe.operators.sizing import fits_broadcast
from veilframe.operators.upserts import UpsertTable
from veilframe.session import run_concurrently
from veilframe.sources.folders import (
    contains_files,
    materialize,
    new_temp_path,
    scratch_scope,
)
from veilframe.sources.store import ConcurrentWriteError, Load


def ids(store, name):
    return sorted(column(store.read(name), "id"))


def test_temp_paths_are_under_shared_checkpoint_dir(spark):
    temp_path = new_temp_path(spark, "test")
    assert temp_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(2))
    with scratch_scope():
        scoped_dfs = run_concurrently(
            spark, materialize, [spark.range(1), spark.range(3)]
        )
        assert [df.count() for df in scoped_dfs] == [1, 3]
    assert [
        contains_files(spark, df.inputFiles()[0]) for df in (unscoped_df, *scoped_dfs)
    ] == [True, False, False]


def test_replace_overwrites_rows_and_schema_and_deletes_old_files(spark, site):
    site.release.replace(
        "people", create_df(spark, "id int, name string", (1, "old name"))
    )
    site.release.replace(
        "people", create_df(spark, "`group` string, `a.b` int", ("new", 2))
    )
    assert [row.asDict() for row in site.release.read("people").collect()] == [
        {"group": "new", "a.b": 2}
    ]
    assert read_stored_values(site.release) == {"new", 2}


def test_failed_write_is_never_visible(spark, site):
    failing_df = fail_on_condition(spark.range(10, 20), "id = 19")
    with pytest.raises(Exception, match="stopped on purpose"):
        site.release.replace("numbers", failing_df)
    assert site.release.names() == []

    site.release.append("numbers", spark.range(2))
    for write in (site.release.append, site.release.rewrite):
        with pytest.raises(Exception, match="stopped on purpose"):
            write("numbers", failing_df)
        assert ids(site.release, "numbers") == [0, 1]
    site.release.append("numbers", spark.range(2, 3))
    assert ids(site.release, "numbers") == [0, 1, 2]


def test_next_write_removes_orphaned_staging_data(spark, site):
    site.release.stage("people", create_df(spark, "name string", "left behind"))
    site.release.replace("people", create_df(spark, "name string", "published"))
    assert read_stored_values(site.release) == {"published"}


def test_replayed_batch_overwrites_previous_attempt(spark, site):
    for batch_id, start in [(0, 0), (0, 0), (1, 10), (1, 20)]:
        site.release.put_batch(
            "numbers", spark.range(start, start + 2), Load("stream", batch_id)
        )
    assert ids(site.release, "numbers") == [0, 1, 20, 21]
    assert fits_broadcast(site.release.read("numbers"))


@pytest.mark.parametrize("present", [0, 1], ids=["creating", "adding"])
def test_concurrent_write_conflict_aborts_slower_writer(spark, site, present):
    def simulate_concurrent_write(_stored_df):
        site.vault.append("numbers", spark.range(5, 6))
        return spark.range(5, 7)

    if present:
        site.vault.append("numbers", spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        site.vault.extend("numbers", simulate_concurrent_write)
    assert ids(site.vault, "numbers") == [*range(present), 5]


def test_rewrite_compacts_loads_into_one(spark, site):
    for row_id in range(3):
        site.vault.append(
            "numbers",
            create_df(spark, "id int, scope string", (row_id, "a")),
            ["scope"],
        )
    site.vault.rewrite("numbers", site.vault.read("numbers"))
    assert {path.parts[-3:-1] for path in list_stored_files(site.vault)} == {
        ("veil_load=0", "scope=a")
    }
    assert ids(site.vault, "numbers") == [0, 1, 2]


def test_loads_are_auto_compacted_and_interrupted_compaction_preserves_rows(
    spark, site, monkeypatch
):
    def write_batch(batch_id):
        site.release.put_batch(
            "numbers",
            spark.range(batch_id, batch_id + 1, 1, 1),
            Load("stream", batch_id),
        )

    def simulate_failure(*_):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr("veilframe.sources.store.LOADS_PER_MERGE", 2)
    for batch_id in range(3):
        write_batch(batch_id)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(Store, "drop_partition", simulate_failure)
        write_batch(3)
    assert ids(site.release, "numbers") == [0, 1, 2]
    for batch_id in [*range(3, 10), 9]:
        write_batch(batch_id)
    assert ids(site.release, "numbers") == list(range(10))
    assert len({path.parent for path in list_stored_files(site.release)}) == 3


def test_append_rejects_mismatched_columns(spark, site):
    site.release.append("numbers", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        site.release.append("numbers", spark.range(1).toDF("other"))


@pytest.mark.parametrize("year", [2023, None])
def test_single_partition_can_be_replaced_or_dropped(spark, site, year):
    schema = "id int, year int"
    site.release.replace(
        "sales", create_df(spark, schema, (1, 2022), (2, year)), ["year"]
    )
    other_partition_files = [
        path for path in list_stored_files(site.release) if "year=2022" in str(path)
    ]

    site.release.replace_partitions("sales", create_df(spark, schema, (3, year)))
    assert ids(site.release, "sales") == [1, 3]
    site.release.drop_partition("sales", "year", year)
    assert ids(site.release, "sales") == [1]
    assert list_stored_files(site.release) == other_partition_files


def test_drop_deletes_only_the_named_table(spark, site):
    for name in ("map", "map_two", "map__values"):
        site.vault.append(name, create_df(spark, "name string", name))
    site.vault.drop("map")
    site.vault.drop("map")
    assert (
        set(site.vault.names())
        == read_stored_values(site.vault)
        == {"map_two", "map__values"}
    )


def test_site_can_be_reopened_by_name(spark):
    location = new_temp_path(spark, "test")
    Site.open(spark, "reopened", location).vault.append("numbers", spark.range(1))
    assert ids(Site.open(spark, "reopened", location).vault, "numbers") == [0]
    with pytest.raises(RuntimeError, match="does not know"):
        Store(spark, "unaware", f"{location}/vault")


def test_site_open_rejects_warehouse_data_missing_from_catalog(spark):
    spark.range(1).write.parquet(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/earlier_vault.db/numbers"
    )
    with pytest.raises(RuntimeError, match="does not know"):
        Site.open(spark, "earlier")


@pytest.mark.parametrize("settle_at", [0, 100])
def test_upsert_keeps_highest_version_regardless_of_order(spark, site, settle_at):
    target = UpsertTable(site, "orders", ["id"], "version", settle_at)
    batches = [
        [(1, 1, "a"), (1, 0, "b"), (2, 0, "c"), (2, 0, "c"), (None, 0, "d")],
        [],
        [(1, 0, "b"), (2, 5, None), (3, None, "e"), (None, 1, "f")],
        [(2, 3, "g")],
    ]
    for batch in [*batches, batches[0]]:
        target.merge(create_df(spark, "id int, version int, note string", *batch))
    assert row_multiset(target.read()) == {
        (1, 1, "a"): 1,
        (2, 5, None): 1,
        (3, None, "e"): 1,
        (None, 1, "f"): 1,
    }
    assert site.release.names() == ["orders"] and list_stored_files(site.release) == []
    target.drop()
    assert list_stored_files(site.vault) == []


def test_small_upsert_avoids_rewrite_and_failed_upsert_leaves_table_readable(
    spark, site
):
    target = UpsertTable(site, "orders", ["id"], "version")
    target.merge(spark.range(5000).selectExpr("id", "0 AS version"))
    initial_files = set(list_stored_files(site.vault))
    with pytest.raises(Exception, match="stopped on purpose"):
        target.merge(
            fail_on_condition(spark.range(9).selectExpr("id", "2 AS version"), "id = 8")
        )
    target.merge(spark.range(3).selectExpr("id", "1 AS version"))
    assert initial_files < set(list_stored_files(site.vault))
    assert row_multiset(target.read().select("version")) == {(0,): 4997, (1,): 3}
