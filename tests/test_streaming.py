from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import row_multiset, column, create_df, list_stored_files
from veilframe import ColumnRef, Masker, Policy, Rule
from veilframe.operators.upserts import UpsertTable
from veilframe.plans.objects import published_view_name
from veilframe.streaming.arrivals import StreamConfig, read_parquet_stream
from veilframe.streaming.masking import (
    mask_into_replica,
    mask_streams,
    mask_with_fixed_maps,
    quarantine_name,
)
from veilframe.streaming.monitoring import monitor_unmapped


class CrashingProgress(StreamConfig):
    """Stream config that fails after writing the second micro-batch, before it is committed to the checkpoint."""

    def for_each_batch(self, stream_df, handler):
        def handle_and_crash(batch_df, load):
            handler(batch_df, load)
            if load.number == 1:
                raise RuntimeError("stopped on purpose")

        return super().for_each_batch(stream_df, handle_and_crash)


@pytest.fixture
def arriving(spark, tmp_path_factory):
    """Return a factory for streams that deliver each list of rows as one micro-batch."""

    def create_stream(schema, *batches):
        input_dir = str(tmp_path_factory.mktemp("arrivals"))
        for batch in batches:
            create_df(spark, schema, *batch).coalesce(1).write.mode("append").parquet(
                input_dir
            )
        return read_parquet_stream(
            spark, input_dir, StructType.fromDDL(schema), files_per_batch=1
        )

    return create_stream


@pytest.fixture
def run_through_a_crash(tmp_path):
    def run(start_query):
        with pytest.raises(Exception, match="stopped on purpose"):
            start_query(CrashingProgress(str(tmp_path))).awaitTermination()
        start_query(StreamConfig(str(tmp_path))).awaitTermination()

    return run


def test_removes_duplicates_regardless_of_arrival_time(
    site, arriving, run_through_a_crash
):
    batches = [
        [(5, "a"), (5, "a")],
        [(9, "b"), (1, "c")],
        [],
        [(5, "a"), (1, "c"), (0, "d")],
    ]
    stream_df = arriving("id long, guid string", *batches)
    masker = Masker(
        Policy({"t": {"id": Rule.keep(), "guid": Rule.random("uniqueidentifier")}}),
        site.vault,
    )
    run_through_a_crash(
        lambda config: mask_streams(
            masker, {"t": stream_df}, site.release, config, {"t": ["id"]}
        )
    )
    published_df = site.release.read(published_view_name("t"))
    assert (
        sorted(column(published_df, "id")) == [0, 1, 5, 9]
        and len(set(column(published_df, "guid"))) == 4
    )


def test_preserves_referential_integrity_when_child_rows_arrive_first(
    site, arriving, run_through_a_crash
):
    def make_rows(keys):
        return [(key, key, f"account {key % 2}") for key in keys]

    schema = "id long, tag long, account string"
    streams = {
        "orders": arriving(
            schema,
            make_rows(range(5)),
            make_rows(range(5, 10)),
            make_rows(range(10, 20)),
        ),
        "lines": arriving(schema, make_rows(range(8, 25)), make_rows(range(10))),
    }
    rules = {
        "id": Rule.pseudonym_from_set(),
        "tag": Rule.keep(),
        "account": Rule.pseudonym("char(9)"),
    }
    masker = Masker(
        Policy(dict.fromkeys(streams, rules), {("lines", "id"): ("orders", "id")}),
        site.vault,
    )
    run_through_a_crash(
        lambda config: mask_streams(masker, streams, site.release, config)
    )

    id_pairs = masker.stored_pairs(ColumnRef("orders", "id")).collect()
    assert (
        sorted(pair.fromvalue for pair in id_pairs)
        == sorted(pair.tovalue for pair in id_pairs)
        == list(range(25))
    )
    account_map = dict(masker.stored_pairs(ColumnRef("orders", "account")).collect())
    for table, keys in (("orders", range(20)), ("lines", [*range(8, 25), *range(10)])):
        expected = [
            (dict(id_pairs)[key], tag, account_map[account])
            for key, tag, account in make_rows(keys)
        ]
        assert sorted(
            map(tuple, site.release.read(published_view_name(table)).collect())
        ) == sorted(expected)


def test_quarantines_rows_missing_from_fixed_map(
    spark, site, arriving, run_through_a_crash
):
    stream_df = arriving(
        "id int, buyer int", [(1, 7), (2, 99)], [(3, None), (4, 98)], [(1, 7)]
    )
    policy = Policy(
        {"t": {"id": Rule.keep(), "buyer": Rule.pseudonym_from_set()}},
        {("t", "buyer"): ("people", "id")},
    )
    masker = Masker(policy, site.vault)
    masker.extend_maps({"people": create_df(spark, "id int", 7)})
    map_files = list_stored_files(site.vault)
    run_through_a_crash(
        lambda config: mask_with_fixed_maps(
            masker, "t", stream_df, site.release, config
        )
    )

    assert row_multiset(site.release.read(published_view_name("t"))) == {
        (1, 7): 2,
        (3, None): 1,
    }
    assert row_multiset(site.vault.read(quarantine_name("t"))) == {
        (2, 99): 1,
        (4, 98): 1,
    }
    assert [
        path for path in list_stored_files(site.vault) if "quarantine" not in str(path)
    ] == map_files


def test_replica_keeps_highest_version_per_key(site, arriving, run_through_a_crash):
    stream_df = arriving(
        "id int, version int, note string",
        [(1, 2, None), (2, 0, "a")],
        [(1, 1, "b")],
        [(2, 1, "c")] * 2,
    )
    masker = Masker(
        Policy({"t": dict.fromkeys(stream_df.columns, Rule.keep())}), site.vault
    )
    replica = UpsertTable(site, "replica", ["id"], "version")
    run_through_a_crash(
        lambda config: mask_into_replica(masker, "t", stream_df, replica, config)
    )
    assert row_multiset(replica.read()) == {(1, 2, None): 1, (2, 1, "c"): 1}


def test_late_rows_are_counted_by_event_date(
    spark, site, arriving, run_through_a_crash
):
    monday = date(2024, 1, 1)
    friday = date(2024, 1, 5)
    stream_df = arriving(
        "day date, offer int",
        [(monday, 1), (monday, 8), (monday, None), (None, 8)],
        [(friday, 8), (monday, 8), (monday, 9)],
        [(friday, 1)],
    )
    site.vault.append("offers", create_df(spark, "fromvalue int, tovalue int", (1, 1)))
    run_through_a_crash(
        lambda config: monitor_unmapped(
            stream_df, "offer", F.col("day"), site.vault, "offers", "report", config
        )
    )
    assert row_multiset(site.vault.read("report")) == {
        (monday, 5, 1, 3, 2): 1,
        (friday, 2, 0, 1, 1): 1,
        (None, 1, 0, 1, 1): 1,
    }
