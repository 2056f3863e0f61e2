"""Test recovery from executor loss, where Spark recomputes the lost shuffle outputs and reuses the rest."""

import pytest

from tests.support import row_multiset, settings
from veilframe import Rule, mask_rows
from veilframe.operators.permutations import permutation
from veilframe.sources.folders import materialize


def lose_every_other_shuffle_output(spark, shuffle_ids):
    tracker = spark._jsc.sc().env().mapOutputTracker()
    for shuffle_id in shuffle_ids:
        for map_index, map_status in list(
            enumerate(tracker.shuffleStatuses().apply(shuffle_id).mapStatuses())
        )[::2]:
            tracker.unregisterMapOutput(shuffle_id, map_index, map_status.location())


def get_shuffle_ids(spark):
    ids_str = (
        spark._jsc.sc().env().mapOutputTracker().shuffleStatuses().keys().mkString(" ")
    )
    return set(map(int, ids_str.split()))


def assert_recovers_from_shuffle_loss(spark, df):
    existing_shuffle_ids = get_shuffle_ids(spark)
    expected = row_multiset(df)
    new_shuffle_ids = get_shuffle_ids(spark) - existing_shuffle_ids
    assert len(new_shuffle_ids) > 1
    lose_every_other_shuffle_output(spark, new_shuffle_ids)
    assert row_multiset(df) == expected


def test_permutation_is_deterministic_after_shuffle_loss(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_recovers_from_shuffle_loss(
            spark,
            permutation(
                spark.range(20000).selectExpr("id % 9000 AS fromvalue").distinct()
            ),
        )


@pytest.mark.parametrize("from_files", [False, True])
def test_large_lookups_do_not_drop_or_duplicate_rows(
    spark, nothing_is_small, from_files
):
    df = spark.range(60000).selectExpr(
        "id", "if(id % 3 = 0, 1, id) AS a", "if(id % 2 = 0, NULL, id) AS b"
    )
    df = materialize(df) if from_files else df.repartition(5, "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_recovers_from_shuffle_loss(
            spark,
            mask_rows(
                df, {"id": Rule.keep(), "a": Rule.from_set(), "b": Rule.from_set()}
            ),
        )
