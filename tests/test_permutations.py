import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, executed_plan, create_df, settings
from veilframe import Secret
from veilframe.operators import permutations
from veilframe.operators.domains import column_domain, union_domain
from veilframe.operators.permutations import permutation, random_rank


def create_values_df(spark, count):
    return spark.range(0, 3 * count, 3).toDF("fromvalue")


def reference_permutation(positions, breakpoints):
    """Build the permutation without bucketing: values between two breakpoints form a cycle, ordered by position."""
    cycles = defaultdict(list)
    for value in sorted(positions, key=positions.get):
        cycles[sum(point > positions[value] for point in breakpoints)].append(value)
    return {
        value: mapped_value
        for cycle in cycles.values()
        for value, mapped_value in zip(cycle, cycle[1:] + cycle[:1])
    }


def test_union_domain_deduplicates_exact_values_and_drops_nulls(spark):
    first_df = create_df(
        spark, "a string, b string", ("x", "X"), ("x", None), ("", "NULL")
    )
    second_df = create_df(spark, "c string", "x ", "é", "é")
    values_df = union_domain([(first_df, ["a", "b", "a"]), (second_df, ["c"])])
    assert row_multiset(values_df) == {
        (value,): 1 for value in ("x", "X", "", "NULL", "x ", "é", "é")
    }


@pytest.mark.parametrize("count", [0, 1, 2, 7, 20000])
def test_permutation_is_one_to_one(spark, count):
    pairs = permutation(create_values_df(spark, count)).collect()
    assert sorted(pair.fromvalue for pair in pairs) == list(range(0, 3 * count, 3))
    assert sorted(pair.tovalue for pair in pairs) == list(range(0, 3 * count, 3))


@pytest.mark.parametrize(
    "value",
    [
        "string(id)",
        "binary(string(id))",
        "id > 9",
        "id / 7",
        "struct(id % 9, id % 5)",
        "timestamp_seconds(id)",
    ],
)
def test_values_of_any_type_can_be_permuted(spark, value):
    values_df = column_domain(spark.range(300), F.expr(value))
    pairs = permutation(values_df).collect()
    assert (
        Counter((pair.fromvalue,) for pair in pairs)
        == Counter((pair.tovalue,) for pair in pairs)
        == row_multiset(values_df)
    )


def test_permutation_randomizes_entire_domain(spark):
    mapping = np.array(
        permutation(create_values_df(spark, 20000)).orderBy("fromvalue").collect()
    ).T
    assert abs(np.corrcoef(mapping)[0, 1]) < 0.05
    assert (mapping[0] == mapping[1]).sum() <= 12
    assert (np.abs(np.diff(mapping[1])) == 3).sum() <= 20


@pytest.mark.parametrize("count", [5, 300, 30000])
def test_bucketed_permutation_matches_reference_implementation(spark, count):
    secret = Secret()
    values_df = create_values_df(spark, count)
    positions = dict(
        permutations._assign_positions(values_df, secret)
        .select("fromvalue", "position")
        .collect()
    )
    assert dict(permutation(values_df, secret).collect()) == reference_permutation(
        positions, permutations._cycle_breakpoints(secret)
    )


def test_all_permutations_of_four_values_are_equally_likely():
    rng, num_trials = random.Random(7), 4800
    outcomes = Counter()
    for trial in range(num_trials):
        positions = {value: rng.getrandbits(63) for value in "abcd"}
        mapping = reference_permutation(
            positions, permutations._cycle_breakpoints(Secret(str(trial)))
        )
        outcomes["".join(mapping[value] for value in "abcd")] += 1
    expected = num_trials / 24
    assert len(outcomes) == 24
    # The threshold is the 99.9th percentile of the chi-squared distribution with 23 degrees of freedom.
    assert sum((count - expected) ** 2 / expected for count in outcomes.values()) < 49.7


@pytest.mark.parametrize("operator", [permutation, random_rank])
def test_result_depends_on_secret_but_not_partitioning(spark, operator):
    secret = Secret()
    values_df = create_values_df(spark, 2000)
    expected = row_multiset(operator(values_df, secret))
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert row_multiset(operator(values_df.repartition(5), secret)) == expected
    assert len(expected & row_multiset(operator(values_df))) <= 12


@pytest.mark.parametrize("count", [0, 1, 20000])
def test_ranks_have_no_gaps_or_ties(spark, count):
    assert sorted(
        row.row_num for row in random_rank(create_values_df(spark, count)).collect()
    ) == list(range(1, count + 1))


def test_permutation_reuses_shuffle_exchange(spark):
    assert "ReusedExchange" in executed_plan(permutation(create_values_df(spark, 1000)))


@pytest.mark.parametrize("operator", [permutation, random_rank])
def test_domain_is_distributed_across_partitions(spark, operator):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = operator(create_values_df(spark, 40000))
        plan = executed_plan(result_df)
        max_partition_rows = max(
            row["count"]
            for row in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert "SinglePartition" not in plan and "Join" not in plan
    assert max_partition_rows < 40000 / 4
