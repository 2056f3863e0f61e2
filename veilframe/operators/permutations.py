"""Random orderings and permutations of a domain of any size.

Each value is assigned a secret sort position from a keyed hash. The position range is split into
equal-width buckets, each bucket is sorted independently, and one summary row per bucket links the
buckets together. A task only processes its own buckets, the result is independent of the bucket
count, and positions are deterministic across task retries.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilframe.frames import create_local_df
from veilframe.functions.seeds import Secret, keyed_seed
from veilframe.operators.sizing import shuffle_partitions
from veilframe.sources.folders import materialize

_POSITION_BITS = 63
# Enough buckets per partition to balance the tasks, capped to limit the number of summary rows.
_BUCKETS_PER_PARTITION = 32
_MAX_BUCKET_BITS = 18
# About 44 breakpoints exhaust the position range, so this limit leaves a wide safety margin.
_MAX_BREAKPOINTS = 128

# A cycle's ID is the number of breakpoints above it. Nearly all values fall in the first few cycles.
_CYCLE_FAST_PATH_SQL = " ".join(
    f"WHEN position >= get(breaks, {i}) THEN {i}" for i in range(8)
)

# Link each value to the next within its bucket, and each bucket's last value to the next bucket of
# its cycle. Both branches of the union reuse the same shuffle by bucket.
_LINK_CYCLES_SQL = f"""
WITH members AS (
    SELECT fromvalue, position, bucket,
           CASE {_CYCLE_FAST_PATH_SQL}
                ELSE int(array_position(sort_array(array_append(breaks, position), false), position)) - 1
           END AS cycle
    FROM {{placed}}
    DISTRIBUTE BY bucket
),
inside AS (
    SELECT fromvalue, lead(fromvalue) OVER (PARTITION BY bucket, cycle ORDER BY position, fromvalue) AS tovalue
    FROM members
),
ends AS (
    SELECT bucket, cycle, min(struct(position, fromvalue)) AS head, max(struct(position, fromvalue)) AS tail
    FROM members
    GROUP BY bucket, cycle
)
SELECT fromvalue, tovalue FROM inside WHERE tovalue IS NOT NULL
UNION ALL
SELECT tail.fromvalue, coalesce(lead(head.fromvalue) OVER along, first(head.fromvalue) OVER along)
FROM ends
WINDOW along AS (PARTITION BY cycle ORDER BY bucket)
"""


def permutation(values: DataFrame, secret: Secret | None = None) -> DataFrame:
    """A uniformly random one-to-one mapping of a domain onto itself, as (fromvalue, tovalue).

    The line is broken at a uniform point, what lies below is broken again, and so on. The values
    on each piece form a cycle: each maps to the next, and the last to the first. Pieces made like
    this have exactly the cycle lengths of a uniform permutation (Pitman, Combinatorial Stochastic
    Processes, chapter 3), so one sort does the work of two global rankings and their join.

    A value may map to itself: ruling that out would give away both values of a two-value domain.
    """
    spark = values.sparkSession
    secret = secret or Secret()
    return spark.sql(
        _LINK_CYCLES_SQL,
        placed=_assign_positions(values, secret).withColumn(
            "breaks", _opaque_array(spark, _cycle_breakpoints(secret))
        ),
    )


def permutation_sql(spark: SparkSession, values: str, secret_query: str) -> str:
    """Build SQL for a `permutation` of the query `values`.

    `secret_query` must return a single row with a string column named `secret`.
    """
    append_breakpoint_sql = "array_append(points, pmod(xxhash64(sha2(secret || step, 256)), greatest(element_at(points, -1), 1)))"
    breakpoints_sql = f"aggregate(sequence(1, {_MAX_BREAKPOINTS}), array({2**_POSITION_BITS - 1}L), (points, step) -> {append_breakpoint_sql})"
    position_sql = f"shiftrightunsigned(xxhash64(sha2(({secret_query}) || ':' || xxhash64(fromvalue), 256)), {64 - _POSITION_BITS})"
    bucketed_sql = f"""(
        SELECT *, {_bucket_sql(spark)} AS bucket, (SELECT slice({breakpoints_sql}, 2, {_MAX_BREAKPOINTS}) FROM ({secret_query})) AS breaks
        FROM (SELECT fromvalue, {position_sql} AS position FROM ({values}))
    )"""
    return _LINK_CYCLES_SQL.format(placed=bucketed_sql)


def random_rank(values: DataFrame, secret: Secret | None = None) -> DataFrame:
    """Rank a domain from 1 to n in a uniformly random order, returning (fromvalue, row_num).

    The domain is materialized first so that bucket sizes and row numbers are computed from the same values.
    """
    bucketed_df = materialize(_assign_positions(values, secret or Secret()))
    bucket_sizes = dict(bucketed_df.groupBy("bucket").count().collect())
    bucket_offsets = list(
        accumulate(
            (
                bucket_sizes.get(bucket, 0)
                for bucket in range(max(bucket_sizes, default=0))
            ),
            initial=0,
        )
    )
    offset = _opaque_array(values.sparkSession, bucket_offsets)[F.col("bucket")]
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("bucket").orderBy("position", "fromvalue")
    )
    return bucketed_df.withColumn("place", rank_in_bucket).select(
        "fromvalue", (offset + F.col("place")).alias("row_num")
    )


def _assign_positions(values: DataFrame, secret: Secret) -> DataFrame:
    position = F.shiftrightunsigned(
        F.xxhash64(keyed_seed(secret, values, F.col("fromvalue"))), 64 - _POSITION_BITS
    )
    positions_df = values.select("fromvalue", position.alias("position"))
    return positions_df.selectExpr("*", f"{_bucket_sql(values.sparkSession)} AS bucket")


def _bucket_sql(spark: SparkSession) -> str:
    bucket_bits = min(
        (_BUCKETS_PER_PARTITION * shuffle_partitions(spark) - 1).bit_length(),
        _MAX_BUCKET_BITS,
    )
    return f"int(shiftright(position, {_POSITION_BITS - bucket_bits}))"


def _cycle_breakpoints(secret: Secret) -> list[int]:
    """Sample breakpoints, each uniformly below the previous one, until reaching zero (about 44 in total)."""
    breakpoints = [2**_POSITION_BITS]
    while breakpoints[-1]:
        breakpoints.append(
            secret.derive("break", str(len(breakpoints))).below(breakpoints[-1])
        )
    return breakpoints[1:]


def _opaque_array(spark: SparkSession, numbers: list[int]) -> Column:
    """Wrap a constant array in a scalar subquery so that, unlike a literal, it is not printed in query plans."""
    return create_local_df(spark, [(numbers,)], "numbers array<bigint>").scalar()
