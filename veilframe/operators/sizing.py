"""Query plan inspection and size estimation. All broadcast decisions for data that can grow are made here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from veilframe.sources.folders import materialize

_NARROW_PLAN_NODES = {"Project", "Filter", "Generate", "Union"}
_FILE_RELATION = "HadoopFsRelation"
_CHEAP_SOURCES = {_FILE_RELATION, "InMemoryRelation", "LocalRelation", "Range"}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return a conservative size for `df`: the larger of its total source file size and the optimizer's estimate.

    The optimizer assumes that all strings are short, so its estimate alone can be far too low after
    a projection. Data of unknown size is treated as very large.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    source_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    return max(source_bytes, int(plan.stats().sizeInBytes()))


def estimate_shuffle_tasks(df: DataFrame) -> int:
    """Estimate how many tasks read a shuffle of `df` after adaptive query execution coalesces small partitions."""
    spark = df.sparkSession
    conf = spark._jsparkSession.sessionState().conf()
    if not (
        conf.adaptiveExecutionEnabled() and conf.coalesceShufflePartitionsEnabled()
    ):
        return shuffle_partitions(spark)
    bytes_per_task = conf.getConf(
        spark._jvm.org.apache.spark.sql.internal.SQLConf.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )
    return min(
        shuffle_partitions(spark),
        max(
            spark.sparkContext.defaultParallelism,
            estimate_size_in_bytes(df) // bytes_per_task,
        ),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` stay within `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimate_size_in_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_plain_file_scan(df: DataFrame) -> bool:
    """Return whether `df` is read from files without a shuffle, so that row order is stable across task retries."""
    return _source_node_types(df._jdf.queryExecution().optimizedPlan()) == {
        _FILE_RELATION
    }


def is_cheap_to_reread(df: DataFrame) -> bool:
    """Return whether `df` can be recomputed without repeating a join, aggregation or call to an external system."""
    return (
        _source_node_types(df._jdf.queryExecution().optimizedPlan()) <= _CHEAP_SOURCES
    )


def materialize_unless_small(df: DataFrame) -> DataFrame:
    """Materialize `df` unless it is known to be small enough to broadcast.

    An aggregate of a large table may have five rows or five billion. Knowing its actual size before
    a join is planned can avoid an unnecessary shuffle of the other side.
    """
    return df if fits_broadcast(df) else materialize(df)


def _source_node_types(node) -> set[str]:
    """Return the types of the plan nodes directly beneath a plan's narrow transformations."""
    if node.nodeName() in _NARROW_PLAN_NODES:
        children = node.children()
        return {
            node_type
            for i in range(children.size())
            for node_type in _source_node_types(children.apply(i))
        }
    return {
        (
            node.relation().getClass().getSimpleName()
            if node.nodeName() == "LogicalRelation"
            else node.nodeName()
        )
    }
