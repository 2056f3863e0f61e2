from tests.support import row_multiset
from veilframe.llm.sparse_joins import might_contain_key, sparse_join
from veilframe.llm.staging import stored, join_group_aggregates


def test_join_prefilter_has_few_false_positives_and_loses_no_rows(
    spark, nothing_is_small
):
    df = spark.range(20_000).selectExpr("nullif(id, 7) AS key")
    lookup_df = stored(
        spark.range(0, 20_000, 20).selectExpr("id AS key", "-id AS value")
    )
    assert 1000 <= df.filter(might_contain_key(lookup_df)).count() < 1600
    assert row_multiset(sparse_join(df, lookup_df, "left")) == row_multiset(
        df.join(lookup_df, "key", "left")
    )


def test_join_group_aggregates_handles_skewed_key(spark, nothing_is_small):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, -1, id div 2) AS key")
    joined_df = join_group_aggregates(
        df, df.groupBy("key").count().filter("key < 1000"), "count"
    )
    assert row_multiset(joined_df.select("count")) == {(1000,): 1000, (2,): 1000}
