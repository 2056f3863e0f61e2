"""Join wide rows with a table that matches few of them, without shuffling the unmatched rows.

If the table is too large to broadcast, its keys go into a size-capped Bloom filter and only the rows that pass
it are shuffled. Beyond the cap the false positive rate rises, which slows the join but does not affect the result.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.operators.sizing import fits_broadcast

_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
# 32 MB, enough for about 50 million keys.
_MAX_BLOOM_WORDS = 1 << 22


def sparse_join(df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or left join with a materialized table on its unique first column. Spark splits any skewed partitions."""
    join_key = table.columns[0]
    if fits_broadcast(table):
        return df.join(F.broadcast(table), join_key, how)
    is_candidate = might_contain_key(table)
    joined = df.filter(is_candidate).join(table, join_key, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(df.filter(~is_candidate), allowMissingColumns=True)
    )


def might_contain_key(table: DataFrame) -> Column:
    """Build a Bloom filter predicate from the table's first column, for probing a column of the same name and type."""
    n_words = min(_MAX_BLOOM_WORDS, math.ceil(table.count() / _KEYS_PER_WORD))
    if not n_words:
        return F.lit(False)
    key_hash = F.xxhash64(table.columns[0])
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(n_words)).cast("int")
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), _bit_position(key_hash, i))
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    word_masks = table.groupBy(word_index).agg(F.bit_or(mask)).toArrow()
    bitset = np.zeros(n_words, np.int64)
    bitset[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    bitset_table = pa.table({"words": pa.ListArray.from_arrays([0, n_words], bitset)})
    return (
        F.bitwise_not(
            table.sparkSession.createDataFrame(bitset_table).scalar()[word_index]
        ).bitwiseAND(mask)
        == 0
    )


def _bit_position(key_hash: Column, index: int) -> Column:
    return F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
