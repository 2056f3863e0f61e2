import numpy as np

from tests.support import row_multiset
from veilframe.llm import parcels


def test_key_in_every_partition_is_merged_in_stages_without_losing_entries(
    spark, monkeypatch
):
    monkeypatch.setattr(parcels, "_TEXT_BYTES_PER_BUCKET", 1)
    monkeypatch.setattr(parcels, "_MAX_FAN_OUT", 8)
    key, n_partitions = 7, 64

    def split(batch):
        return np.array([[key], [batch["id"][0].as_py()]]), np.array(
            [[key], [1], [0], [0]]
        )

    def match(entries):
        return np.array(
            [[key], [0], [max(0, entries.shape[1] - 1)], [entries.shape[1]]]
        )

    def merge(partial_results):
        _, partitions_seen, n_duplicates, peak_entries = partial_results
        return np.array(
            [
                [key],
                [partitions_seen.sum()],
                [n_duplicates.sum()],
                [max(peak_entries.max(), len(peak_entries))],
            ]
        )

    texts_df = spark.range(0, n_partitions, 1, n_partitions).selectExpr(
        "id", "'x' AS text"
    )
    columns = ["key", "slices", "repeats", "most_held"]
    [(_, partitions_seen, n_duplicates, peak_entries)] = row_multiset(
        parcels.match_keys(texts_df, split, match, merge, columns, key_bits=64)
    )
    assert (partitions_seen, n_duplicates) == (n_partitions, n_partitions - 1)
    assert peak_entries <= 16
