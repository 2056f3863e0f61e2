import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import normalizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    bytes_to_ids,
    create_documents_df,
    reference_token_ids,
    library_tokenizer,
    random_words,
    sample_dir,
    read_sample_rows,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import settings as spark_settings
from veilframe.llm.bit_packing import Shard, ShardWriter, bits_needed, pack_ids
from veilframe.llm.queries import bit_packed_tokens
from veilframe.llm.token_files import read_token_files, write_token_files
from veilframe.llm.tokenizing import TokenizerFile

BYTE_BPE = "byte_bpe_50k.json"


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.text("aS's.,1 \n \u0085 ́éд") | st.sampled_from(EDGE_CASE_TEXTS),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = tokenizer_file(name).encode(pa.array(texts, pa.string()), 7)
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == [
        reference_token_ids(name, text) + [7] for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = library_tokenizer(BYTE_BPE).from_str(
        tokenizer_file(BYTE_BPE).definition
    )
    tokenizer.normalizer = normalizers.Strip()
    ids, _ = TokenizerFile(tokenizer.to_str()).encode(pa.array([" two words "]), 0)
    assert ids.tolist() == tokenizer.encode("two words").ids + [0]


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_shard_supports_range_reads_at_any_bit_width(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=1000, dtype=np.uint32)
    file = io.BytesIO()
    writer = ShardWriter(file, bits, block_ids=37)
    writer.add(
        np.array([5, 6]), np.array([False, False]), ids[:400], np.array([0, 0, 400])
    )
    writer.add(np.array([0]), np.array([True]), ids[400:], np.array([0, 600]))
    writer.finish()
    shard = Shard(file)
    assert [len(shard.document(i)) for i in range(3)] == [
        0,
        400,
        600,
    ] and shard.is_null.tolist() == [0, 0, 1]
    for start, end in [(0, 1000), (36, 38), (37, 74), (999, 1000), (500, 500)]:
        assert shard.ids(start, end).tolist() == ids[start:end].tolist()
    assert (
        len(pack_ids(ids, bits)) == 125 * bits
        and bits_needed(2**bits) == bits == bits_needed(2**bits + 1) - 1
    )


def test_rejects_oversized_ids_and_truncated_files():
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8]), 3)
    with pytest.raises(ValueError, match="complete"):
        Shard(io.BytesIO(b"\0" * 100))


def test_sample_round_trips_in_order(spark):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows("documents", "doc_id", "text")):
        ids = np.array(reference_token_ids(BYTE_BPE, text) + [0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, bit_packed_tokens(spark, sample_dir()).collect())) == expected
    )


def test_edge_case_rows_round_trip_across_shards_ignoring_orphan_files(spark, tmp_path):
    rows = sorted(list(enumerate(EDGE_CASE_TEXTS, -3)) * 2) + [
        (2**62, " ".join(random_words(0, 40_000))),
        (None, "last"),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, rows[::-1]), "part", "start"
    )
    output_dir = tmp_path / "my tokens"
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
        "spark.sql.adaptive.enabled": "false",
    }
    with spark_settings(spark, small_batch_conf):
        manifest = write_token_files(
            docs, str(output_dir), tokenizer_file(BYTE_BPE), 70_000, shard_ids=5
        ).collect()
    (output_dir / "tokens-of-a-lost-task.bin").write_bytes(b"half a shard")
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert len(manifest) > 8 and {shard.bits for shard in manifest} == {17}
    expected = [
        (doc_id, reference_token_ids(BYTE_BPE, text) + [70_000])
        for doc_id, text in rows
    ]
    assert [(row.doc_id, bytes_to_ids(row.ids)) for row in actual] == expected
    assert [row.start for row in actual[1:]] == np.cumsum(
        [row.n_tokens for row in actual[:-1]]
    ).tolist()
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer_file(BYTE_BPE), 0)


def test_empty_table_writes_no_shards(spark, tmp_path):
    assert (
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), tokenizer_file(BYTE_BPE), 0
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
