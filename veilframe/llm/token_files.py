"""Write a corpus as bit-packed token shards in doc_id order, and read it back.

Executors write shards directly to shared storage. Each task attempt uses unique file names, and the manifest
lists only files from attempts that Spark commits, so task failures and retries are safe.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilframe.llm.bit_packing import Shard, ShardWriter, bits_needed
from veilframe.llm.tokenizing import ID_TYPE, TokenizerFile
from veilframe.llm.workers import (
    SLICE_BYTES,
    to_binary_array,
    ship_library,
    slice_batches,
)
from veilframe.sources.folders import qualify_uri, contains_files

_MANIFEST_SCHEMA = (
    "part long, number long, file string, bits long, n_docs long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_ids: int = 1 << 27,
    block_ids: int = 8192,
) -> DataFrame:
    """Tokenize each (doc_id, text), append `end_id`, write the token IDs to a new folder and return its manifest.

    All rows are written, including duplicates. Null texts are treated as empty, rows with the same doc_id are
    ordered by text hash, and null doc_ids sort last. Empty input produces an empty manifest.

    Args:
        shard_ids: target number of tokens per shard. A shard is closed after the batch that reaches this count.
        block_ids: number of tokens per block, the smallest unit unpacked by a random read.
    """
    spark = docs.sparkSession
    if contains_files(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    bits = bits_needed(max(tokenizer.id_limit(), end_id + 1))
    output_uri = qualify_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(output_uri)
        remaining = slice_batches(batches)
        for shard_index, first_batch in enumerate(remaining):
            partition_id = first_batch["part"][0].as_py()
            name = (
                f"tokens-{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex[:12]}.bin"
            )
            fs.create_dir(path)
            with fs.open_output_stream(f"{path}/{name}", buffer_size=1 << 20) as stream:
                shard = ShardWriter(stream, bits, block_ids)
                for batch in chain([first_batch], remaining):
                    is_null = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
                    doc_ids = batch["doc_id"].fill_null(0).to_numpy()
                    shard.add(
                        doc_ids, is_null, *tokenizer.encode(batch["text"], end_id)
                    )
                    if shard.n_tokens >= shard_ids:
                        break
                shard.finish()
            entry = dict(
                part=partition_id,
                number=shard_index,
                file=name,
                bits=bits,
                n_docs=shard.n_docs,
                n_tokens=shard.n_tokens,
            )
            yield pa.RecordBatch.from_pylist([entry])

    ship_library(spark)
    # The text hash spreads a skewed doc_id across partitions without putting full texts in the sampled range bounds.
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    entries = sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    entries.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: file, bits, n_docs, n_tokens and start (global token offset)."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # A single-partition running total is safe here: even 100 TB produces fewer than a million shards.
    start = F.sum("n_tokens").over(
        Window.partitionBy("bits").orderBy("part", "number")
    ) - F.col("n_tokens")
    return shards.select("file", "bits", "n_docs", "n_tokens", start.alias("start"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: doc_id, start (global token offset), n_tokens and ids (little-endian 32-bit)."""
    ship_library(spark)
    manifest = read_manifest(spark, folder)
    read_partition = partial(_read_shards, qualify_uri(spark, folder))
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_shards(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            shard = Shard(file)
            slice_ids = shard.offsets[:-1] // (SLICE_BYTES // ID_TYPE.itemsize)
            for start, end in pairwise(
                [*np.unique(slice_ids, return_index=True)[1], len(slice_ids)]
            ):
                offsets = shard.offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            shard.doc_ids[start:end], mask=shard.is_null[start:end]
                        ),
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
