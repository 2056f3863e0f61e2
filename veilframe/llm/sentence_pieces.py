"""SentencePiece encoding and decoding, using transducers compiled from a model file.

Neither operation shuffles. Each worker compiles the model once. If no piece spans two words, every path passes
through the start state at word boundaries, so the shortest path is computed once per distinct word and reused.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.llm.expressions import unique_column_name
from veilframe.llm.tokenizing import ID_TYPE, WordEncoder, find_word_boundaries
from veilframe.llm.transducers import PieceTransducer
from veilframe.llm.workers import (
    flatten_bytes,
    lengths_to_offsets,
    ship_library,
    slice_batches,
)


@dataclass(frozen=True)
class SentencePieceModel:
    """A serialized SentencePiece model, shipped to the executors with the job."""

    serialized: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> SentencePieceModel:
        """Read a model file, failing fast with `ValueError` if it cannot be compiled."""
        serialized = Path(path).read_bytes()
        PieceTransducer(serialized)
        return cls(serialized)


def encode_pieces(
    docs: DataFrame, model: SentencePieceModel, verify: bool = False
) -> DataFrame:
    """Encode each full `text` into `ids`, replacing any existing column. Null or empty text yields no ids.

    With `verify`, also add `round_trips`: whether the ids decode to the original text, treating null as
    empty. It is false where normalization changed the text. Duplicate rows get the same result.
    """

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        transducer, encoder = _compile_model(model)
        originals = texts.fill_null("").to_pylist()
        normalized = pa.array(map(transducer.normalize, originals), pa.large_string())
        flat_ids, offsets = encoder.encode(normalized)
        ids = pa.ListArray.from_arrays(
            offsets.astype(np.int32), flat_ids.view(np.int32)
        )
        if not verify:
            return {"ids": ids}
        return {
            "ids": ids,
            "round_trips": pa.array(
                map(str.__eq__, _decode_batch(transducer, ids), originals), pa.bool_()
            ),
        }

    return _with_computed_columns(
        docs, F.col("text"), encode, "ids array<int>" + ", round_trips boolean" * verify
    )


def decode_pieces(df: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode each row's `ids` into `text`, replacing any existing column.

    Null or empty arrays decode to an empty string. Null or out-of-vocabulary ids map to the unknown token.
    """

    def decode(ids: pa.Array) -> dict[str, pa.Array]:
        return {
            "text": pa.array(_decode_batch(_compile_model(model)[0], ids), pa.string())
        }

    return _with_computed_columns(df, F.col("ids"), decode, "text string")


def _with_computed_columns(
    df: DataFrame, input_col: Column, batch_fn: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    def apply_in_batches(values: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"values": values})])
        return pa.concat_arrays(
            [
                pa.record_batch(batch_fn(batch["values"])).to_struct_array()
                for batch in batches
            ]
        )

    ship_library(df.sparkSession)
    temp_col = unique_column_name(df, "result")
    computed = df.withColumn(temp_col, F.arrow_udf(apply_in_batches, schema)(input_col))
    return computed.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in computed.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


@lru_cache(maxsize=1)
def _compile_model(model: SentencePieceModel) -> tuple[PieceTransducer, WordEncoder]:
    transducer = PieceTransducer(model.serialized)
    piece_bytes, offsets = flatten_bytes(pa.array(list(transducer.scores)))
    internal_boundaries = np.setdiff1d(
        np.flatnonzero(find_word_boundaries(piece_bytes)), offsets
    )

    def encode_words(words: list[str]) -> list[bytes]:
        return [
            np.array(transducer.shortest_path(word), ID_TYPE).tobytes()
            for word in words
        ]

    # Words start with one of these characters. If all are in the vocabulary, no run of unknowns spans two words.
    encode_by_word = (
        len(internal_boundaries) == 0 and set(" ,.") <= transducer.scores.keys()
    )
    return transducer, WordEncoder(encode_words, encode_by_word)


def _decode_batch(transducer: PieceTransducer, id_lists: pa.Array) -> list[str]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(transducer)), ids, transducer.unknown_id)
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return [
        transducer.decode(ids[start:end].tolist()) for start, end in pairwise(offsets)
    ]
