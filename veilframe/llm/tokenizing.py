"""Encode texts with a public tokenizer file, running its model once per distinct word instead of per occurrence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from veilframe.llm.workers import to_binary_array, flatten_bytes

# Token IDs are serialized with this dtype and can be read with `numpy.frombuffer`.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_PROBE_TEXT = " It's  a test, isn't it.\n\n  Ça va.\tNo... x.y, 12.5,6 (é ́b) ΟΔΟΣ да   漢字 end. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark UTF-8 split points: before a space that ends a word, and before a comma or period that follows a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    previous, current = data[:-1], data[1:]
    after_visible = (previous > 0x20) & (previous < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    after_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_boundary[1:-1] = after_visible & (current == ord(" ")) | after_letter & (
        (current == ord(",")) | (current == ord("."))
    )
    return is_boundary


class WordEncoder:
    """Encodes texts word by word, using a bounded cache of token IDs.

    The cache is stored in Arrow arrays, which use far less memory than Python objects in a long-lived worker.

    Args:
        encode_words: returns the token IDs of each string as bytes.
        by_word: whether to split texts with `find_word_boundaries`. Only valid if the model never merges or uses
            context across those boundaries. If False, each text is encoded as a single word.
    """

    def __init__(
        self, encode_words: Callable[[list[str]], list[bytes]], by_word: bool = True
    ):
        self._encode_words = encode_words
        self._by_word = by_word
        self._known = pa.record_batch(
            dict.fromkeys(["word", "ids"], pa.array([], pa.binary()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and their offsets. Nulls are treated as empty."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            encoded.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word, encoding only cache misses. `words` must be distinct."""
        positions = pc.index_in(self._known["word"], value_set=words)
        hits = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        new_words = words.take(misses)
        texts = [
            word.decode(errors="replace")
            for word in new_words.to_numpy(zero_copy_only=False)
        ]
        new_ids = pa.array(self._encode_words(texts), pa.large_binary())
        self._remember(pa.record_batch({"word": new_words, "ids": new_ids}))
        ids = pa.concat_arrays([cached_ids.cast(pa.large_binary()), new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, entries: pa.RecordBatch) -> None:
        cacheable = entries.filter(
            pc.less_equal(pc.binary_length(entries["word"]), _MAX_CACHED_WORD_LENGTH)
        )
        if new_entries := cacheable[:_REMEMBERED_WORDS].cast(self._known.schema):
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = pa.concat_batches(
                [self._known[: _REMEMBERED_WORDS - len(new_entries)], new_entries]
            )


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer in the JSON format of the `tokenizers` library, serialized to the executors with the job.

    Produces the same IDs as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.
    """

    definition: str = field(repr=False)
    special_tokens_as_text: bool = False

    @classmethod
    def read(
        cls, path: str | Path, special_tokens_as_text: bool = False
    ) -> TokenizerFile:
        return cls(Path(path).read_text(encoding="utf-8"), special_tokens_as_text)

    def id_limit(self) -> int:
        """Return the largest token ID plus one."""
        return max(Tokenizer.from_str(self.definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, with `end_id` appended to each, and their offsets."""
        ids, offsets = _get_word_encoder(self).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def _get_word_encoder(file: TokenizerFile) -> WordEncoder:
    """Return one encoder per worker process, so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(file.definition)
    tokenizer.encode_special_tokens = file.special_tokens_as_text
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> list[bytes]:
        batches = (words[start : start + 2048] for start in range(0, len(words), 2048))
        encodings = (
            tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return [
            array("I", encoding.ids).tobytes()
            for batch in encodings
            for encoding in batch
        ]

    probe = _PROBE_TEXT.join(
        [
            "",
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            "",
        ]
    )
    encodings_match = (
        WordEncoder(encode_words).encode(pa.array([probe]))[0].tobytes()
        == encode_words([probe])[0]
    )
    return WordEncoder(
        encode_words, by_word=encodings_match and tokenizer.pre_tokenizer is not None
    )
