import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, random_words
from veilframe.llm import tokenizing
from veilframe.llm.tokenizing import ID_TYPE, WordEncoder


def code_point_encoder(cache_misses):
    def encode_words(words):
        cache_misses.extend(words)
        return [np.array([*map(ord, word)], ID_TYPE).tobytes() for word in words]

    return WordEncoder(encode_words)


@pytest.mark.parametrize("remembered", [1, 40, 10_000])
def test_token_ids_are_independent_of_cache_size(monkeypatch, remembered):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", remembered)
    encoder = code_point_encoder([])
    for texts in [
        [],
        [None],
        *(
            [" ".join(random_words(seed, 30, 100)), *EDGE_CASE_TEXTS[seed:]]
            for seed in range(12)
        ),
    ]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            "".join(map(chr, code_points))
            for code_points in np.split(ids, offsets)[1:-1]
        ] == [text or "" for text in texts]


def test_cache_evicts_newest_words_and_skips_long_words(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 3)
    cache_misses, long_word = [], "x" * 100
    encoder = code_point_encoder(cache_misses)
    for texts in (
        ["a", "b", long_word, "c"],
        ["b", "d"],
        ["a", "b", "c", "d", long_word],
    ):
        encoder.encode(pa.array(texts))
    assert cache_misses == ["a", "b", long_word, "c", "d", "c", long_word]
