import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sample_dir,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import column, executed_plan, create_df
from veilframe.llm.queries import sentence_piece_ids
from veilframe.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from veilframe.llm.tokenizing import resolve_tokenizer_path
from veilframe.llm.transducers import PieceType, PieceTransducer

TEXTS = [*EDGE_CASE_TEXTS, " " * 53, "a▁b ▁", "ﬁ Ⅷ ｈａｌｆ\x01", "ab" * 20_000, "𐌰𐌱 𐌲"]


@cache
def serialized(kind):
    """Serialize the provided BPE model, or a unigram variant with synthetic scores, NFKC and no byte fallback."""
    model = ModelProto.FromString(
        resolve_tokenizer_path("piece_bpe_32k.model").read_bytes()
    )
    if kind == "unigram":
        rng = random.Random(0)
        model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
            TrainerSpec.UNIGRAM,
            False,
        )
        del model.pieces[3:259]
        for piece in model.pieces[3:]:
            piece.score = -rng.randint(8, 60) / 4
        nfkc = NormalizerSpec.FromString(
            SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        )
        model.normalizer_spec.precompiled_charsmap = nfkc.precompiled_charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    return model.SerializeToString()


@cache
def compiled(kind):
    return PieceTransducer(serialized(kind)), SentencePieceProcessor(
        model_proto=serialized(kind)
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=400, deadline=None)
@given(st.text() | st.text(" ▁etaoinsr.=-\n1é") | st.sampled_from(TEXTS[1:-2]))
def test_shortest_path_matches_sentencepiece_encoding(kind, text):
    transducer, reference = compiled(kind)
    assert transducer.shortest_path(transducer.normalize(text)) == reference.encode(
        text
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 31_000), max_size=8))
def test_decoding_arbitrary_ids_matches_sentencepiece(kind, ids):
    transducer, reference = compiled(kind)
    assert transducer.decode(ids) == reference.decode(ids)


def test_sample_encodes_without_shuffle_and_round_trips(spark):
    encoded_df = sentence_piece_ids(spark, sample_dir())
    reference = compiled("bpe")[1]
    expected = {
        doc_id: (reference.encode(text), True)
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    assert {
        row.doc_id: (row.ids, row.round_trips) for row in encoded_df.collect()
    } == expected
    plan = executed_plan(encoded_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_handles_edge_case_and_duplicate_rows_with_clashing_columns(spark, kind):
    docs = with_clashing_columns(
        create_documents_df(spark, [(None, text) for text in TEXTS * 2]).coalesce(1),
        "ids",
        "_result",
    )
    encoded_df = encode_pieces(docs, SentencePieceModel(serialized(kind)))
    assert encoded_df.columns == docs.columns
    assert column(encoded_df, "ids") == [
        compiled(kind)[1].encode(text or "") for text in TEXTS * 2
    ]


def test_decodes_edge_case_ids_and_empty_tables(spark):
    model = SentencePieceModel(serialized("bpe"))
    ids_df = create_df(
        spark, "ids array<int>", None, [], [1, 264, 2], [None], [-1], [32_000]
    )
    assert column(decode_pieces(ids_df.coalesce(1), model), "text") == [
        "",
        "",
        "a",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
    ]
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), model), model
        ).collect()
        == []
    )


def test_rejects_model_with_user_defined_pieces():
    model = ModelProto.FromString(serialized("bpe"))
    model.pieces[500].type = PieceType.USER_DEFINED
    with pytest.raises(ValueError, match="user-defined"):
        PieceTransducer(model.SerializeToString())
