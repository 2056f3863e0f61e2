import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    bytes_to_ids,
    create_documents_df,
    reference_token_ids,
    random_words,
    sample_dir,
    read_sample_rows,
    tokenizer_file,
    with_clashing_columns,
)
from tests.support import create_df
from veilframe.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    conversations_as_examples,
    tokenize_and_split_examples,
    documents_as_examples,
    pack,
    bin_pack_by_dot_product,
)
from veilframe.llm.queries import pack_conversations, pack_documents

WORD_BPE = "word_bpe_49k.json"


def validate_and_group_sequences(pieces, limits):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within all limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        assert (
            sum(piece.length for piece in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert (
            sum(piece.asDict().get("loss_tokens", 0) for piece in sequence)
            <= limits.loss_tokens
        )
    return sequences


def test_dot_product_packing_pairs_complementary_pieces():
    prompt_heavy = [60, 1, 5]
    response_heavy = [40, 1, 40]
    demands = np.array([response_heavy] * 20 + [prompt_heavy] * 20).T
    bins, offsets = bin_pack_by_dot_product(demands, np.array([100.0, 4, 45]))
    assert (
        Counter(bins.tolist()) == dict.fromkeys(range(20), 2)
        and (offsets == 0).sum() == 20
    )
    with pytest.raises(ValueError, match="exceeds"):
        bin_pack_by_dot_product(np.array([[101], [1], [0]]), np.array([100.0, 4, 45]))


def test_packs_each_sample_token_once_with_little_padding(spark):
    pieces = pack_documents(spark, sample_dir()).orderBy("start").collect()
    ids_by_doc = {
        doc_id: reference_token_ids(WORD_BPE, text) + [2]
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    packed_counts = Counter()
    for piece in pieces:
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sum(packed_counts.values()) > 0.99 * 4096 * len(
        validate_and_group_sequences(pieces, SequenceLimits())
    )


def test_packed_conversations_nearly_saturate_tightest_limit(spark):
    pieces = pack_conversations(spark, sample_dir()).collect()
    sequences = validate_and_group_sequences(pieces, SequenceLimits(4096, 8, 2560))
    assert sum(piece.loss_tokens for piece in pieces) > 0.93 * 2560 * len(sequences)


def test_assembles_edge_case_and_duplicate_rows_into_padded_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, " ".join(random_words(0, 3000))),
        *[(None, "a copy")] * 300,
    ]
    limits = SequenceLimits(64, 5, 50)
    examples = documents_as_examples(
        with_clashing_columns(create_documents_df(spark, rows), "parts", "example_id")
    )
    pieces = with_clashing_columns(
        tokenize_and_split_examples(examples, tokenizer_file(WORD_BPE), 2, limits),
        "_pool",
        "offset",
    )
    packed_df = pack(pieces, limits, pool_size=100)
    validate_and_group_sequences(packed_df.collect(), limits)
    sequences = assemble_sequences(packed_df, pad_id=99_999, limits=limits).collect()
    assert {(len(bytes_to_ids(seq.ids)), len(seq.loss_mask)) for seq in sequences} == {
        (64, 64)
    }
    loss_token_counts = Counter(
        token
        for seq in sequences
        for token, has_loss in zip(bytes_to_ids(seq.ids), seq.loss_mask)
        if has_loss
    )
    assert loss_token_counts == Counter(
        token for _, text in rows for token in reference_token_ids(WORD_BPE, text) + [2]
    )


def test_only_assistant_turns_contribute_to_loss(spark):
    # Synthetic conversation with out-of-order turns, a duplicate turn, and turns with a null conv_id or role.
    turns = [
        (1, 1, "assistant", "b c"),
        *[(1, 0, "user", "a")] * 2,
        (1, 2, None, None),
        (None, 0, "user", "d"),
    ]
    examples = conversations_as_examples(
        create_df(spark, "conv_id long, turn long, role string, text string", *turns)
    )
    pieces = tokenize_and_split_examples(
        examples, tokenizer_file(WORD_BPE), 2
    ).collect()
    assert {piece.example_id: list(piece.loss_mask) for piece in pieces} == {
        1: [0, 0, 1, 1, 1, 0],
        None: [0, 0],
    }
