"""Compile a SentencePiece model into weighted finite-state transducers over the tropical semiring.

A text is encoded by finding the shortest path through  text ∘ normaliser ∘ lexicon ∘ neighbours.

* The *normaliser* applies the longest matching rewrite rule at each position and normalises whitespace.
* The *lexicon* segments the text into pieces. An out-of-vocabulary character takes a fallback arc, which emits
  its UTF-8 bytes. In a unigram model, a piece's cost is its negated score and no further constraints apply.
* A BPE model has no such costs. Its result is the unique path on which each pair of *neighbours* is reproduced by
  applying the merges to their concatenated text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
  This constraint is an acceptor whose state is the last piece. It has a billion arcs, so they are computed lazily.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf
from typing import Generic, NamedTuple, TypeVar

from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

Output = TypeVar("Output")
PieceType = ModelProto.SentencePiece.Type

# SentencePiece's whitespace marker, and the extra cost of an unknown piece relative to the rarest piece.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_NEIGHBOUR_CACHE_SIZE = 1 << 18


class Emission(NamedTuple):
    """The output and cost of a lexicon path, emitted when it returns to the start state."""

    ids: tuple[int, ...]
    cost: float
    text: str


class PrefixTree(Generic[Output]):
    """A trie used as a deterministic transducer. State 0 is the start state, and final states have an output."""

    def __init__(self, entries: Iterable[tuple[str, Output]]):
        self.arcs: list[dict[str, int]] = [{}]
        self.outputs: list[Output | None] = [None]
        for text, output in entries:
            state = 0
            for symbol in text:
                state = self.arcs[state].setdefault(symbol, len(self.arcs))
                if state == len(self.arcs):
                    self.arcs.append({})
                    self.outputs.append(None)
            self.outputs[state] = output

    def compose(self, text: str, start: int) -> Iterator[tuple[int, Output]]:
        """Yield (end, output) for each entry that matches the text at `start`, shortest match first."""
        state = 0
        for pos in range(start, len(text)):
            if (state := self.arcs[state].get(text[pos])) is None:
                return
            if (output := self.outputs[state]) is not None:
                yield pos + 1, output


class PieceTransducer:
    """The compiled form of a serialized unigram or BPE model."""

    def __init__(self, serialized: bytes):
        model = ModelProto.FromString(serialized)
        trainer_spec = model.trainer_spec
        self._spacing = model.normalizer_spec
        piece_types = {piece.type for piece in model.pieces}
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and BPE models that put the space before a word are supported"
            )
        if (
            piece_types & {PieceType.USER_DEFINED, PieceType.UNUSED}
            or not self._spacing.escape_whitespaces
        ):
            raise ValueError(
                "models with user-defined or unused pieces, or unmarked spaces, are not supported"
            )

        self._rewrites = None
        if self._spacing.precompiled_charsmap:
            self._rewrites = PrefixTree(
                SentencePieceNormalizer(model_proto=serialized).decompile()
            )

        self._is_bpe = trainer_spec.model_type == TrainerSpec.BPE
        self._spellings = [
            _decode_piece(piece, trainer_spec.unk_surface) for piece in model.pieces
        ]
        ids_by_type = {
            kind: [i for i, piece in enumerate(model.pieces) if piece.type == kind]
            for kind in PieceType.values()
        }
        self.unknown_id = ids_by_type[PieceType.UNKNOWN][0]
        self._byte_ids = {self._spellings[i][0]: i for i in ids_by_type[PieceType.BYTE]}
        self._word_starts = {
            i
            for i in ids_by_type[PieceType.NORMAL]
            if self._spellings[i].startswith(b" ")
        }
        self.scores = {
            self._spellings[i].decode(): model.pieces[i].score
            for i in ids_by_type[PieceType.NORMAL]
        }
        self._fallback_cost = (
            0.0 if self._is_bpe else _UNKNOWN_PENALTY - min(self.scores.values())
        )
        self._lexicon = PrefixTree(
            (text, Emission((i,), 0.0 if self._is_bpe else -score, text))
            for i, (text, score) in zip(
                ids_by_type[PieceType.NORMAL], self.scores.items()
            )
        )
        self._may_follow = lru_cache(_NEIGHBOUR_CACHE_SIZE)(self._merges_into)

    def normalize(self, text: str) -> str:
        """Normalize text for the lexicon, replacing whitespace markers with plain spaces."""
        if not text:
            return ""
        if self._rewrites:
            text = "".join(self._rewritten(text))
        if self._spacing.remove_extra_whitespaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(" " + _SPACE_MARK)
            if not text:
                return ""
        return " " * self._spacing.add_dummy_prefix + text.replace(_SPACE_MARK, " ")

    def shortest_path(self, text: str) -> list[int]:
        """Return the token IDs on the lowest-cost path for normalized text. Ties go to the longer last piece.

        Each state of the composition is a (text position, last piece) pair. Only the best state at each
        position matters, and all arcs point forward, so a single left-to-right pass is sufficient.
        """
        costs = [0.0] + [inf] * len(text)
        best_arcs = [Emission((), 0.0, "")] * (len(text) + 1)
        for start, symbol in enumerate(text):
            prev_piece = best_arcs[start].text
            path_cost = costs[start]
            arcs = self._lexicon.compose(text, start)
            for end, emission in (
                arcs
                if symbol in self.scores
                else [(start + 1, self._fallback(symbol)), *arcs]
            ):
                if path_cost + emission.cost < costs[end] and (
                    not self._is_bpe or self._may_follow(prev_piece, emission.text)
                ):
                    costs[end], best_arcs[end] = path_cost + emission.cost, emission
        reversed_ids, pos = [], len(text)
        while pos:
            # Without byte fallback, consecutive unknown characters collapse into a single unknown piece.
            if not (
                reversed_ids
                and reversed_ids[-1] == best_arcs[pos].ids[0] == self.unknown_id
            ):
                reversed_ids += reversed(best_arcs[pos].ids)
            pos -= len(best_arcs[pos].text)
        return reversed_ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """Decode token IDs to text. Control tokens are skipped, and each invalid UTF-8 byte becomes U+FFFD."""
        parts = list(map(self._spellings.__getitem__, ids))
        if self._spacing.add_dummy_prefix or self._spacing.remove_extra_whitespaces:
            for i, part in enumerate(parts):
                parts[i] = part[1:] if ids[i] in self._word_starts else part
                if parts[i] or part and not self._spacing.remove_extra_whitespaces:
                    break
        text_bytes = b"".join(parts)
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return re.sub(
                "[\udc80-\udcff]", "�", text_bytes.decode(errors="surrogateescape")
            )

    def __len__(self) -> int:
        return len(self._spellings)

    def _rewritten(self, text: str) -> Iterator[str]:
        pos = 0
        while pos < len(text):
            pos, output = max(
                self._rewrites.compose(text, pos), default=(pos + 1, text[pos])
            )
            yield output

    def _fallback(self, symbol: str) -> Emission:
        ids = (
            tuple(self._byte_ids[byte] for byte in symbol.encode())
            if self._byte_ids
            else (self.unknown_id,)
        )
        return Emission(ids, self._fallback_cost, symbol)

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether BPE merges on `left + right` (highest score first, leftmost on ties) reproduce these pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            scores = [
                self.scores.get(first + second, -inf)
                for first, second in zip(parts, parts[1:])
            ]
            if (best_score := max(scores)) == -inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])


def _decode_piece(piece: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    if piece.type == PieceType.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    return (
        {PieceType.CONTROL: "", PieceType.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(_SPACE_MARK, " "))
        .encode()
    )
