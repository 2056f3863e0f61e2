"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark functions.

This is an alternating Feistel network (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
Even-indexed fields form one half and odd-indexed fields the other. Each round adds a keyed SHA-256 of one half
to every field of the other half, modulo the field's size, so the format is always preserved.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.functions.columns import named_struct
from veilframe.llm.expressions import let

PASSES = 10

# Inclusive lower and upper bounds of a field.
Range = tuple[int, int]


def range_preserving_field(value: Column, *ranges: Range) -> Column:
    """Build a field that is permuted within the first range containing its value, or left unchanged if none does."""
    value = value.cast("long")

    def build_field(low: Column, size: int) -> Column:
        return named_struct(rank=value - low, low=low.cast("long"), size=size)

    cases = [
        F.when(value.between(low, high), build_field(F.lit(low), high - low + 1))
        for low, high in ranges
    ]
    return F.coalesce(*cases, build_field(value, 1))


@dataclass(frozen=True, eq=False)
class FeistelCipher:
    """A permutation determined by a binary key and a tweak. Set `inverse` to decrypt."""

    key: Column
    tweak: str
    inverse: bool = False

    def permute(self, fields: Column) -> Column:
        """Return the permuted values of an array of `range_preserving_field` structs."""
        rounds = F.lit(sorted(range(PASSES), reverse=self.inverse))

        def apply_rounds(fields: Column) -> Column:
            ranks = F.aggregate(
                rounds,
                fields["rank"],
                lambda ranks, round_idx: self._pass(fields, ranks, round_idx),
            )
            return F.zip_with(ranks, fields["low"], lambda rank, low: rank + low)

        return let(fields, apply_rounds)

    def permute_text(self, text: Column, alphabets: Sequence[str]) -> Column:
        """Permute a text, keeping each character within its alphabet, such as "a-z". Other characters are unchanged."""
        ranges = [(ord(alphabet[0]), ord(alphabet[-1])) for alphabet in alphabets]

        def permute_chars(chars: Column) -> Column:
            codes = self.permute(
                F.transform(
                    chars, lambda char: range_preserving_field(F.ascii(char), *ranges)
                )
            )
            return F.zip_with(
                chars,
                codes,
                lambda char, code: F.when(code < 128, F.char(code)).otherwise(char),
            )

        return F.array_join(
            let(F.regexp_extract_all(text, F.lit("(?s)."), 0), permute_chars), ""
        )

    def _pass(self, fields: Column, ranks: Column, round_idx: Column) -> Column:
        other_half = F.filter(ranks, lambda _rank, idx: (idx + round_idx) % 2 == 1)
        message = F.concat_ws(
            "|",
            F.lit(self.tweak),
            round_idx,
            fields["size"].cast("string"),
            other_half.cast("string"),
        )

        def shift_rank(seed: Column, rank: Column, idx: Column) -> Column:
            shift = F.conv(
                F.substring(F.sha2(F.concat_ws("|", seed, idx), 256), 1, 15), 16, 10
            ).cast("long")
            shifted_rank = F.pmod(
                rank - shift if self.inverse else rank + shift, fields[idx]["size"]
            )
            return F.when((idx + round_idx) % 2 == 0, shifted_rank).otherwise(rank)

        seed = F.sha2(F.concat(self.key, message.cast("binary")), 256)
        return let(
            seed,
            lambda seed: F.transform(
                ranks, lambda rank, idx: shift_rank(seed, rank, idx)
            ),
        )
