"""Generate uniformly distributed random values of any declared type from a seed.

The expressions are built as SQL strings so that they can also be used in view definitions.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.functions.columns import time_of_day_sql
from veilframe.functions.declared_types import (
    DeclaredType,
    TypeFamily,
    parse_declared_type,
)

# The 69 characters used in random strings.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789,.!?:;-"
_CHARACTER_PAIRS = [first + second for first in ALPHABET for second in ALPHABET]

# Dates and times are sampled at one-second granularity from [start, end).
DATE_RANGE_START = datetime(2000, 1, 1)
DATE_RANGE_END = datetime(2020, 1, 1)

# (start position, width) of each group of hex digits in a GUID.
_GUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
_NODE_BYTES = 5
# Taking this many decimal digits from a 64-bit word keeps the modulo bias below 1 in 10,000.
_DIGITS_PER_WORD = 15
_HASH_BLOCK_BYTES = 64
# Cipher initialization costs about as much as hashing this many bytes; beyond that, encryption is far cheaper.
_CIPHER_THRESHOLD_BYTES = 768
_CIPHER_BLOCK_BYTES = 16
# Strings up to this length use an unrolled expression, which stays in whole-stage code generation.
_MAX_UNROLLED_TEXT_LENGTH = 16


def draw(declared_type: str, seed: str) -> Column:
    """Return a random value of the declared type: equal for equal seeds, independent otherwise.

    `seed` is a SQL string expression. It is evaluated more than once, so a nondeterministic seed
    must be added as a column first.
    """
    return F.expr(draw_sql(declared_type, seed))


def draw_sql(declared_type: str, seed: str) -> str:
    """Return the SQL expression for `draw`."""
    parsed_type = parse_declared_type(declared_type)
    if parsed_type is None:
        raise ValueError(f"no values can be drawn for the type {declared_type!r}")
    return f"CAST({_random_value_sql(parsed_type, seed)} AS {parsed_type.spark_type})"


def below(bound: int, seed: Column) -> Column:
    """Return a seeded random integer in [0, bound)."""
    return F.pmod(F.xxhash64(F.lit(0), seed), F.lit(bound))


def _random_int_sql(bound: int, seed: str, stream: int | str = 0) -> str:
    """Return SQL for a random integer in [0, bound). Different streams of the same seed are independent."""
    return f"pmod(xxhash64({stream}, {seed}), {bound}L)"


def _random_value_sql(declared_type: DeclaredType, seed: str) -> str:
    match declared_type.family:
        case TypeFamily.INTEGER | TypeFamily.BOOLEAN:
            return _random_int_sql(declared_type.size, seed)
        case TypeFamily.DECIMAL:
            return _random_decimal_sql(declared_type.size, declared_type.scale, seed)
        case TypeFamily.FLOATING:
            return f"{_random_int_sql(2**52, seed)} * {declared_type.size / 2**52!r}D"
        case TypeFamily.DATETIME | TypeFamily.DATE:
            return _random_timestamp_sql(seed)
        case TypeFamily.TIME:
            return time_of_day_sql(_random_timestamp_sql(seed))
        case TypeFamily.INSTANT:
            return f"timestamp_seconds({_random_seconds_sql(seed)} + {int(DATE_RANGE_START.replace(tzinfo=timezone.utc).timestamp())})"
        case TypeFamily.TEXT:
            return _random_text_sql(declared_type.size, seed)
        case TypeFamily.BYTES:
            return _random_bytes_sql(declared_type.size, seed)
        case TypeFamily.GUID:
            groups = [
                f"substring(sha2({seed}, 256), {start}, {width})"
                for start, width in _GUID_GROUPS
            ]
            return f"concat_ws('-', {', '.join(groups)})"
        case TypeFamily.HIERARCHY_NODE:
            return f"unhex(lpad(hex({_random_int_sql(declared_type.size, seed)}), {2 * _NODE_BYTES}, '0'))"


def _random_seconds_sql(seed: str) -> str:
    return _random_int_sql(
        int((DATE_RANGE_END - DATE_RANGE_START).total_seconds()), seed
    )


def _random_timestamp_sql(seed: str) -> str:
    return f"timestampadd(SECOND, {_random_seconds_sql(seed)}, TIMESTAMP_NTZ'{DATE_RANGE_START}')"


def _random_decimal_sql(precision: int, scale: int, seed: str) -> str:
    """Generate the digits directly, so that every digit is random and no value rounds up to the upper bound."""
    if precision <= _DIGITS_PER_WORD:
        return f"CAST({_random_int_sql(10**precision, seed)} AS decimal({precision},0)) * 1E-{scale}BD"
    digit_chunks = [
        f"lpad(string({_random_int_sql(10**_DIGITS_PER_WORD, seed, stream)}), {_DIGITS_PER_WORD}, '0')"
        for stream in range(math.ceil(precision / _DIGITS_PER_WORD))
    ]
    return (
        f"substring(concat({', '.join(digit_chunks)}), 1, {precision}) || 'E-{scale}'"
    )


def _random_bytes_sql(length: int, seed: str) -> str:
    """Generate bytes by hashing in counter mode for short values, or from an AES keystream for long ones."""
    if length < _CIPHER_THRESHOLD_BYTES:
        blocks = [
            f"sha2('{counter}:' || {seed}, 512)"
            for counter in range(math.ceil(length / _HASH_BLOCK_BYTES))
        ]
        return f"substring(unhex(concat({', '.join(blocks)})), 1, {length})"
    iv = f"X'{bytes(_CIPHER_BLOCK_BYTES).hex()}'"
    keystream = f"aes_encrypt(repeat('0', {length}), unhex(sha2({seed}, 256)), 'CBC', 'PKCS', {iv})"
    return f"substring({keystream}, {_CIPHER_BLOCK_BYTES + 1}, {length})"


def _random_text_sql(length: int, seed: str) -> str:
    """Generate two characters per hash. Long strings use a loop to keep the expression and generated code small."""
    n_chars = len(ALPHABET)
    n_pairs = len(_CHARACTER_PAIRS)
    if length <= _MAX_UNROLLED_TEXT_LENGTH:
        indices = [
            f"{_random_int_sql(n_pairs, seed, i // 2)} {'%' if i % 2 else 'div'} {n_chars}"
            for i in range(length)
        ]
        return (
            "concat("
            + ", ".join(
                f"substring(binary('{ALPHABET}'), int({index}) + 1, 1)"
                for index in indices
            )
            + ")"
        )
    pair_sql = f"get(split('{' '.join(_CHARACTER_PAIRS)}', ' '), int({_random_int_sql(n_pairs, 'veil_copy', 'veil_place')}))"
    array_sql = f"transform(array_repeat({seed}, {math.ceil(length / 2)}), (veil_copy, veil_place) -> {pair_sql})"
    return (
        f"substring(array_join({array_sql}, ''), 1, {length})"
        if length % 2
        else f"array_join({array_sql}, '')"
    )
