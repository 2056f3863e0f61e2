"""Type names that a policy can declare, and the range of random values generated for each."""

from __future__ import annotations

import re
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql import functions as F


class TypeFamily(Enum):
    INTEGER = auto()
    DECIMAL = auto()
    FLOATING = auto()
    BOOLEAN = auto()
    DATETIME = auto()
    INSTANT = auto()
    DATE = auto()
    TIME = auto()
    TEXT = auto()
    BYTES = auto()
    GUID = auto()
    HIERARCHY_NODE = auto()


@dataclass(frozen=True)
class DeclaredType:
    """A type that supports random value generation.

    `size` is the exclusive upper bound of a number, the number of random digits in a decimal,
    or the length of a text or binary value.
    """

    family: TypeFamily
    spark_type: str
    size: int = 0
    scale: int = 0
    unlimited: bool = False

    @property
    def is_bulky(self) -> bool:
        """Whether generated values are much larger than a typical key."""
        return self.family in (TypeFamily.TEXT, TypeFamily.BYTES) and self.size > 256


# Non-parameterized types, each with its Spark type and the size of its generated values.
PLAIN_TYPES = {
    "tinyint": DeclaredType(TypeFamily.INTEGER, "smallint", 255),
    "smallint": DeclaredType(TypeFamily.INTEGER, "smallint", 10**4),
    "int": DeclaredType(TypeFamily.INTEGER, "int", 10**9),
    "bigint": DeclaredType(TypeFamily.INTEGER, "bigint", 10**13),
    "smallmoney": DeclaredType(TypeFamily.DECIMAL, "decimal(10,4)", 9, scale=4),
    "money": DeclaredType(TypeFamily.DECIMAL, "decimal(19,4)", 15, scale=4),
    "real": DeclaredType(TypeFamily.FLOATING, "float", 10**12),
    "float": DeclaredType(TypeFamily.FLOATING, "double", 10**9),
    "bit": DeclaredType(TypeFamily.BOOLEAN, "boolean", 2),
    "smalldatetime": DeclaredType(TypeFamily.DATETIME, "timestamp_ntz"),
    "datetime": DeclaredType(TypeFamily.DATETIME, "timestamp_ntz"),
    "datetime2": DeclaredType(TypeFamily.DATETIME, "timestamp_ntz"),
    "datetimeoffset": DeclaredType(TypeFamily.INSTANT, "timestamp"),
    "date": DeclaredType(TypeFamily.DATE, "date"),
    "time": DeclaredType(TypeFamily.TIME, "string"),
    "uniqueidentifier": DeclaredType(TypeFamily.GUID, "string"),
    "hierarchyid": DeclaredType(TypeFamily.HIERARCHY_NODE, "binary", 100_000),
}

# Length of generated values when the declared length is `max`.
MAX_TEXT_LENGTH = 4000
MAX_BINARY_LENGTH = 8000

# These patterns run in both Python and the JVM, so they use only regex syntax that both support.
_ALIAS_PATTERN = r"(?!(?:XML|xml)\()\w+\((?!max\))([a-z].*)\)"
_PLAIN_PATTERN = "(" + "|".join(PLAIN_TYPES) + ")"
_IGNORED_PRECISION_PATTERN = r"(float|datetime2|datetimeoffset|time)\([0-9]+\)"
_VARIANT_PATTERN = (
    r"smalldatetime|datetime2|time|(?:float|datetime2|datetimeoffset)\([0-9]+\)"
)
_DECIMAL_PATTERN = (
    r"(?:decimal|numeric)\( *([1-9]|[12][0-9]|3[0-8]) *, *([0-9]{1,2}) *\)"
)
_SIZED_PATTERN = r"(n?(?:var)?char|(?:var)?binary)\(([1-9][0-9]{0,8}|max)\)"


def parse_declared_type(type_name: str) -> DeclaredType | None:
    """Parse a type name, returning None if it has no random generator. Aliases like `Switch(bit)` resolve to `bit`."""
    if alias_match := re.fullmatch(_ALIAS_PATTERN, type_name):
        type_name = alias_match[1]
    if plain_match := re.fullmatch(_PLAIN_PATTERN, type_name) or re.fullmatch(
        _IGNORED_PRECISION_PATTERN, type_name
    ):
        return PLAIN_TYPES[plain_match[1]]
    if decimal_match := re.fullmatch(_DECIMAL_PATTERN, type_name):
        precision = int(decimal_match[1])
        scale = int(decimal_match[2])
        if scale <= precision:
            return DeclaredType(
                TypeFamily.DECIMAL, f"decimal({precision},{scale})", precision, scale
            )
    if sized_match := re.fullmatch(_SIZED_PATTERN, type_name):
        unlimited = sized_match[2] == "max"
        if sized_match[1].endswith("char"):
            family = TypeFamily.TEXT
            spark_type = "string"
            max_length = MAX_TEXT_LENGTH
        else:
            family = TypeFamily.BYTES
            spark_type = "binary"
            max_length = MAX_BINARY_LENGTH
        return DeclaredType(
            family,
            spark_type,
            max_length if unlimited else int(sized_match[2]),
            unlimited=unlimited,
        )
    return None


def is_supported_type(type_name: Column, allow_variants: bool = True) -> Column:
    """Return a boolean column indicating whether `parse_declared_type` accepts each type name.

    If `allow_variants` is False, variants of the basic types, such as `datetime2` or `float(24)`, are rejected.
    """
    base_type = F.regexp_replace(type_name, rf"\A{_ALIAS_PATTERN}\z", "$1")
    precision, scale = (
        F.regexp_extract(base_type, rf"\A{_DECIMAL_PATTERN}\z", group).try_cast("int")
        for group in (1, 2)
    )
    is_supported = F.coalesce(
        scale <= precision,
        base_type.rlike(
            rf"\A(?:{_PLAIN_PATTERN}|{_IGNORED_PRECISION_PATTERN}|{_SIZED_PATTERN})\z"
        ),
    )
    return (
        is_supported
        if allow_variants
        else is_supported & ~base_type.rlike(rf"\A(?:{_VARIANT_PATTERN})\z")
    )
