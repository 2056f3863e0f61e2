"""PII formats that are pseudonymized: the detection pattern, validation and permutation for each.

Pseudonyms are format-preserving: each is a valid value of the same type, length and layout. Numbers are permuted
without their separators, so a card number, phone number or date maps to the same pseudonym in any formatting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from veilframe.llm.expressions import let
from veilframe.llm.feistel import FeistelCipher, range_preserving_field

# The 73,049 days of the years 1900 to 2099 are permuted as a 17 x 4,297 grid.
_FIRST_DAY = date(1900, 1, 1)
_DAY_ROWS = 17
_DAYS_PER_ROW = 4297
_LETTERS_AND_DIGITS = ("0-9", "A-Z", "a-z")
# Narrower character classes keep hexadecimal and base-32 secrets within their alphabets.
_SECRET_CHAR_CLASSES = ("0-1", "2-7", "8-9", "A-F", "G-Z", "a-f", "g-z")
_SECRET_LABEL_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
)


@dataclass(frozen=True)
class PiiFormat:
    """The detection pattern and pseudonymization function for one type of PII.

    Attributes:
        kind: The name of the PII type, which also selects its permutation.
        pattern: A Java regex for candidates, tried at every position not preceded by an ASCII letter or digit.
        pseudonym: Returns the permuted candidate, or null if the candidate is invalid.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _standalone_number_pattern(
    pattern: str, then: str = "(?![0-9A-Za-z]|[.][0-9])"
) -> str:
    """Wrap the pattern in lookarounds so that it does not match part of a longer word or dotted number."""
    return f"(?<![0-9][.])(?:{pattern}){then}"


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]"), 0).cast("array<long>")


def _extract_numbers(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9]+"), 0)


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, preserving all other characters."""
    return F.array_join(
        F.zip_with(
            F.split(value, "[0-9]"),
            digits,
            lambda sep, digit: F.concat_ws("", sep, digit),
        ),
        "",
    )


def _luhn_sum(digits: Column) -> Column:
    weighted = F.transform(F.reverse(digits), lambda digit, i: digit * (1 + i % 2))
    return F.aggregate(
        weighted,
        F.lit(0).cast("long"),
        lambda acc, x: acc + x % 10 + (x > 9).cast("int"),
    )


def _permute_card_number(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        return F.array_append(
            payload,
            F.pmod(
                -_luhn_sum(F.array_append(payload, F.lit(0).cast("long"))), F.lit(10)
            ),
        )

    def permute_digits(digits: Column) -> Column:
        middle = F.transform(
            F.slice(digits, 2, F.size(digits) - 2),
            lambda digit: range_preserving_field(digit, (0, 9)),
        )
        payload = F.concat(F.slice(digits, 1, 1), cipher.permute(middle))
        return F.when(
            _luhn_sum(digits) % 10 == 0,
            _replace_digits(value, let(payload, append_check_digit)),
        )

    return let(_extract_digits(value), permute_digits)


def _iban_remainder(value: Column) -> Column:
    chars = F.regexp_extract_all(
        F.concat(F.substring(value, 5, 64), F.substring(value, 1, 4)), F.lit("[^ ]"), 0
    )
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN's account digits, preserving letters and recomputing the check digits."""
    country = F.substring(value, 1, 2)
    account = F.substring(value, 5, 64)

    def build_iban(account: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.concat(country, F.lit("00"), account))
        return F.format_string("%s%02d%s", country, check_digits, account)

    digits = cipher.permute(
        F.transform(
            _extract_digits(account),
            lambda digit: range_preserving_field(digit, (0, 9)),
        )
    )
    return F.when(
        build_iban(account) == value, let(_replace_digits(account, digits), build_iban)
    )


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    area, group, serial = (_extract_numbers(value)[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    fields = F.array(
        range_preserving_field(area, (1, 665), (667, 899)),
        range_preserving_field(serial, (1, 9999)),
        range_preserving_field(group, (1, 99)),
    )
    formatted = let(
        cipher.permute(fields),
        lambda parts: F.format_string("%03d-%02d-%04d", parts[0], parts[2], parts[1]),
    )
    return F.when(is_valid, formatted)


def _permute_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value)
    permuted = cipher.permute(
        F.transform(
            octets,
            lambda octet: range_preserving_field(octet, (0, 9), (10, 99), (100, 255)),
        )
    )
    padded = F.zip_with(
        octets,
        permuted,
        lambda old, new: F.lpad(new.cast("string"), F.length(old), "0"),
    )
    return F.when(
        F.array_max(octets.cast("array<int>")) <= 255, F.array_join(padded, ".")
    )


def _permute_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute all but the country code. A valid leading digit (2-9) of an area code or exchange stays valid."""

    def to_field(digit: Column, index: Column) -> Column:
        return F.when(
            index.isin(0, 3), range_preserving_field(digit, (2, 9))
        ).otherwise(range_preserving_field(digit, (0, 9)))

    def permute_digits(digits: Column) -> Column:
        national_number = cipher.permute(
            F.transform(F.slice(digits, -10, 10), to_field)
        )
        return _replace_digits(
            value, F.concat(F.slice(digits, 1, F.size(digits) - 10), national_number)
        )

    return let(_extract_digits(value), permute_digits)


def _permute_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a phone number, preserving the first three digits, which contain the country code."""

    def permute_digits(digits: Column) -> Column:
        suffix = cipher.permute(
            F.transform(
                F.slice(digits, 4, 12),
                lambda digit: range_preserving_field(digit, (0, 9)),
            )
        )
        return F.when(
            F.size(digits).between(8, 15),
            _replace_digits(value, F.concat(F.slice(digits, 1, 3), suffix)),
        )

    return let(_extract_digits(value), permute_digits)


def _permute_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date within 1900-2099, preserving its format: yyyy-MM-dd, MM/dd/yyyy or dd.MM.yyyy."""
    iso_date = F.regexp_replace(
        F.regexp_replace(value, "(..)/(..)/(....)", "$3-$1-$2"),
        r"(..)\.(..)\.(....)",
        "$3-$2-$1",
    )
    template = (
        F.when(value.contains("/"), "$2/$3/$1")
        .when(value.contains("."), "$3.$2.$1")
        .otherwise("$1-$2-$3")
    )

    def permute_day(day: Column) -> Column:
        row = range_preserving_field(F.floor(day / _DAYS_PER_ROW), (0, _DAY_ROWS - 1))
        fields = F.array(
            row, range_preserving_field(day % _DAYS_PER_ROW, (0, _DAYS_PER_ROW - 1))
        )
        new_day = let(
            cipher.permute(fields), lambda parts: parts[0] * _DAYS_PER_ROW + parts[1]
        ).cast("int")
        formatted = F.regexp_replace(
            F.date_add(F.lit(_FIRST_DAY), new_day).cast("string"),
            "(....)-(..)-(..)",
            template,
        )
        return F.when(day.between(0, _DAY_ROWS * _DAYS_PER_ROW - 1), formatted)

    return let(F.datediff(iso_date.try_cast("date"), F.lit(_FIRST_DAY)), permute_day)


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the local part and domain separately, so that a domain maps consistently. Preserve the TLD."""
    parts = F.split(F.regexp_replace(value, "[.][^.]+$", ""), "@")
    permuted = F.transform(
        parts, lambda part: cipher.permute_text(part, _LETTERS_AND_DIGITS)
    )
    return F.concat(
        F.array_join(permuted, "@"), F.regexp_extract(value, "[.][^.]+$", 0)
    )


def _permute_credential(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a secret, preserving its label or prefix. After a colon, a value with no digits is treated as prose."""
    prefix_pattern = f"^(?:{_SECRET_LABEL_PATTERN}|AKIA)"
    label = F.regexp_extract(value, prefix_pattern, 0)
    secret = F.regexp_replace(value, prefix_pattern, "")
    is_secret = ~label.contains(":") | secret.rlike("[0-9]")
    return F.when(
        is_secret, F.concat(label, cipher.permute_text(secret, _SECRET_CHAR_CLASSES))
    )


# When two formats match at the same position, the one listed first takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}+[.]){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    PiiFormat(
        "credential",
        rf"""{_SECRET_LABEL_PATTERN}[!-~&&[^"']]{{6,}}+|AKIA[A-Z0-9]{{16}}(?![0-9A-Za-z])""",
        _permute_credential,
    ),
    PiiFormat(
        "iban",
        _standalone_number_pattern(
            r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _permute_iban,
    ),
    PiiFormat(
        "card",
        _standalone_number_pattern(
            r"\d{4}(?:[ -]?\d{4}){3}|[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})"
        ),
        _permute_card_number,
    ),
    PiiFormat("ssn", _standalone_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    PiiFormat(
        "date",
        _standalone_number_pattern(
            r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d[.]\d\d[.]\d{4}", then=r"(?![.]?\d)"
        ),
        _permute_date,
    ),
    PiiFormat(
        "ipv4", _standalone_number_pattern(r"\d{1,3}(?:[.]\d{1,3}){3}"), _permute_ipv4
    ),
    PiiFormat(
        "phone",
        _standalone_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}"
        ),
        _permute_north_american_phone,
    ),
    PiiFormat(
        "phone",
        _standalone_number_pattern(r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d"),
        _permute_international_phone,
    ),
)
# Every valid value of the formats above contains a match for this pattern.
PREFILTER_PATTERN = "[0-9@=]|AKIA"
