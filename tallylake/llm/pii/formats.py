"""Detection patterns, validation and format-preserving pseudonymization for each PII type."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from ipaddress import AddressValueError, IPv6Address
from itertools import batched
from string import ascii_lowercase, ascii_uppercase, digits

from tallylake.llm.pii.feistel import Permutation

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = "|".join(_MONTHS)

# Supported date formats. Ambiguous dates are parsed with the first matching format.
_DATE_FORMATS = (
    "{year}-{month:02}-{day:02}",
    "{year}/{month:02}/{day:02}",
    "{month:02}/{day:02}/{year}",
    "{month}/{day}/{year}",
    "{day:02}/{month:02}/{year}",
    "{day}/{month}/{year}",
    "{day:02}.{month:02}.{year}",
    "{day}.{month}.{year}",
    "{name} {day}, {year}",
    "{day} {name} {year}",
)
_DATE_PATTERNS = [
    re.compile(re.sub(r"\{(\w+)[:\d]*\}", r"(?P<\1>\\w+)", x.replace(".", r"\.")))
    for x in _DATE_FORMATS
]

_ALPHABET_BY_CHAR = {
    letter: alphabet
    for alphabet in (digits, ascii_lowercase, ascii_uppercase)
    for letter in alphabet
}
_HEX_ALPHABET_BY_CHAR = {
    letter: alphabet for alphabet in (digits, "abcdef", "ABCDEF") for letter in alphabet
}
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for a US Social Security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_CHARS_PER_CHUNK = 128


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``rewrite`` returns the pseudonym for a ``pattern`` match, or None if validation fails.

    ``context`` must match immediately before the value and is left unchanged.
    """

    kind: str
    pattern: str
    rewrite: Callable[[str, Permutation], str | None]
    context: str = ""


def luhn_check_digit(number: str) -> str:
    """Compute the Luhn check digit to append to a card number."""
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(number))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02}"


def _strip_separators(value: str) -> str:
    return "".join(character for character in value if character in _ALPHABET_BY_CHAR)


def _restore_separators(value: str, compact: str) -> str:
    characters = iter(compact)
    return "".join(
        next(characters) if character in _ALPHABET_BY_CHAR else character
        for character in value
    )


def _permute_characters(
    value: str,
    permutation: Permutation,
    tweak: str,
    alphabet_by_char: Mapping[str, str] = _ALPHABET_BY_CHAR,
) -> str:
    """Map digits to digits and ASCII letters to letters of the same case, leaving other characters unchanged."""
    permuted = []
    for chunk in batched(_strip_separators(value), _CHARS_PER_CHUNK):
        alphabets = [alphabet_by_char[character] for character in chunk]
        indices = permutation.digits(
            list(map(str.index, alphabets, chunk)), list(map(len, alphabets)), tweak
        )
        permuted += (
            alphabet[index] for alphabet, index in zip(alphabets, indices, strict=True)
        )
    return _restore_separators(value, "".join(permuted))


def _pseudonymize_email(value: str, permutation: Permutation) -> str:
    address, _, tld = value.rpartition(".")
    return f"{_permute_characters(address, permutation, 'email')}.{tld}"


def _pseudonymize_card(value: str, permutation: Permutation) -> str | None:
    number = _strip_separators(value)
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    permuted = number[0] + _permute_characters(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _restore_separators(value, permuted + luhn_check_digit(permuted))


def _pseudonymize_iban(value: str, permutation: Permutation) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = _strip_separators(value[4:])
    if iban_check_digits(country, account) != check_digits:
        return None
    permuted = _permute_characters(account, permutation, f"iban {country}")
    return _restore_separators(
        value, country + iban_check_digits(country, permuted) + permuted
    )


def _pseudonymize_phone(value: str, permutation: Permutation) -> str | None:
    number = _strip_separators(value)
    if not 8 <= len(number) <= 15:
        return None
    prefix_length = 2 if re.match(r"\+[2-9]", value) else len(number) - 10
    return _restore_separators(
        value,
        number[:prefix_length]
        + _permute_characters(number[prefix_length:], permutation, "phone"),
    )


def _permute_numeric_parts(
    parts: list[str], allowed_values: list, permutation: Permutation, tweak: str
) -> str | None:
    """Permute numeric parts within their respective allowed values, preserving each part's width."""
    if any(
        int(part) not in values
        for part, values in zip(parts, allowed_values, strict=True)
    ):
        return None
    indices = [
        values.index(int(part))
        for part, values in zip(parts, allowed_values, strict=True)
    ]
    indices = permutation.digits(indices, list(map(len, allowed_values)), tweak)
    return "".join(
        f"{values[index]:0{len(part)}}"
        for part, values, index in zip(parts, allowed_values, indices, strict=True)
    )


def _pseudonymize_ssn(value: str, permutation: Permutation) -> str | None:
    permuted = _permute_numeric_parts(
        value.split("-"), list(_SSN_PARTS), permutation, "ssn"
    )
    return permuted and _restore_separators(value, permuted)


def _pseudonymize_ipv4(value: str, permutation: Permutation) -> str | None:
    octets = value.split(".")
    permuted = _permute_numeric_parts(
        octets, [_OCTETS_BY_WIDTH[len(octet)] for octet in octets], permutation, "ipv4"
    )
    return permuted and _restore_separators(value, permuted)


def _pseudonymize_ipv6(value: str, permutation: Permutation) -> str | None:
    try:
        IPv6Address(value)
    except AddressValueError:
        return None
    # Skip false positives in source code that parse as IPv6, such as the slice 1::2 and the name Face::add.
    if len(re.findall("[^:]+", value)) < 3 or not re.search("[0-9]", value):
        return None
    return _permute_characters(value, permutation, "ipv6", _HEX_ALPHABET_BY_CHAR)


def _pseudonymize_mac(value: str, permutation: Permutation) -> str:
    return _permute_characters(value, permutation, "mac", _HEX_ALPHABET_BY_CHAR)


def _format_date(date_value: date, date_format: str) -> str:
    return date_format.format(
        year=date_value.year,
        month=date_value.month,
        day=date_value.day,
        name=_MONTHS[date_value.month - 1],
    )


def _parse_date(value: str) -> tuple[date, str] | None:
    for date_format, pattern in zip(_DATE_FORMATS, _DATE_PATTERNS, strict=True):
        if match := pattern.fullmatch(value):
            try:
                month = (
                    _MONTHS.index(match["name"]) + 1
                    if "{name}" in date_format
                    else int(match["month"])
                )
                date_value = date(int(match["year"]), month, int(match["day"]))
            except ValueError:
                continue
            if (
                FIRST_DATE <= date_value <= LAST_DATE
                and _format_date(date_value, date_format) == value
            ):
                return date_value, date_format
    return None


def _pseudonymize_date(value: str, permutation: Permutation) -> str | None:
    if (parsed := _parse_date(value)) is None:
        return None
    date_value, date_format = parsed
    # Cycle-walk until the result parses with the same format: 25/03 must not become 04/03, which parses month-first.
    while True:
        day_offset = permutation.number(
            (date_value - FIRST_DATE).days, (LAST_DATE - FIRST_DATE).days + 1, "date"
        )
        date_value = FIRST_DATE + timedelta(days=day_offset)
        if _parse_date(formatted := _format_date(date_value, date_format)) == (
            date_value,
            date_format,
        ):
            return formatted


def _pseudonymize_access_key(value: str, permutation: Permutation) -> str:
    return value[:4] + _permute_characters(value[4:], permutation, "access key")


def _pseudonymize_secret(value: str, permutation: Permutation) -> str | None:
    return (
        _permute_characters(value, permutation, "secret")
        if _strip_separators(value)
        else None
    )


_SECRET_NAME_PATTERN = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?[ \t]{0,8}"
_END_BOUNDARY = r"(?![0-9A-Za-z])"
_NOT_AFTER_DECIMAL_POINT = r"(?<![0-9]\.)"
_HEX_PATTERN = "[0-9A-Fa-f]"

FORMATS = (
    PiiFormat(
        "email",
        r"[\w.%+-]{1,64}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}" + _END_BOUNDARY,
        _pseudonymize_email,
    ),
    PiiFormat(
        "access_key",
        r"(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})" + _END_BOUNDARY,
        _pseudonymize_access_key,
    ),
    # After a colon, the value must be quoted or contain a digit, to avoid matching prose like "the secret: patience".
    PiiFormat(
        "secret",
        r"[^\s\"']{6,}",
        _pseudonymize_secret,
        _SECRET_NAME_PATTERN + r"(?:=|:(?= ?(?:[\"']|\S{0,64}[0-9])))[ \t]{0,8}[\"']?",
    ),
    PiiFormat(
        "secret",
        r"(?=[A-Za-z._~+/-]{0,64}[0-9])[0-9A-Za-z._~+/-]{15,}[0-9A-Za-z]",
        _pseudonymize_secret,
        "Bearer ",
    ),
    PiiFormat(
        "ipv6",
        rf"{_HEX_PATTERN}{{1,4}}+(?:::?{_HEX_PATTERN}{{1,4}}+){{2,7}}+(?:::)?(?!\.[0-9])"
        + _END_BOUNDARY,
        _pseudonymize_ipv6,
    ),
    PiiFormat(
        "mac",
        rf"{_HEX_PATTERN}{{2}}(?:(?::{_HEX_PATTERN}{{2}}){{5}}|(?:-{_HEX_PATTERN}{{2}}){{5}})"
        + _END_BOUNDARY,
        _pseudonymize_mac,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9]{1,3})?)"
        + _END_BOUNDARY,
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        _NOT_AFTER_DECIMAL_POINT + r"[0-9]{13,19}" + _END_BOUNDARY,
        _pseudonymize_card,
    ),
    PiiFormat(
        "card",
        r"[0-9]{4}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})" + _END_BOUNDARY,
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END_BOUNDARY, _pseudonymize_ssn),
    PiiFormat(
        "ipv4",
        _NOT_AFTER_DECIMAL_POINT
        + r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.[0-9])"
        + _END_BOUNDARY,
        _pseudonymize_ipv4,
    ),
    PiiFormat(
        "date",
        r"[0-9]{4}[/-][0-9]{2}[/-][0-9]{2}(?![0-9])|[0-9]{1,2}[/.][0-9]{1,2}[/.][0-9]{4}"
        + _END_BOUNDARY,
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        rf"(?:(?:{_MONTH_PATTERN}) [0-9]{{1,2}},|[0-9]{{1,2}} (?:{_MONTH_PATTERN})) [0-9]{{4}}"
        + _END_BOUNDARY,
        _pseudonymize_date,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        + _END_BOUNDARY,
        _pseudonymize_phone,
    ),
    PiiFormat("phone", r"\+1(?:[ -]?[0-9]){10}" + _END_BOUNDARY, _pseudonymize_phone),
    PiiFormat(
        "phone",
        r"\+[2-9][0-9]{0,2}(?: ?\([0-9]{1,4}\))?(?:[ -]?[0-9]){6,12}(?!\.[0-9])"
        + _END_BOUNDARY,
        _pseudonymize_phone,
    ),
)

# Finds a match for every value of every format above, in both the Python and Java regex dialects.
PREFILTER_PATTERN = (
    rf"[0-9@]|[:-]{_HEX_PATTERN}{{2}}[:-]|A[KS]IA|gh._|{_SECRET_NAME_PATTERN}[=:]"
)
