"""Detection, validation and format-preserving pseudonymisation of personal identifiers (PII).

Each pseudonymiser takes a matched string and returns its pseudonym, or None if it is invalid.
Pseudonyms are also valid, and preserve the positions of digits, letters and separators.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator

from feedtone.llm import dates
from feedtone.llm.feistel import Permutation

# European country codes by IBAN length, used to determine where a match ends.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}
_EUROPEAN_IBAN = "|".join(
    rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_HEX = "[0-9A-Fa-f]"

# E-mail addresses, bank accounts, payment cards, US social security numbers, calendar dates, IP
# addresses, and international or North American telephone numbers.
_PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": (
        rf"(?=[A-Z][A-Z]\d)(?:{_EUROPEAN_IBAN})"
        r"|[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4})(?: \d{4}){2,6}(?: \d{1,3})?)"
    ),
    "card": r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "date": dates.PATTERN,
    "ip": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    "ipv6": rf"{_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{1,7}}(?!\.\d)",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?:[ -]\d{1,4}){1,3}[ -]\d{2,8}(?!\.\d)"
    ),
}
_COMBINED_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})".replace(r"\d", "[0-9]")
    for kind, pattern in _PATTERNS.items()
)
# Phone numbers starting with "+" or "(" do not need a leading word boundary.
_IDENTIFIER = re.compile(
    rf"(?:(?<![A-Za-z0-9])|(?=[+(]))(?:{_COMBINED_PATTERN})(?![A-Za-z0-9])"
)
# Every identifier contains one of these characters, and none spans multiple lines.
PREFILTER_PATTERN = "[0-9@]"
_PREFILTER_TO_LINE_END = re.compile(f"{PREFILTER_PATTERN}.*")

# Valid IPv4 octet values by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Each permuted character is replaced by one from the same alphabet.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЁЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
)
_ALPHABET_BY_SYMBOL = {
    symbol: alphabet for alphabet in _ALPHABETS for symbol in alphabet
}


def find_replacements(
    text: str, permute: Permutation
) -> Iterator[tuple[str, int, str]]:
    """Yield the kind, start offset and pseudonym of each valid identifier in the text.

    The search resumes inside an invalid match, so overlapping identifiers are not missed.
    """
    for prefilter_match in _PREFILTER_TO_LINE_END.finditer(text):
        pos = text.rfind("\n", 0, prefilter_match.start()) + 1
        while match := _IDENTIFIER.search(text, pos, prefilter_match.end()):
            if pseudonym := PSEUDONYMISERS[match.lastgroup](match[0], permute):
                yield match.lastgroup, match.start(), pseudonym
            pos = match.end() if pseudonym else match.start() + 1


def _pseudonymise_email(value: str, permute: Permutation) -> str:
    """Pseudonymise the local part, preserving the domain and letter case."""
    local_part, _, domain = value.partition("@")
    symbols = [symbol for symbol in local_part if symbol in _ALPHABET_BY_SYMBOL]
    permuted = _permute_symbols(
        "".join(symbols).lower(), permute, f"email {domain.lower()}"
    )
    cased = _match_case(symbols, permuted)
    return (
        "".join(
            next(cased) if old in _ALPHABET_BY_SYMBOL else old for old in local_part
        )
        + f"@{domain}"
    )


def _pseudonymise_iban(value: str, permute: Permutation) -> str | None:
    """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")

    def compute_check_digits(bban: str) -> str:
        number = int("".join(str(int(symbol, 36)) for symbol in f"{bban}{country}00"))
        return f"{98 - number % 97:02}"

    if check_digits != compute_check_digits(account):
        return None
    permuted = _permute_symbols(account, permute, f"iban {country}")
    return _replace_alphanumerics(
        value, country + compute_check_digits(permuted) + permuted
    )


def _pseudonymise_card(value: str, permute: Permutation) -> str | None:
    """Pseudonymise a card, preserving the first (network) digit and recomputing the Luhn digit."""
    digits = _extract_digits(value)
    if digits[-1] != _luhn_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_symbols(digits[1:-1], permute, f"card {digits[0]}")
    return _replace_alphanumerics(value, payload + _luhn_digit(payload))


def _pseudonymise_ssn(value: str, permute: Permutation) -> str | None:
    """Pseudonymise an SSN. All parts must be nonzero, and the area below 900 and not 666."""
    area, group, serial = map(int, value.split("-"))
    if not (0 < area < 900 and area != 666 and group and serial):
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    area_group, serial = divmod(permute.of_number(number, 898 * 99 * 9999, "ssn"), 9999)
    area, group = divmod(area_group, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _pseudonymise_ipv4(value: str, permute: Permutation) -> str | None:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    if any(int(octet) not in _OCTET_RANGES[len(octet)] for octet in octets):
        return None
    alphabets = ["".join(map(chr, _OCTET_RANGES[len(octet)])) for octet in octets]
    permuted = permute.of_symbols(
        [chr(int(octet)) for octet in octets], alphabets, "ip"
    )
    return ".".join(str(ord(symbol)) for symbol in permuted)


def _pseudonymise_ipv6(value: str, permute: Permutation) -> str | None:
    """Pseudonymise all but the first group and zeros, so compressed and expanded forms agree."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    prefix, suffix = value[:4], value[4:]
    symbols = [symbol for symbol in suffix.lower() if symbol not in "0:"]
    if not (symbols and _extract_digits(value)):
        return None
    alphabets = ["123456789" if symbol.isdigit() else "abcdef" for symbol in symbols]
    permuted = iter(permute.of_symbols(symbols, alphabets, f"ipv6 {prefix.lower()}"))
    new_suffix = (old if old in "0:" else next(permuted) for old in suffix)
    return prefix + "".join(_match_case(suffix, new_suffix))


def _pseudonymise_phone(value: str, permute: Permutation) -> str | None:
    """Pseudonymise a phone number, preserving the world zone digit after "+" (default zone: 1)."""
    digits = _extract_digits(value)
    if not 8 <= len(digits) <= 15:
        return None
    zone = digits[0] if value.startswith("+") else ""
    return _replace_alphanumerics(
        value,
        zone + _permute_symbols(digits[len(zone) :], permute, f"phone {zone or 1}"),
    )


PSEUDONYMISERS: dict[str, Callable[[str, Permutation], str | None]] = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "date": dates.pseudonym,
    "ip": _pseudonymise_ipv4,
    "ipv6": _pseudonymise_ipv6,
    "phone": _pseudonymise_phone,
}


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _permute_symbols(symbols: str, permute: Permutation, domain: str) -> str:
    return permute.of_symbols(
        symbols, [_ALPHABET_BY_SYMBOL[symbol] for symbol in symbols], domain
    )


def _match_case(template: Iterable[str], symbols: Iterable[str]) -> Iterator[str]:
    return (
        new.upper() if old.isupper() else new for old, new in zip(template, symbols)
    )


def _replace_alphanumerics(value: str, symbols: str) -> str:
    """Replace the digits and letters in ``value`` with ``symbols``, preserving separators."""
    replacements = iter(symbols)
    return "".join(next(replacements) if old.isalnum() else old for old in value)


def _luhn_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)
