"""Detection and format-preserving pseudonymisation of dates in common formats."""

from __future__ import annotations

import re
from datetime import date

from feedtone.llm.feistel import Permutation

_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_NAMED_MONTH = f"(?P<month>{'|'.join(_MONTHS + _SHORT_MONTHS)})"
_YEAR = r"(?P<year>\d{4})"

# The first matching format is used, so ambiguous slash-separated dates are parsed month-first.
_DATE_FORMATS = (
    re.compile(rf"{_YEAR}-(?P<month>\d\d)-(?P<day>\d\d)(?:T\d\d)?"),
    re.compile(rf"(?P<day>\d\d)\.(?P<month>\d\d)\.{_YEAR}"),
    re.compile(rf"(?P<month>0?\d|1[0-2])/(?P<day>\d\d?)/{_YEAR}"),
    re.compile(rf"(?P<day>\d\d)/(?P<month>\d\d?)/{_YEAR}"),
    re.compile(rf"(?P<day>\d\d?)[ -]{_NAMED_MONTH}[ -]{_YEAR}"),
    re.compile(rf"{_NAMED_MONTH} (?P<day>\d\d?),? {_YEAR}"),
)
PATTERN = "|".join(re.sub(r"\?P<\w+>", "?:", fmt.pattern) for fmt in _DATE_FORMATS)

_ORDINAL_RANGE = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())


def pseudonym(value: str, permute: Permutation) -> str | None:
    """Map a ``PATTERN`` match to a date in 1900-2099, or None if it is invalid or out of range.

    The mapping is consistent across all formats that can represent any date. If the result does not
    fit the format, e.g. a single-digit field or full month name, it is permuted until it does.
    """
    match = _match_date(value)
    month_text = match["month"]
    month = (
        int(month_text)
        if month_text.isdigit()
        else _SHORT_MONTHS.index(month_text[:3]) + 1
    )
    try:
        day_index = _ORDINAL_RANGE.index(
            date(int(match["year"]), month, int(match["day"])).toordinal()
        )
    except ValueError:
        return None
    while True:
        day_index = permute.of_number(day_index, len(_ORDINAL_RANGE), "date")
        candidate = _format_like(match, date.fromordinal(_ORDINAL_RANGE[day_index]))
        if candidate and _match_date(candidate).re is match.re:
            return candidate


def _match_date(value: str) -> re.Match[str]:
    return next(match for fmt in _DATE_FORMATS if (match := fmt.fullmatch(value)))


def _format_like(match: re.Match[str], new_date: date) -> str | None:
    """Render ``new_date`` in the matched format, or return None if a field's width would change."""
    parts = {
        name: str(getattr(new_date, name)).zfill(len(match[name]))
        for name in match.groupdict()
    }
    if not match["month"].isdigit():
        parts["month"] = (_SHORT_MONTHS if len(match["month"]) == 3 else _MONTHS)[
            new_date.month - 1
        ]
    if any(len(part) != len(match[name]) for name, part in parts.items()):
        return None
    chars = list(match.string)
    for name, part in parts.items():
        chars[slice(*match.span(name))] = part
    return "".join(chars)
