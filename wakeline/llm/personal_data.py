"""Where a text holds personal data by its form: mail and network addresses, card and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Iterator

#: The kinds, in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]  # start, kind's number, end


def _emails(text: str) -> Iterator[Span]:
    """Mail addresses, looked up from each ``@``: a search for the name before it would try every start of a long word."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _DOMAIN.match(text, free)):
            free = domain.end()
            yield start, 0, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers: every second digit from the right doubled, digits summed, divisible by ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(int(d) for d in digits[::-2])) % 10 == 0


def personal_spans(text: str) -> list[Span]:
    """All personal data of a text by start, then kind. Spans of one kind do not overlap; those of two kinds may."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in m[0].split(".")]
        if all(len(part) < 4 and int(part) < 256 for part in parts):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)
