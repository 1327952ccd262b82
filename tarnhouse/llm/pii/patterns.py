"""PII entity kinds and strict regex patterns that match their standard formats."""

import re
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "name", "address")

# The first two patterns consume the leading run even if the rest fails to match, to avoid rescanning it at each offset.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """An entity's kind and code point range, with an exclusive end."""

    kind: str
    start: int
    end: int


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in `KINDS` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid payment card number."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation.

    Spans of different kinds may overlap. Matches that fail validation are not retried.
    """
    return sort_spans(
        [Span(kind, *match.span()) for kind, match in _iter_valid_matches(text)]
    )


def _iter_valid_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for match in _EMAIL.finditer(text) if "@" in text else ():
        if match[1]:
            yield "email", match
    for match in _IP.finditer(text):
        if match[1] and all(
            int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
        ):
            yield "ip", match
    for match in _CARD.finditer(text):
        if (
            12 <= len(digits := _extract_digits(match)) <= 19
            and luhn_sum(digits) % 10 == 0
        ):
            yield "card", match
    for match in _PHONE.finditer(text):
        if 9 <= len(_extract_digits(match)) <= 15:
            yield "phone", match


def _extract_digits(match: re.Match) -> str:
    return "".join(filter(str.isdigit, match[0]))
