"""Regex detection of PII in standard formats: email and IP addresses, card and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

# Characters allowed in the local part of an email address, and patterns for domains and numbers.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER_PATTERN = re.compile(r"[0-9]+")


class Span(NamedTuple):
    """A PII match with its kind and code point offsets (end exclusive)."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start.

    IP octets must not exceed 255, cards need 16 to 19 digits and a valid Luhn checksum, and phone
    numbers need a plus sign and 8 to 15 digits. Substrings of a rejected match are not retried.
    Matches of different kinds may overlap. Worst-case runtime is linear in the text length.
    """
    spans = [Span("email", *offsets) for offsets in _find_emails(text)]
    if any(digit in text for digit in string.digits):
        rules = (
            ("ip", _IP_PATTERN, is_ip),
            (
                "card",
                _CARD_PATTERN,
                lambda found: 16 <= len(extract_digits(found)) <= 19
                and passes_luhn(found),
            ),
            (
                "phone",
                _PHONE_PATTERN,
                lambda found: 8 <= len(extract_digits(found)) <= 15,
            ),
        )
        for kind, pattern, is_valid in rules:
            spans += [
                Span(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
            ]
    return spans


def extract_digits(found: str) -> str:
    """Return the string with all non-digit characters removed."""
    return "".join(_NUMBER_PATTERN.findall(found))


def is_ip(found: str) -> bool:
    """Return whether the string contains exactly four numbers, each at most 255."""
    octets = [octet.lstrip("0") for octet in _NUMBER_PATTERN.findall(found)]
    return len(octets) == 4 and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def passes_luhn(found: str) -> bool:
    """Return whether the digits in the string have a valid Luhn checksum."""
    values = (
        int(digit) << i % 2 for i, digit in enumerate(reversed(extract_digits(found)))
    )
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, scanning outwards from each @ to avoid quadratic time on long words."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()
