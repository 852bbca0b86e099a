"""Find email addresses, IP addresses, card numbers and phone numbers in a string."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The optional suffixes let the first two patterns consume a run of characters in which no valid
# match can start, which keeps the search linear. Their normalizers reject these partial matches.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


class Mention(NamedTuple):
    """An identifier occurrence, with its span in code points and its normalized `value`."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    has_digit = _DIGIT.search(text) is not None
    detectors = (
        ("email", "@" in text, _EMAIL, _normalize_email),
        ("ip", has_digit, _IP, _normalize_ip_address),
        ("card", has_digit, _CARD, _normalize_card_number),
        ("phone", has_digit, _PHONE, _normalize_phone_number),
    )
    for kind, may_match, pattern, normalize in detectors:
        for match in pattern.finditer(text) if may_match else ():
            if value := normalize(match[0]):
                yield Mention(kind, match.start(), match.end(), value)


def _normalize_email(match: str) -> str | None:
    return match.lower() if "@" in match else None


def _normalize_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )
    return ".".join(octets) if is_valid else None


def _normalize_card_number(match: str) -> str | None:
    digits = _DIGIT.findall(match)
    if not 13 <= len(digits) <= 19:
        return None
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    passes_luhn = (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
    return "".join(digits) if passes_luhn else None


def _normalize_phone_number(match: str) -> str | None:
    digits = _DIGIT.findall(match)
    return "".join(digits) if 9 <= len(digits) <= 15 else None
