"""Supported PII kinds, regex patterns for four of them, and format and checksum validation."""

import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")


class Span(NamedTuple):
    """A PII span of one ``kind``, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


# The email domain is optional, and an IP address must begin at the start of a digit run. Both let
# the search skip a run that cannot match instead of retrying from each of its characters.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_NOT_A_DIGIT = re.compile("[^0-9]+")
_NOT_ALPHANUMERIC = re.compile("[^0-9A-Za-z]+")


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass validation."""
    return [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(kind, match.group())
    ]


def is_valid(kind: str, value: str) -> bool:
    """Return whether a candidate value passes the format and checksum rules for its kind."""
    if kind == "email":
        return "@" in value
    if kind == "ip":
        return ":" in value or all(map(_is_octet, value.split(".")))
    if kind == "iban":
        return (
            15 <= len(value) <= 42
            and _iban_remainder(_NOT_ALPHANUMERIC.sub("", value)) == 1
        )
    digits = _NOT_A_DIGIT.sub("", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return True


def _is_octet(part: str) -> bool:
    significant = part.lstrip("0")
    return len(significant) <= 3 and significant.zfill(3) <= "255"


def _luhn_sum(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def _iban_remainder(iban: str) -> int:
    return int("0" + "".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
