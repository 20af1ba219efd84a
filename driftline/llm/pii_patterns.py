"""Detect email addresses, IP addresses, card numbers and phone numbers with regex patterns and validators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

_NON_DIGIT_PATTERN = re.compile("[^0-9]")
# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A PII span with zero-based, end-exclusive code point offsets."""

    kind: str
    start: int
    end: int


def is_card_number(text: str) -> bool:
    """Return whether `text` has 12 to 19 digits and they pass the Luhn check."""
    digits = _NON_DIGIT_PATTERN.sub("", text)
    return (
        12 <= len(digits) <= 19
        and sum(
            map(int, digits[-1::-2] + digits[-2::-2].translate(_LUHN_DOUBLED_DIGITS))
        )
        % 10
        == 0
    )


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_phone_number(text: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", text)) <= 15


# To avoid quadratic matching time, the email pattern also consumes runs that are not addresses,
# and the IP pattern matches only at the start of a number.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Maps each kind to (prefilter characters, pattern, validator). A valid match has at least one prefilter character.
_RULES = {
    "email": ("@", _EMAIL_PATTERN, lambda text: "@" in text),
    "ip": (string.digits, _IP_PATTERN, _is_ip_address),
    "card": (string.digits, _CARD_PATTERN, is_card_number),
    "phone": ("+", _PHONE_PATTERN, _is_phone_number),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are not retried in a shorter form."""
    for kind, (prefilter_chars, pattern, is_valid) in _RULES.items():
        if any(character in text for character in prefilter_chars):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )
