"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The lookbehind and the search from the @ give the same matches as naive patterns, in linear time.
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]+)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text range with offsets in code points. ``end`` is exclusive."""

    start: int
    end: int
    kind: str | None


def find_identifier_spans(text: str) -> list[Span]:
    """Return the valid leftmost matches of each kind. Spans of different kinds may overlap."""
    detectors = (
        ("ip", _IP_PATTERN, _is_ip_address),
        ("card", _CARD_PATTERN, _is_card_number),
        ("phone", _PHONE_PATTERN, _is_phone_number),
    )
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in detectors:
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_email_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span(start, domain.end(), "email")
            min_start = domain.end()
        else:
            min_start = domain.start()


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15
