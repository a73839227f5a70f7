"""PII kinds and the strict patterns used for rule-based detection."""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

# Strict patterns. The lookbehind does not affect results; it keeps matching linear on long digit runs.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span with offsets in code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation. Different kinds may overlap."""
    spans = list(_find_emails(text))
    rules = (
        ("ip", _IP, is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        matches = pattern.finditer(text)
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    return sort_spans(spans)


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then in ``KINDS`` order."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def extract_digits(value: str) -> str:
    return _NOT_DIGIT.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder of an alphanumeric string; a valid IBAN gives 1."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def is_ip(value: str) -> bool:
    """Return whether ``value`` is an IPv4 address: four dot-separated numbers of at most 255."""
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(o) == 3 and o.isdigit() and o <= "255" for o in octets
    )


def _is_card(value: str) -> bool:
    digits = extract_digits(value)
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 10 <= len(extract_digits(value)) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain; trying every start would be quadratic."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = start
