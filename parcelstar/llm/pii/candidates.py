"""High-recall candidate generation and feature extraction for PII spans."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

from parcelstar.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    is_ip,
    passes_luhn,
)

CONTEXT_CHARS = 48
# Prefilter: every strict match and every candidate contains one of these, so skip all other texts.
TRIGGER = r"[0-9@]|[\[({][aA][tT][\])}]| (?:dot|DOT) "

# Context keywords for each PII kind. Those under "other" indicate non-PII numbers and codes.
CUES = {
    "email": "email mail mailto contact write correo courriel",
    "ip": "ip host server client gateway login ssh proxy",
    "card": "card credit debit visa mastercard amex kreditkarte carte tarjeta",
    "phone": "phone tel telephone mobile cell call fax dial telefon handy téléphone teléfono móvil",
    "national_id": "ssn social security taxpayer passport",
    "iban": "iban account bank transfer konto compte cuenta",
    "secret": "token key secret password passwd apikey bearer auth credential passwort contraseña",
    "other": (
        "order invoice isbn version release build ticket serial sku tracking total price date year "
        "page section commit checksum sha hash digest uuid timestamp reference item bestellung "
        "rechnung commande facture pedido factura"
    ),
}
_CUE_GROUP = {
    word: group for group, words in enumerate(CUES.values()) for word in words.split()
}

_DIGIT_RUN = re.compile(r"[+(0-9](?:[ ().\-/+]{0,3}[0-9]++)++")
_DIGIT_GROUP = re.compile(r"\(?\+?[0-9]+")
_DIGITS_OF_KIND = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 10),
}
# Maximum digit groups in a candidate within a longer run. Does not apply to the full run.
_MAX_DIGIT_GROUPS = 7
_AT = re.compile(r"@|[\[({]at[\])}]| at ", re.IGNORECASE)
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_MAILBOX = re.compile(
    rf"(?<![\w%+-])((?:[\w%+-]++{_DOT})*[\w%+-]++) ?\Z", re.IGNORECASE
)
_DOMAIN = re.compile(rf" ?[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,6}}", re.IGNORECASE)
_CODES = {
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"),
    "iban": re.compile(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2})?"
    ),
    "secret": re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+={0,2}"),
}
_TRIGGER = re.compile(TRIGGER)
_WORD = re.compile(r"[^\W\d_]+")
_YEAR = r"(?:19|20)\d\d"
_DAY_AND_MONTH = r"[0-3]?\d[-./][0-3]?\d"
_DATE = re.compile(rf"{_YEAR}[-./]{_DAY_AND_MONTH}\b|\b{_DAY_AND_MONTH}[-./]{_YEAR}")


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield high-recall candidate spans, which may overlap or repeat under different kinds."""
    for run in _DIGIT_RUN.finditer(text):
        yield from _find_number_spans(text, *run.span())
    yield from _find_email_spans(text)
    for kind, pattern in _CODES.items():
        matches = pattern.finditer(text)
        yield from (
            Span(kind, *match.span()) for match in matches if _TRIGGER.search(match[0])
        )


def features(text: str, span: Span) -> list[float]:
    """Build a candidate's feature vector from its kind, format and surrounding context."""
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(span.kind, text[span.start : span.end]),
        *_cue_features(span.kind, _WORD.findall(before.lower())[::-1]),
        *_cue_features(span.kind, _WORD.findall(after.lower())),
        *map(_character_class, (before[-2:-1], before[-1:], after[:1], after[1:2])),
        before.rstrip(" \"'").endswith(("=", ":")),
    ]


def _find_number_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield spans of consecutive digit groups that fit a kind's digit count or the IPv4 format."""
    groups = list(_DIGIT_GROUP.finditer(text, start, end))
    digit_offsets = [0, *accumulate(len(group[0].lstrip("(+")) for group in groups)]
    for first, group in enumerate(groups):
        stops = set(range(first + 1, min(first + _MAX_DIGIT_GROUPS, len(groups)) + 1))
        for stop in sorted(stops if first else stops | {len(groups)}):
            bounds = group.start(), groups[stop - 1].end()
            for kind, valid_lengths in _DIGITS_OF_KIND.items():
                if digit_offsets[stop] - digit_offsets[first] in valid_lengths:
                    yield Span(kind, *bounds)
            if stop - first == 4 and text.count(".", *bounds) == 3:
                yield Span("ip", *bounds)


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, including Unicode addresses and obfuscated "at" and "dot" forms."""
    for at_sign in _AT.finditer(text):
        domain = _DOMAIN.match(text, at_sign.end())
        mailbox = domain and _MAILBOX.search(
            text, max(at_sign.start() - 96, 0), at_sign.start()
        )
        if mailbox and _TRIGGER.search(text, mailbox.start(), domain.end()):
            yield Span("email", mailbox.start(), domain.end())


def _format_features(kind: str, value: str) -> list[float]:
    lengths = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        len(value),
        *(
            sum(lengths),
            len(lengths),
            min(lengths),
            max(lengths),
            lengths[0],
            lengths[-1],
        ),
        *(value.count(separator) for separator in " -./:_@+"),
        value.count("(") - value.count(")"),
        "+(0".find(value[0]),
        value.rfind("+") > 1,
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        _DATE.search(value) is not None,
        _is_valid_value(kind, value),
    ]


def _is_valid_value(kind: str, value: str) -> bool:
    """Run the checksum or format validation for ``kind``; return False if it has none."""
    match kind:
        case "card":
            return passes_luhn(extract_digits(value))
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ip":
            return is_ip(value) or _is_ipv6(value)
        case "email":
            return value[-2:].isalpha()
    return False


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _cue_features(kind: str, words: list[str]) -> list[float]:
    """Return the inverse distance to the nearest cue for this kind, any other kind, and non-PII."""
    proximity = [0.0] * len(CUES)
    for distance, word in reversed(list(enumerate(words, 1))):
        if word in _CUE_GROUP:
            proximity[_CUE_GROUP[word]] = 1 / distance
    kind_proximity = proximity.pop(KINDS.index(kind))
    return [kind_proximity, max(proximity[:-1]), proximity[-1]]


def _character_class(character: str) -> int:
    """Encode a character ordinally, from a clear boundary (0) to a likely continuation (4)."""
    if not character.strip():
        return 0
    if character.isalnum():
        return 4 if character.isdigit() else 3
    return 2 if character in ".-/+()" else 1
