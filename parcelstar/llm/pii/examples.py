"""Synthetic training data for the default detector, for corpora without annotations.

All values are randomly generated, not taken from real people. Some formats are PII in any context.
Others, such as ten bare digits, are PII only after a cue word and otherwise serve as hard negatives,
which teaches the model to use context.
"""

import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

from parcelstar.llm.pii.candidates import CUES
from parcelstar.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

# Template placeholders: each expands to one random character, and "~" expands to a random word.
_ALPHABETS = {
    "#": string.digits,
    "!": "23456789",
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_STANDALONE_PII_TEMPLATES = {
    "email": (
        "~.~@~.com|~##@~.~.org|é~@~.fr|~@ü~.de|~ [at] ~ [dot] com|~.~(at)~.net|~[at]~[dot]org"
        "|~ at ~ dot com|~ AT ~ DOT org|~.~ @ ~.com"
    ),
    "ip": "1##.1#.#.1##|!#.1##.1##.!#|2001:db8:%%%%:%%%:%%%%:%%%%:%%%:%%%%|2001:db8::%%%:%%%%",
    "card": "4###############|5### #### #### ####|4###-####-####-####|37## ###### #####"
    "|4###.####.####.####",
    "phone": (
        "+1 (###) ###-####|+1-!##-###-####|+!# ## #### ####|+!# # ## ## ## ##|+!###########"
        "|+!# (0)## #######|+!# ### ### ###|(!##) ###-####|!##-###-####|!##.###.####"
        "|0# ## ## ## ##|0##/#######|0## #### ####|1-800-###-####"
    ),
    "national_id": "###-##-####",
    "iban": "DE00 #### #### #### #### ##|FR00#######################|GB00 ^^^^ #### #### #### ##"
    "|ES00 #### #### #### #### ####|DE00##################",
    "secret": f"AKIA{'^' * 16}|ghp_{'*' * 36}|sk-{'*' * 40}",
}
_CUED_PII_TEMPLATES = {
    "card": "!###############|!### #### #### ####",
    "phone": "!#########|###-####|!## ### ####|0#########|### ### ###",
    "national_id": "#########|### ## ####",
    "secret": "|".join(
        ["%" * 32, "%" * 40, "%" * 64, "*" * 20, "*" * 32, "*" * 43 + "="]
    ),
}
_NON_PII_TEMPLATES = (
    "20##-0#-1#|1#.0#.19##|0#/2#/20##|20##-1#-0# 1#:##:##|19##-20##|! ### ###|!.###.###.###"
    "|!######.##|0.########|!#.###### -!#.######|978-#-###-#####-#|#.##.###|!.#.!###.####"
    "|!## !## !## !## !##|# # # # # # # # #|!# !# !# !# !#|19## 19## 20## 20##|1#:##:##"
    "|!##.9##.###.7##|~@#.#.#|~_~_~_20##|~-~-~-#|~/~/~/##|~~~~#|AB##^^^^^^^^^^^^|#####-####"
    "|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%|(19##) ###-###|!#######|!############"
)
_CUE_SUFFIX_TEMPLATES = (
    " {}",
    ": {}",
    " is {}",
    " number {}",
    " no. {}",
    "={}",
    ' = "{}"',
    " me on {}",
)
_SEPARATORS = (" ", " ", " ", ", ", ". ", "\n", ".\n", "!! ", " | ", "; ")


class Example(NamedTuple):
    """A text annotated with all of its PII spans."""

    text: str
    spans: list[Span]


def generate_synthetic_examples(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield sentences of random words, each containing one or two PII or non-PII values."""
    rng = Random(seed)
    for _ in range(count):
        text, spans = _random_filler(rng), []
        for _ in range(rng.choice((1, 1, 2))):
            kind, value, cue = _draw(rng)
            prefix, suffix = (
                (cue + rng.choice(_CUE_SUFFIX_TEMPLATES)).split("{}")
                if cue
                else ("", "")
            )
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix + rng.choice(_SEPARATORS) + _random_filler(rng)
        yield Example(text, spans)


def _draw(rng: Random) -> tuple[str | None, str, str]:
    """Sample ``(kind, value, cue)``. The kind is None for a negative, and the cue may be empty."""
    roll = rng.random()
    non_pii_cue = rng.choice(["", _random_cue("other", rng)])
    if roll < 0.35:
        kind = rng.choice((*KINDS, "phone", "phone"))
        value = _fix_check_digits(
            kind, _fill_template(_STANDALONE_PII_TEMPLATES[kind], rng)
        )
        return kind, value, rng.choice(["", _random_cue(kind, rng)])
    if roll < 0.7:
        kind = rng.choice(list(_CUED_PII_TEMPLATES))
        value = _fill_template(_CUED_PII_TEMPLATES[kind], rng)
        if roll < 0.5:
            return kind, value, _random_cue(kind, rng)
        is_card = kind == "card" and passes_luhn(extract_digits(value))
        return kind if is_card else None, value, non_pii_cue
    misleading_cue = _random_cue(rng.choice(KINDS), rng)
    return (
        None,
        _fill_template(_NON_PII_TEMPLATES, rng),
        misleading_cue if roll > 0.93 else non_pii_cue,
    )


def _fill_template(templates: str, rng: Random) -> str:
    template = rng.choice(templates.split("|"))
    parts = (
        _word(rng) if c == "~" else rng.choice(_ALPHABETS.get(c, c)) for c in template
    )
    return "".join(parts)


def _fix_check_digits(kind: str, value: str) -> str:
    """Set valid check digits on a card number or IBAN; return other kinds unchanged."""
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            number for number in candidates if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        return (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )
    return value


def _random_cue(group: str, rng: Random) -> str:
    return rng.choice(CUES[group].split())


def _word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _random_filler(rng: Random) -> str:
    n_words = rng.choice((0, 1, 3, 8))
    return "".join(_word(rng) + rng.choice(_SEPARATORS) for _ in range(n_words))
