"""Sentence patterns for licence notices, and the rules that map them to licences.

Patterns match normalised text: lower-cased, using the spelling "license", and with single spaces in
place of all punctuation except the dots and plus signs in version numbers. Negated grants are
replaced with the token ``DENIAL``.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A licence matching rule. ``sentences`` lists the identifiers to match, in consecutive order.

    ``NAME?`` is optional, ``A|B`` matches either, and ``*`` matches any single sentence.
    """

    licence: str
    family: str
    sentences: str


DENIAL = "DENIAL"

# Ordered from most to least restrictive. A document is assigned the first family it matches.
FAMILIES = ("restricted", "copyleft", "permissive", "public_domain", "reserved")

# Keyword prefilter applied before normalisation. Every known sentence contains one of these.
LEGAL_WORDS = (
    "licen|copyright|rights|permission|redistribut|warrant|endorse|advertising|domain|commons"
    "|gpl|cc0|cc.by|misrepresented|notice|©"
)

# Words in a list such as "the MIT or GNU GPL v2 licenses". _NAME_WORD matches the start of a
# licence name, and _LIST_WORD matches any word in the list.
_NAME_WORD = (
    r"mit|isc|zlib|bsd|apache|boost|bsl|mozilla|mpl|eclipse|epl|gnu|[al]?gpl(?:v[0-9.+]+)?|affero"
    "|lesser|general public|cc0?|creative commons|unlicense"
)
_LIST_WORD = (
    f"{_NAME_WORD}|the|an?|either|both|or|and|licenses?|public|software|version|v|v?[0-9][0-9.+]*"
    "|only|later|clause|attribution|by|nc|nd|sa"
)
_LIST = f"(?: (?:{_LIST_WORD})){{0,24}}"

_GRANT = f"(?:under|licensed?|org licenses|spdx license identifier)(?: the terms of)?{_LIST}?"
# A negated grant, including all the licences it lists.
DENIED_GRANT = (
    "(?:not|never|no longer|(?:is|are|was|were)n t)"
    "(?: (?:licensed|released|distributed|available))?"
    f" under(?: the terms of)?{_LIST}? (?:{_NAME_WORD}){_LIST}"
)
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_LATER = (
    r"(?:\+| or later|(?: of the license)? or (?:at your option )?any later version)"
)

# GNU licences: identifier -> (name pattern, versions).
_PUBLIC = "general public license"
_GNU = {
    "AGPL": (f"(?:affero {_PUBLIC}(?: agpl)?|agpl)", ("3.0",)),
    "LGPL": (f"(?:(?:lesser|library) {_PUBLIC}(?: lgpl)?|lgpl)", ("2.0", "2.1", "3.0")),
    "GPL": (f"(?:(?<!affero |lesser |library ){_PUBLIC}(?: gpl)?|gpl)", ("2.0", "3.0")),
}

# Creative Commons licences: identifier -> (terms pattern, family).
_NC = "(?:nc|non ?commercial)"
_ND = r"(?:nd|no ?deriv\w*)"
_SA = "(?:sa|share ?alike)"
_COMMONS = {
    "CC-BY": ("", "permissive"),
    "CC-BY-SA": (f" {_SA}", "copyleft"),
    "CC-BY-ND": (f" {_ND}", "restricted"),
    "CC-BY-NC": (f" {_NC}", "restricted"),
    "CC-BY-NC-SA": (f" {_NC} {_SA}", "restricted"),
    "CC-BY-NC-ND": (f" {_NC} {_ND}", "restricted"),
}
_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Licences that a single sentence can grant by name: identifier -> (pattern, family).
_NAMED = {
    "MIT": (f"{_GRANT} mit|mit licensed?", "permissive"),
    "ISC": (f"{_GRANT} isc|isc license", "permissive"),
    "Zlib": (f"{_GRANT} zlib", "permissive"),
    "BSD-2-Clause": (
        f"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "permissive",
    ),
    "BSD-3-Clause": (
        f"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
        "permissive",
    ),
    "Apache-2.0": (
        rf"(?:{_GRANT} apache|apache (?:software |org licenses )?license){_VERSION}2(?:\.0)?",
        "permissive",
    ),
    "BSL-1.0": (
        rf"(?:boost software license|{_GRANT} bsl){_VERSION}1\.0",
        "permissive",
    ),
    "MPL-2.0": (
        rf"(?:mozilla public license|{_GRANT} mpl){_VERSION}2(?:\.0)?",
        "copyleft",
    ),
    "EPL-2.0": (
        rf"(?:eclipse public license|{_GRANT} epl){_VERSION}2(?:\.0)?",
        "copyleft",
    ),
    "CC0-1.0": ("cc0|creative commons zero|org publicdomain zero", "public_domain"),
    "Unlicense": (
        f"{_GRANT} unlicense|free and unencumbered software released",
        "public_domain",
    ),
    "LicenseRef-public-domain": (
        "(?:dedicated to|placed in) the public domain",
        "public_domain",
    ),
    "LicenseRef-all-rights-reserved": ("all rights reserved", "reserved"),
}

# Clauses of full licence texts, matched by their distinctive phrases.
_CLAUSES = {
    DENIAL: DENIAL,
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice (?:.{0,40} )?shall be included",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any",
    "ISC_NOTICE": "copyright notice and this permission notice appear in all copies",
    "BSD_GRANT": "redistribution and use in source and binary forms",
    "BSD_SOURCE": "redistributions? of source code must retain",
    "BSD_BINARY": "redistributions? in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features",
    "BSD_ENDORSEMENT": "be used to endorse or promote products",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "AS_IS": "provided (?:by .{0,120} )?as is .{0,60}warrant(?:y|ies)",
}

# Rules run in order and consume the sentences they match, so longer rules precede their subsets.
_BSD = "BSD_GRANT BSD_SOURCE BSD_BINARY"
_TEXT_RULES = (
    Rule("BSD-4-Clause", "permissive", f"{_BSD} BSD_ADVERTISING BSD_ENDORSEMENT"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BSD_ENDORSEMENT"),
    Rule("BSD-2-Clause", "permissive", f"{_BSD} AS_IS"),
    Rule("MIT", "permissive", "MIT_GRANT MIT_NOTICE AS_IS?"),
    Rule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    Rule("ISC", "permissive", "ISC_GRANT ISC_NOTICE AS_IS?"),
    Rule("0BSD", "permissive", "ISC_GRANT AS_IS"),
    Rule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN"),
)


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?+" if minor == "0" else rf"{major}\.{minor}"


def _build_versioned_licences() -> dict[str, tuple[str, str]]:
    """Build the versioned and unversioned entries for the GNU and Creative Commons licences."""
    licences = {}
    for name, (base, versions) in _GNU.items():
        for version in versions:
            pattern = f"{base}{_VERSION}{_version_pattern(version)}"
            pattern = f"(?:{pattern}|version {_version_pattern(version)} of the(?: gnu)? (?>{base}))"
            licences[f"{name}-{version}-or-later"] = (pattern + _LATER, "copyleft")
            licences[f"{name}-{version}-only"] = (f"{pattern}(?!{_LATER})", "copyleft")
        licences[name] = (rf"{_GRANT}(?: gnu)? (?>{base})(?!{_VERSION}\d)", "copyleft")
    for name, (terms, family) in _COMMONS.items():
        base = f"(?:cc by|creative commons attribution|creativecommons org licenses by){terms}"
        for version in _COMMONS_VERSIONS:
            pattern = f"{base}(?: license)?{_VERSION}{_version_pattern(version)}"
            licences[f"{name}-{version}"] = (pattern, family)
        licences[name] = (
            rf"{base}(?! {_NC}| {_ND}| {_SA}|(?: license)?{_VERSION}\d)",
            family,
        )
    return licences


_BY_NAME = _NAMED | _build_versioned_licences()

SENTENCE_PATTERNS = _CLAUSES | {
    name: pattern for name, (pattern, _) in _BY_NAME.items()
}
RULES = (
    *_TEXT_RULES,
    *(Rule(name, family, name) for name, (_, family) in _BY_NAME.items()),
)
