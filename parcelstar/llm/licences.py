"""Rule-based licence detection (German, Manabe and Inoue, 2010) using Spark expressions.

Each text is split into sentences, which are normalised and mapped to known sentence identifiers.
Rules are then matched in order against the identifier sequence. Runs in one pass with no shuffle.
"""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.batches import temp_column_name
from parcelstar.llm.licence_rules import (
    DENIAL,
    DENIED_GRANT,
    FAMILIES,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    Rule,
)

UNKNOWN = "UNKNOWN"
PROSE = "PROSE"

# Sentence boundary: a full stop, except after an initial or abbreviation, or a line without words.
_SENTENCE_END = r"\.(?<!\b[a-z]\.|\binc\.|\bltd\.)(?=[\s\"')*])|\n[^\n\p{L}\p{N}]*+\n"


def scan_licences(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
    keyword_regex: str = LEGAL_WORDS,
) -> DataFrame:
    """Add or replace ``licence_sentences``, ``licences`` and ``licence_family``.

    ``licence_sentences`` is the identifier sequence, with ``UNKNOWN`` for an unrecognised legal
    sentence and ``PROSE`` for each run of other sentences. ``licences`` lists the distinct matched
    licences in order of appearance, excluding negated grants. The family is the most restrictive
    one matched. With no match, it is ``unknown`` if a known sentence or the word "licence" was
    found, and ``none`` otherwise. "All rights reserved" sets the family only if no licence is
    granted. Every sentence described by ``patterns`` must also match ``keyword_regex``.

    Texts are not truncated. Null or empty texts have no sentences. Earlier rules take precedence.
    All rows, including duplicates, and other columns are preserved; empty input gives empty output.
    """
    text = F.lower(F.col("text").cast("string"))
    sentence_ids = F.transform(
        F.split(text, _SENTENCE_END),
        lambda sentence: _classify_sentence(sentence, patterns, keyword_regex),
    )
    sequence = F.when(
        text.rlike(keyword_regex), F.array_join(F.flatten(sentence_ids), " ")
    )
    sequence = F.regexp_replace(
        F.coalesce(sequence, F.lit("")), f"{PROSE}(?: {PROSE})++", PROSE
    )

    temp_name = temp_column_name()
    sequence_col = F.col(temp_name)
    licences = F.when(sequence_col == "", F.array()).otherwise(
        _apply_rules(sequence_col, rules)
    )
    has_legal_text = F.size(F.array_remove("licence_sentences", PROSE)) > 0
    default_family = F.when(has_legal_text, "unknown").otherwise("none")
    families = [
        F.when(
            F.arrays_overlap(
                "licences", _string_array(r.licence for r in rules if r.family == f)
            ),
            f,
        )
        for f in FAMILIES
    ]
    return (
        docs.withColumn(temp_name, sequence)
        .withColumn("licence_sentences", F.array_remove(F.split(sequence_col, " "), ""))
        .withColumn("licences", licences)
        .withColumn("licence_family", F.coalesce(*families, default_family))
        .drop(temp_name)
    )


def _classify_sentence(
    sentence: Column, patterns: Mapping[str, str], keyword_regex: str
) -> Column:
    """Return a sentence's identifiers. Notices not separated by a full stop yield several."""
    sentence_ids = _let(
        _normalise_sentence(sentence),
        lambda normalised: _match_known_sentences(normalised, patterns),
    )
    return (
        F.when(sentence.rlike(keyword_regex), sentence_ids)
        .when(sentence.rlike(r"\p{L}{2}"), _string_array([PROSE]))
        .otherwise(_string_array([]))
    )


def _match_known_sentences(normalised: Column, patterns: Mapping[str, str]) -> Column:
    """Return matched identifiers by end offset, as licences in one list share a start offset."""
    prefixes = (
        F.regexp_extract(normalised, f"^.*? (?:{p}) ", 0) for p in patterns.values()
    )
    end_offsets = F.array(*map(F.length, prefixes))
    candidates = F.arrays_zip(
        end_offsets.alias("at"), _string_array(patterns).alias("name")
    )
    matched_ids = F.sort_array(
        F.filter(candidates, lambda candidate: candidate["at"] > 0)
    )["name"]
    fallback = F.array(F.when(normalised.contains(" licens"), UNKNOWN).otherwise(PROSE))
    return _let(
        matched_ids, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise a sentence and pad it with spaces so that patterns match whole words.

    "#cc0" is removed because it is a hex colour, not the CC0 licence.
    """
    padded = F.concat(
        F.lit(" "), F.replace(sentence, F.lit("licenc"), F.lit("licens")), F.lit(" ")
    )
    cleaned = F.regexp_replace(padded, r"(?<![0-9])[.+]|\.(?![0-9])|#cc0", " ")
    words = F.regexp_replace(cleaned, r"[^\p{L}0-9.+]+", " ")
    return F.regexp_replace(words, f" {DENIED_GRANT}(?= )", f" {DENIAL}")


def _apply_rules(sequence: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order and return the distinct licences matched.

    Each match is replaced with a ``<licence>`` tag, which later rules cannot match.
    """
    replacements = [
        (_rule_to_regex(rule.sentences), f" <{rule.licence}>") for rule in rules
    ]
    patterns, tags = map(_string_array, zip(*replacements, strict=True))
    tagged = F.aggregate(
        F.arrays_zip(patterns.alias("pattern"), tags.alias("mark")),
        F.concat(F.lit(" "), sequence, F.lit(" ")),
        lambda acc, step: F.regexp_replace(acc, step["pattern"], step["mark"]),
    )
    return F.array_distinct(F.regexp_extract_all(tagged, F.lit("<([^>]+)>")))


def _rule_to_regex(rule_spec: str) -> str:
    terms = []
    for term in rule_spec.split():
        names = term.removesuffix("?")
        choices = (
            "[^ <]+" if names == "*" else "|".join(map(re.escape, names.split("|")))
        )
        terms.append(f"(?: (?:{choices})(?= )){term[len(names):]}")
    return "".join(terms)


def _string_array(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")
