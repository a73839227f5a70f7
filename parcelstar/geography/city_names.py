"""Standardize city names with fuzzy matching.

Spellings that differ only in case, accents, punctuation or mojibake share a match key. Other
matches need supporting evidence, because distinct cities can differ by one letter or a
parenthetical. A rare key maps to a frequent, similar key if it mostly occurs in that key's zip
prefixes, or if it is one typo away and is not dominant in any prefix. A suffix is treated as an
annotation if the name mostly occurs in prefixes that also contain its base name. Blocking avoids
an all-pairs comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.text import normalize_city, strip, strip_accents
from parcelstar.operators.joins import lookup_join, anti_join
from parcelstar.operators.shaping import union_all
from parcelstar.sources.tables import CheckpointChain, TableProvider, materialize

# Maximum edit distance for a correction, and minimum length of the target key per edit.
MAX_EDITS = 2
LETTERS_PER_EDIT = 3

# The target name must be at least this many times as frequent as the misspelling.
MIN_SUPPORT_RATIO = 2

# A name is dominant in a prefix if it is the most frequent there, with at least this many mentions.
MIN_LOCAL_MENTIONS = 2

# Decoding UTF-8 as Latin-1 turns an accented letter into an A with a tilde plus a character whose
# code point is 0x40 below the original. Later cleaning may decompose or drop the tilde, and case
# conversion turns a trailing micro sign into a Greek mu.
_MOJIBAKE_LEAD = (
    r"(?:\xe3|a\N{COMBINING TILDE}|a(?!\xa0))(?=[\x80-\xbf\N{GREEK SMALL LETTER MU}])"
)
_MOJIBAKE_TAILS = "".join(map(chr, range(0x80, 0xC0))) + "\N{GREEK SMALL LETTER MU}"
_REPAIRED_LETTERS = (
    "".join(map(chr, range(0xC0, 0x100))) + "\N{LATIN SMALL LETTER O WITH TILDE}"
)

# Possible annotation suffixes. The first pattern preserves parentheses and slashes in the name.
_SUFFIX_PATTERNS = (r"(?s)(?<=.)[,;].*", r"(?s)(?<=.)[,;/(].*")

# Fields of a name struct. Support comes first so that the structs sort by frequency.
_NAME_COLUMNS = ("support", "key", "name")

_SOURCES = {
    "stg_customers": "customer",
    "stg_sellers": "seller",
    "stg_geolocation": "geolocation",
}


def extract_city_mentions(staging: TableProvider) -> DataFrame:
    """Union the ``city_name`` and ``zip_code_prefix`` pairs from the staging tables."""
    return union_all(
        staging[table].selectExpr(
            f"{prefix}_city AS city_name",
            f"{prefix}_zip_code_prefix AS zip_code_prefix",
        )
        for table, prefix in _SOURCES.items()
    )


def standardize_spellings(mentions: DataFrame) -> DataFrame:
    """Build a lookup table with one row per non-blank raw ``city_name``.

    ``standard_name`` is the city's most frequent clean spelling, in lowercase. ``match_kind`` says
    how the two differ: ``standard``, ``variant``, ``remark``, ``garbled`` or ``misspelt``.
    """
    mention_counts = materialize(
        mentions.groupBy("city_name", "zip_code_prefix").agg(
            F.count("*").alias("mentions")
        ),
        "city-sightings",
    )
    spellings = materialize(
        _with_name_key(
            mention_counts.groupBy("city_name").agg(F.sum("mentions").alias("mentions"))
        ),
        "city-spellings",
    )
    names = materialize(_aggregate_names(spellings), "city-names")
    keyed_counts = lookup_join(
        mention_counts,
        spellings.select("city_name", "key", "heads"),
        "city_name",
        "inner",
    )
    resolved_names = names.join(
        _find_corrections(keyed_counts, names), "key", "left"
    ).select("key", "reason", F.coalesce("meant.name", "name").alias("standard_name"))
    match_kind = (
        F.when(F.isnotnull("reason"), F.col("reason"))
        .when(F.expr("cleaned = standard_name"), "standard")
        .when(F.expr("cleaned <> name"), "garbled")
        .otherwise("variant")
    )
    return lookup_join(spellings, resolved_names, "key", "inner").select(
        "city_name", "standard_name", match_kind.alias("match_kind"), "mentions"
    )


def _repair_encoding(city: Column) -> Column:
    repaired = F.translate(
        F.regexp_replace(city, _MOJIBAKE_LEAD, ""), _MOJIBAKE_TAILS, _REPAIRED_LETTERS
    )
    return F.when(city.rlike(_MOJIBAKE_LEAD), F.lower(repaired)).otherwise(city)


def _with_name_key(spellings: DataFrame) -> DataFrame:
    """Add the full ``name``, its match ``key``, and its keys with suffixes removed (``heads``)."""

    def keep_alphanumeric(text: Column | str) -> Column:
        return F.regexp_replace(text, r"[^\p{L}\p{N}]++", "")

    base_keys = F.array(
        *(
            keep_alphanumeric(F.regexp_replace("plain", pattern, ""))
            for pattern in _SUFFIX_PATTERNS
        )
    )
    return (
        spellings.withColumn("cleaned", normalize_city("city_name"))
        .where("cleaned <> ''")
        .withColumn("name", strip(_repair_encoding(F.col("cleaned"))))
        .withColumn("plain", strip_accents("name"))
        .withColumn(
            "key", F.coalesce(F.nullif(keep_alphanumeric("plain"), F.lit("")), "name")
        )
        .withColumn("heads", F.array_except(base_keys, F.array("key")))
        .drop("plain")
    )


def _aggregate_names(spellings: DataFrame) -> DataFrame:
    """Return the most frequent ``name`` and total mention count (``support``) for each key."""
    return (
        spellings.groupBy("key", "name")
        .agg(F.sum("mentions").alias("mentions"))
        .groupBy("key")
        .agg(
            F.expr("min_by(name, struct(-mentions, name))").alias("name"),
            F.sum("mentions").alias("support"),
        )
    )


def _find_corrections(mention_counts: DataFrame, names: DataFrame) -> DataFrame:
    """Return the keys to correct, each with its target name (``meant``) and ``reason``."""
    mentions_with_zip = mention_counts.where("zip_code_prefix IS NOT NULL")
    names_by_zip = mentions_with_zip.groupBy("zip_code_prefix", "key").agg(
        F.sum("mentions").alias("mentions")
    )
    names_by_zip = materialize(
        lookup_join(names_by_zip, names, "key", "inner"), "local-names"
    )
    top_name_by_zip = names_by_zip.groupBy("zip_code_prefix").agg(
        F.max_by(F.struct(*_NAME_COLUMNS), F.struct("mentions", *_NAME_COLUMNS)).alias(
            "meant"
        ),
        F.max("mentions").alias("most_mentions"),
    )
    dominant_keys = top_name_by_zip.where(
        F.col("most_mentions") >= MIN_LOCAL_MENTIONS
    ).select("meant.key")
    typo_matches = _match_by_shared_prefixes(names_by_zip, top_name_by_zip).unionByName(
        anti_join(_match_by_single_edit(names), dominant_keys, "key")
    )
    candidates = typo_matches.withColumn("reason", F.lit("misspelt")).unionByName(
        _match_by_base_name(mentions_with_zip, names_by_zip, names).withColumn(
            "reason", F.lit("remark")
        )
    )
    best_matches = candidates.groupBy("key").agg(
        F.max(F.struct("meant", "reason")).alias("best")
    )
    return _resolve_correction_chains(best_matches.select("key", "best.*"))


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve corrections transitively. Each step leads to a more frequent or shorter name."""
    checkpoints = CheckpointChain("corrections")
    while True:
        corrections = checkpoints.store(corrections)
        next_hops = corrections.selectExpr("key AS target", "meant AS further")
        joined = lookup_join(
            corrections.withColumn("target", F.col("meant.key")), next_hops, "target"
        )
        if joined.where("further IS NOT NULL").isEmpty():
            return corrections
        corrections = joined.selectExpr(
            "key", "coalesce(further, meant) AS meant", "reason"
        )


def _match_by_base_name(
    mention_counts: DataFrame, names_by_zip: DataFrame, names: DataFrame
) -> DataFrame:
    """Match a key to its base name if at least half its mentions share a prefix with that name."""
    suffixed_mentions = mention_counts.withColumn("head", F.explode("heads"))
    base_names = names_by_zip.select("zip_code_prefix", "key", F.struct(*_NAME_COLUMNS))
    base_names = base_names.toDF("zip_code_prefix", "head", "meant")
    votes = (
        lookup_join(suffixed_mentions, base_names, ["zip_code_prefix", "head"], "inner")
        .groupBy("key", "meant")
        .agg(F.sum("mentions").alias("votes"))
    )
    return (
        votes.join(names, "key")
        .where("votes * 2 >= support AND meant.support >= support")
        .select("key", "meant")
    )


def _is_plausible_correction() -> Column:
    edit_distance = F.levenshtein("key", "meant.key", MAX_EDITS)
    return (
        (F.col("meant.support") >= F.col("support") * MIN_SUPPORT_RATIO)
        & (edit_distance > 0)
        & (F.length("meant.key") >= edit_distance * LETTERS_PER_EDIT)
    )


def _match_by_shared_prefixes(
    names_by_zip: DataFrame, top_name_by_zip: DataFrame
) -> DataFrame:
    """Match keys with at least half their mentions in prefixes where one similar name ranks first."""
    return (
        lookup_join(names_by_zip, top_name_by_zip, "zip_code_prefix", "inner")
        .where(_is_plausible_correction())
        .groupBy("key", "support", "meant")
        .agg(F.sum("mentions").alias("votes"))
        .where("votes * 2 >= support")
        .select("key", "meant")
    )


def _match_by_single_edit(names: DataFrame) -> DataFrame:
    """Match keys to more frequent names one insertion, deletion, substitution or transposition away.

    Uses symmetric delete blocking: such keys are equal after deleting at most one character from
    each. Only the most frequent name per deletion variant is a candidate, which avoids all-pairs
    comparison within a block. Variants and keys are shuffled as hashes, so the cost per name is
    linear in its length.
    """
    hashed_names = names.withColumn("id", F.xxhash64("key"))
    variants = hashed_names.select(
        "id", "support", F.explode(_deletion_hashes("key")).alias("form")
    )
    top_name_by_variant = variants.groupBy("form").agg(
        F.max(F.struct("support", "id")).alias("top")
    )
    candidates = (
        lookup_join(variants, top_name_by_variant.hint("merge"), "form", "inner")
        .where(F.col("top.support") >= F.col("support") * MIN_SUPPORT_RATIO)
        .selectExpr("id", "top.id AS rival")
        .distinct()
    )
    targets = hashed_names.select(
        F.col("id").alias("rival"), F.struct(*_NAME_COLUMNS).alias("meant")
    )
    pairs = lookup_join(candidates.join(hashed_names, "id"), targets, "rival", "inner")
    # Keys that share a variant are within two edits, so only short keys need a Levenshtein check.
    is_long_key = F.length("meant.key") >= MAX_EDITS * LETTERS_PER_EDIT
    return pairs.where(is_long_key | _is_plausible_correction()).select("key", "meant")


def _deletion_hashes(key_col: str) -> Column:
    """Return polynomial hashes of the key and each of its single-character deletion variants."""

    def hash_variants(text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        powers = np.cumprod(
            np.full(len(code_points) + 1, 0x9E3779B97F4A7C15, np.uint64)
        )
        # Characters before the deleted one keep their exponent; those after it shift down by one.
        prefix_sums = np.cumsum(np.insert(code_points * powers[1:], 0, 0))
        shifted_sums = np.cumsum(np.append(code_points, np.uint64(0)) * powers)
        return np.unique(prefix_sums + (shifted_sums[-1] - shifted_sums)).view(np.int64)

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_variants, texts.to_pylist()), pa.list_(pa.int64()))

    return F.arrow_udf(hash_batch, "array<bigint>")(key_col)
