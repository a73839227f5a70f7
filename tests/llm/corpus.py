"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.sources.tables import literal_table

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ko mi ru se na lo pe".split(),
    "bb": "sch ung ber öch ein tz wald ig".split(),
    "cc": "ра до ми ску ве ло ны че".split(),
}

# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row size part place key tie first position node bucket digest component split start pool "
    "count listed metadata cluster n_tokens n_words n_hit hit_spans item_ids score rejected pii "
    "licences slot shard kept _draw _key_hash odd.name"
).split()


def prose(seed: int, words: int = 80, language: str = "aa") -> str:
    rng = Random(seed)
    syllables = SYLLABLES[language]
    word_syllables = (rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(words))
    return " ".join(map("".join, word_syllables))


def documents(
    spark: SparkSession, texts: Iterable[str | None], **overrides: Iterable
) -> DataFrame:
    """Build a documents table from ``texts``. ``doc_id`` counts from 0 unless overridden."""
    texts = list(texts)
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": [f"source-{n}" for n in range(len(texts))],
        "n_chars": [text and len(text) or 0 for text in texts],
    }
    ddl = "doc_id long, text string, lang string, source string, n_chars long"
    return literal_table(
        spark, zip(*(defaults | overrides).values(), strict=True), ddl
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs")))


def get_preserved_columns(df: DataFrame) -> set[str]:
    """Return the conflicting columns that still hold the sentinel value."""
    return {name for name, value in df.first().asDict().items() if value == "theirs"}
