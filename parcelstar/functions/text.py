"""Text normalization: null tokens, whitespace trimming, case and accents."""

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.schemas import UNKNOWN_ZIP

# Strings that export tools use for missing values in CSV files.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# The statuses of an order that will never be delivered.
ABANDONED_STATUSES = ("canceled", "unavailable")


def null_if_token(text: Column) -> Column:
    """Replace empty strings and exact matches of ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_city(city: Column | str) -> Column:
    """Lowercase and trim a city name, preserving accents."""
    return strip(F.lower(city))


def normalize_state(state: Column | str) -> Column:
    """Uppercase and trim a state code."""
    return strip(F.upper(state))


def normalize_status(status: Column | str) -> Column:
    """Lowercase and trim an order status."""
    return strip(F.lower(status))


def is_abandoned(status: Column | str) -> Column:
    """Check whether the order is canceled or unavailable; false for a null status."""
    return F.coalesce(normalize_status(status).isin(*ABANDONED_STATUSES), F.lit(False))


def zip_as_string(prefix: Column) -> Column:
    """Cast a zip prefix to string without trimming or padding; null becomes ``UNKNOWN_ZIP``."""
    return F.coalesce(prefix.cast("string"), F.lit(UNKNOWN_ZIP))


def strip_accents(text: Column | str) -> Column:
    """Remove accents by applying NFD normalization and dropping combining marks.

    Spark has no built-in Unicode normalization, so that step runs as a vectorized Arrow UDF.
    """
    decompose = F.arrow_udf(lambda batch: pc.utf8_normalize(batch, "NFD"), "string")
    return F.regexp_replace(decompose(text), r"\p{M}", "")
