"""Parse staged strings into typed values.

Spark's casts are too permissive for the feeds (they accept bare years, time zone suffixes and
non-ASCII digits), so values are validated with a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,6)"

_MANTISSA = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_PLAIN_NUMBER = rf"\A *+{_MANTISSA} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_MANTISSA}[eE][+-]?\d++ *+\z"

_YEAR_1678_TO_2261 = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_TIMESTAMP = rf"\A *+{_YEAR_1678_TO_2261}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY})? *+\z"


def parse_number(text: Column) -> Column:
    """Parse plain or scientific notation to six decimals; null if malformed or abs >= 10^12."""
    # Extreme exponents can overflow or stall the decimal cast, so range-check as a double first.
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = text.try_cast(AMOUNT)
    scientific_value = F.when(magnitude < 1e-7, F.lit(0).cast(AMOUNT)).when(
        magnitude < 1e13, decimal_value
    )
    return F.when(text.rlike(_PLAIN_NUMBER), decimal_value).when(
        text.rlike(_SCIENTIFIC_NUMBER), scientific_value
    )


def lenient_amount(text: Column) -> Column:
    """Parse an amount for loading, defaulting to 0 if it is missing or malformed."""
    return F.coalesce(parse_number(text), F.lit(0).cast(AMOUNT))


def amount_form(text: Column) -> Column:
    """Classify a raw amount as ``'missing'``, ``'malformed'`` or ``'valid'``."""
    return (
        F.when(text.isNull(), "missing")
        .when(parse_number(text).isNull(), "malformed")
        .otherwise("valid")
    )


def lenient_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time and no time zone; return null for anything else.

    Years outside 1678 to 2261 are placeholders such as 0001 or 9999 and are treated as malformed.
    """
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
