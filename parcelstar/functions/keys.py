"""Deterministic surrogate keys that do not require a sequence generator."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_from_position(src_seq: Column) -> Column:
    """Derive a positive surrogate key from a row's position in its feed.

    Positions are unique within a feed, so no sort or coordination between tasks is needed, and
    keys are stable across task retries. Non-negative positions map to odd keys and negative
    positions to even keys. For gapless keys, see ``operators.ordered``.
    """
    return F.when(src_seq >= 0, src_seq * 2 + 1).otherwise(src_seq * -2)
