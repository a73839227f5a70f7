"""Deduplication by key and duplicate key detection.

These use aggregations rather than window functions: partial aggregation reduces each key to one row
per task before the shuffle, so hot keys cause no skew. Null keys form a single group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_col: str = "src_seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``."""
    return _deduplicate(df, keys, order_col, F.min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str = "src_seq"
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col``."""
    return _deduplicate(df, keys, order_col, F.max_by)


def first_non_null(value_col: str, order_col: str = "src_seq") -> Column:
    """Return an aggregate expression for the first non-null ``value_col``, ordered by ``order_col``."""
    return F.min_by(value_col, F.when(F.isnotnull(value_col), F.col(order_col)))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return df.groupBy(*keys).agg(F.count("*").alias("row_count")).where("row_count > 1")


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    agg_fn: Callable[[str, str], Column],
) -> DataFrame:
    # Aggregate each column separately rather than as a struct, so column pruning still applies.
    agg_exprs = [
        agg_fn(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
