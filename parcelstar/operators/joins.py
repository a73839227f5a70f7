"""Skew-tolerant many-to-one joins and a size-checked broadcast."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.session import is_skew_join_enabled

_KEY_HASH = "_key_hash"


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so equal numbers of different type widths get the same hash."""
    return F.expr(f"xxhash64({', '.join(f'string({name})' for name in keys)})")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per join key.

    No broadcast hint is used: adaptive query execution (AQE) broadcasts ``lookup_df`` if it is
    small, and otherwise splits skewed partitions across tasks. Splitting requires that both inputs
    come directly from a shuffle and that nothing downstream relies on the join's partitioning, so
    it is silently skipped when ``lookup_df`` or the result is aggregated by the join key. Adding the
    key hash to the join keys forces a dedicated shuffle, so the optimization always applies, given
    the settings in ``parcelstar.session``.

    Null keys never match. If the key is unique on both sides, a plain join is cheaper.
    """
    if not is_skew_join_enabled(df.sparkSession):
        warnings.warn(
            "This session cannot split hot join keys; see parcelstar.session."
        )
    join_keys = [on] if isinstance(on, str) else list(on)
    left_df, right_df = (
        side.withColumn(_KEY_HASH, key_hash(join_keys)) for side in (df, lookup_df)
    )
    return left_df.join(right_df, [_KEY_HASH, *join_keys], how).drop(_KEY_HASH)


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether a non-null key may have more rows than the average shuffle partition.

    Eagerly counts rows in a few hash buckets per partition, so very little data is shuffled.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(key_hash([key]), F.lit(8 * num_partitions))
    bucket_counts_df = df.where(F.isnotnull(key)).groupBy(bucket).count()
    return bool(
        bucket_counts_df.agg(F.max("count") * num_partitions > F.sum("count")).first()[
            0
        ]
    )


def semi_join(df: DataFrame, other_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other_df``. Both sides may be skewed."""
    return lookup_join(df, other_df.select(on).distinct(), on, "inner")


def anti_join(df: DataFrame, other_df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or missing from ``other_df``."""
    return lookup_join(df, other_df.select(on).distinct(), on, "left_anti")


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Eagerly evaluate a DataFrame of narrow rows and broadcast it if it has at most ``max_rows``.

    AQE would also choose a broadcast join, but only after shuffling the other side. A larger
    DataFrame is returned unchanged, for a shuffle join.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
