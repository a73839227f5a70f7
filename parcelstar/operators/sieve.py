"""Bloom filtering to prune rows with no matching key before a shuffle.

The filter is stored as a broadcast table of bounded size. It has no false negatives, but allows
some false positives, and their rate rises once it holds many millions of keys. It is therefore only
used ahead of an exact join or aggregation and never affects results. Null is a regular key value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import key_hash

# Maximum number of 64-bit words in a Bloom filter, stored one per row.
BLOOM_FILTER_WORDS = 1 << 20


class KeySieve:
    """Bloom filter that separates possible key matches from definite non-matches."""

    def __init__(self, hashes_df: DataFrame, keys: Sequence[str]):
        build_hash = F.col("_hash")
        probe_hash = key_hash(keys)
        hashes_by_word = hashes_df.groupBy(_word(build_hash).alias("_word"))
        self._words = F.broadcast(
            hashes_by_word.agg(F.bit_or(_bloom_bit_mask(build_hash)).alias("_bits"))
        )
        self._same_word = _word(probe_hash) == F.col("_word")
        self._has_bits = (
            F.col("_bits")
            .bitwiseAND(_bloom_bit_mask(probe_hash))
            .eqNullSafe(_bloom_bit_mask(probe_hash))
        )

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> "KeySieve":
        """Build a Bloom filter from the keys in ``df``."""
        return cls(df.select(key_hash(keys).alias("_hash")), keys)

    @classmethod
    def of_repeated(cls, df: DataFrame, *keys: str) -> "KeySieve":
        """Build a Bloom filter from the duplicate keys in ``df``, shuffling only their hashes."""
        return cls(
            df.groupBy(key_hash(keys).alias("_hash")).count().where("count > 1"), keys
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return df.join(self._words, self._same_word & self._has_bits, "left_semi")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches and definite non-matches."""
        joined_df = df.join(self._words, self._same_word, "left")
        return (
            joined_df.where(self._has_bits).drop("_word", "_bits"),
            joined_df.where(~self._has_bits).drop("_word", "_bits"),
        )


def _word(hash_value: Column) -> Column:
    return hash_value.bitwiseAND(BLOOM_FILTER_WORDS - 1)


def _bloom_bit_mask(hash_value: Column) -> Column:
    """Build a mask from three bit positions, using hash bits not used for the word index."""
    bit_positions = (
        F.shiftright(hash_value, offset).bitwiseAND(63).cast("int")
        for offset in (40, 46, 52)
    )
    one = F.lit(1).cast("bigint")
    first, second, third = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)
