"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module
instead counts each value and aggregates the counts into fixed-width blocks. The block totals
identify which blocks contain the target ranks, and only those are scanned. For integers and
decimals, the block width therefore bounds the data per group in one task, regardless of row count.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Rank = Callable[[Column], Column]


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    block_width: float,
) -> DataFrame:
    """Compute ``value_count``, ``value_mean`` and the value at each named rank, per group.

    Each rank is a function from the group size to a one-based position. Null values are skipped and
    the keys must not be null.
    """
    value_counts_df = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, F.col(value_col).alias("_value"))
        .agg(F.count("*").alias("_rows"))
        # Non-nullable, so the join infers no null filter that would prevent shuffle exchange reuse.
        .withColumn("_block", F.zeroifnull(F.floor(F.col("_value") / block_width)))
    )
    group_window = Window.partitionBy(*keys)
    blocks_df = (
        value_counts_df.groupBy(*keys, "_block")
        .agg(F.sum("_rows").alias("_size"), F.expr("sum(_value * _rows)").alias("_sum"))
        .withColumns(
            {
                "_below": F.sum("_size").over(group_window.orderBy("_block"))
                - F.col("_size"),
                "value_count": F.sum("_size").over(group_window),
                "_sum": F.sum("_sum").over(group_window),
            }
        )
    )
    ranks_in_block = {
        name: rank_fn(F.col("value_count")) - F.col("_below")
        for name, rank_fn in ranks.items()
    }
    target_blocks_df = blocks_df.where(
        reduce(
            operator.or_,
            (rank.between(1, F.col("_size")) for rank in ranks_in_block.values()),
        )
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*keys, "_block").orderBy("_value")
    )
    return (
        value_counts_df.join(target_blocks_df, [*keys, "_block"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            F.max("value_count").alias("value_count"),
            (F.max("_sum").cast("double") / F.max("value_count")).alias("value_mean"),
            *(
                F.min(F.when(F.col("_reached") >= rank, F.col("_value"))).alias(name)
                for name, rank in ranks_in_block.items()
            ),
        )
    )


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    block_width: float,
) -> DataFrame:
    """Compute nearest-rank percentiles: the smallest value with at least that percentage at or below it."""

    def make_rank_fn(percentile: int) -> Rank:
        return lambda size: F.greatest(F.ceil(size * percentile / 100), F.lit(1))

    ranks = {name: make_rank_fn(percentile) for name, percentile in percentiles.items()}
    return order_statistics(df, keys, value_col, ranks, block_width)


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: float
) -> DataFrame:
    """Compute each group's ``median`` as a double, averaging the two middle values for even counts."""
    middle_ranks = {
        "_lower": lambda size: F.shiftright(size + 1, 1),
        "_upper": lambda size: F.shiftright(size, 1) + 1,
    }
    return (
        order_statistics(df, keys, value_col, middle_ranks, block_width)
        .withColumn("median", (F.col("_lower") + F.col("_upper")).cast("double") / 2)
        .drop(*middle_ranks)
    )
