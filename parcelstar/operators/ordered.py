"""Row numbers, running totals, lag/lead and as-of joins over groups of any size.

A window function processes an entire group in one task. These operators instead range-partition the
rows into slices of roughly equal size, regardless of group boundaries. Each slice is processed
independently, and one summary row per slice carries state across partition boundaries.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.sources.tables import materialize

MAX_BROADCAST_GROUPS = 100_000

_PARTITION_ID = "_slice"
_ROW_INDEX = "_row_in_slice"
_CARRY = "_carry"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)


class Ordered:
    """A DataFrame in a fixed total order, reusable for multiple order-dependent columns."""

    def __init__(self, partitioned_df: DataFrame, one_task_per_slice: bool = False):
        self._sliced = partitioned_df
        self._one_task_per_slice = one_task_per_slice

    @classmethod
    def by(cls, df: DataFrame, *order_by: Column | str) -> "Ordered":
        """Sort ``df``. The sort key should be unique, as ties cannot be split across partitions.

        Range boundaries are sampled, so the result is materialized to keep the partitions stable
        across later passes and retries after executor loss.
        """
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        partitioned_df = sorted_df.withColumns(
            {
                _PARTITION_ID: F.spark_partition_id(),
                _ROW_INDEX: row_index_in_partition(),
            }
        )
        return cls(materialize(partitioned_df, "ordered"))

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_PARTITION_ID, _ROW_INDEX)

    def where(self, condition: Column | str) -> "Ordered":
        """Filter rows, preserving their order."""
        row_index = F.row_number().over(_partition_window()).cast("long") - 1
        filtered_df = self._by_slice(self._sliced.where(condition)).withColumn(
            _ROW_INDEX, row_index
        )
        return Ordered(filtered_df, one_task_per_slice=True)

    def with_position(self, output_col: str) -> "Ordered":
        """Add a global row number starting at 1, without reshuffling the rows."""
        with_carry_df = self._with_carry(F.count("*"), _exclusive_prefix_sum)
        numbered_df = with_carry_df.withColumn(
            output_col, F.col(_CARRY) + F.col(_ROW_INDEX) + 1
        )
        return Ordered(numbered_df.drop(_CARRY), self._one_task_per_slice)

    def with_running_total(self, output_col: str, value_col: str) -> "Ordered":
        """Add the cumulative sum of ``value_col``, including the current row."""
        with_carry_df = self._by_slice(
            self._with_carry(F.zeroifnull(F.sum(value_col)), _exclusive_prefix_sum)
        )
        local_total = F.sum(value_col).over(
            _partition_window().rowsBetween(Window.unboundedPreceding, 0)
        )
        totals_df = with_carry_df.withColumn(
            output_col, F.col(_CARRY) + F.zeroifnull(local_total)
        )
        return Ordered(totals_df.drop(_CARRY), one_task_per_slice=True)

    def with_previous(
        self, output_col: str, value: Column, within: Sequence[str] = ()
    ) -> "Ordered":
        """Add the previous non-null ``value`` in the same ``within`` group (lag, ignoring nulls).

        The sort key must start with the ``within`` columns.
        """
        return self._with_neighbour(output_col, value, within, backwards=False)

    def with_next(
        self, output_col: str, value: Column, within: Sequence[str] = ()
    ) -> "Ordered":
        """Like ``with_previous``, but add the next non-null ``value`` (lead, ignoring nulls)."""
        return self._with_neighbour(output_col, value, within, backwards=True)

    def _with_neighbour(
        self, output_col: str, value: Column, within: Sequence[str], backwards: bool
    ) -> "Ordered":
        """Propagate non-null values, tagged with their group key, in the scan direction.

        Each row takes the nearest candidate in its partition, falling back to the one carried over
        from preceding partitions. The candidate is used only if its group key matches the row's.
        """
        group_key = F.struct(*within) if within else F.lit(0)
        candidate = F.when(
            value.isNotNull(), F.struct(group_key.alias("owner"), value.alias("value"))
        )

        agg_fn = F.min_by if backwards else F.max_by
        boundary_candidate = agg_fn(
            candidate, F.when(value.isNotNull(), F.col(_ROW_INDEX))
        )
        with_carry_df = self._by_slice(
            self._with_carry(boundary_candidate, _exclusive_forward_fill, backwards)
        )

        preceding_window = _partition_window(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        nearest_candidate = F.coalesce(
            F.last(candidate, ignorenulls=True).over(preceding_window), F.col(_CARRY)
        )
        same_group_value = F.when(
            F.col(f"{_CARRY}.owner") == group_key, F.col(f"{_CARRY}.value")
        )
        result_df = with_carry_df.withColumn(_CARRY, nearest_candidate).withColumn(
            output_col, same_group_value
        )
        return Ordered(result_df.drop(_CARRY), one_task_per_slice=True)

    def _by_slice(self, df: DataFrame) -> DataFrame:
        """Repartition by ID for a window. Hash partitioning would put several slices in one task."""
        if self._one_task_per_slice:
            return df
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartitionById(num_partitions, _PARTITION_ID)

    def _with_carry(
        self,
        summary_expr: Column,
        scan_fn: Callable[[pa.Array], pa.Array],
        backwards: bool = False,
    ) -> DataFrame:
        """Add the state carried over from preceding partitions, by running ``scan_fn`` on their summaries.

        The driver collects at most one summary row per shuffle partition.
        """
        summaries_df = self._sliced.groupBy(_PARTITION_ID).agg(
            summary_expr.alias(_CARRY)
        )
        # Arrow accepts a null struct only if its fields are nullable too.
        schema = summaries_df.schema.toNullable()
        summary_table = (
            summaries_df.withColumn(_CARRY, F.col(_CARRY).cast(schema[_CARRY].dataType))
            .toArrow()
            .sort_by([(_PARTITION_ID, "descending" if backwards else "ascending")])
        )
        carry_table = summary_table.set_column(
            1, _CARRY, scan_fn(summary_table[_CARRY].combine_chunks())
        )
        carry_df = self._sliced.sparkSession.createDataFrame(carry_table, schema)
        return self._sliced.join(F.broadcast(carry_df), _PARTITION_ID)


def add_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a one-based ``row_number`` per ``within`` group. The group columns must be non-null."""
    numbered_df = Ordered.by(df, *within, *order_by).with_position(output_col).rows
    if not within:
        return numbered_df
    group_starts_df = numbered_df.groupBy(*within).agg(
        F.min(output_col).alias("_start")
    )
    return (
        lookup_join(
            numbered_df,
            broadcast_if_small(group_starts_df, MAX_BROADCAST_GROUPS),
            within,
            "inner",
        )
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_start")
    )


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_time_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each event to the latest version of its key with ``valid_from_col <= event_time_col``.

    Version columns are null for unmatched events. Events and versions are unioned into one timeline
    to avoid comparing each event with every version of its key. Versions must be unique by ``key``
    and ``valid_from_col``.
    """
    attribute_cols = [name for name in versions_df.columns if name != key]
    version_timeline_df = versions_df.dropna(subset=[key, valid_from_col]).select(
        key,
        F.col(valid_from_col).alias("_time"),
        F.struct(*attribute_cols).alias("_version"),
    )
    # At equal timestamps, versions sort first (null hash) and the hash breaks ties between events.
    event_timeline_df = events_df.withColumns(
        {"_time": F.col(event_time_col), "_hash": F.xxhash64(*events_df.columns)}
    )
    timeline_df = event_timeline_df.unionByName(
        version_timeline_df, allowMissingColumns=True
    )
    return (
        Ordered.by(timeline_df, key, "_time", "_hash")
        .with_previous("_match", F.col("_version"), within=[key])
        .rows.where(F.isnotnull("_hash"))
        .select(*events_df.columns, "_match.*")
    )


def _partition_window(backwards: bool = False) -> WindowSpec:
    return Window.partitionBy(_PARTITION_ID).orderBy(
        F.desc(_ROW_INDEX) if backwards else F.asc(_ROW_INDEX)
    )


def _exclusive_prefix_sum(totals: pa.Array) -> pa.Array:
    return pa.array(list(accumulate(totals.to_pylist(), initial=0))[:-1], totals.type)


def _exclusive_forward_fill(offers: pa.Array) -> pa.Array:
    source_indices, last_valid_index = [], None
    for index, is_valid in enumerate(offers.is_valid().to_pylist()):
        source_indices.append(last_valid_index)
        last_valid_index = index if is_valid else last_valid_index
    return offers.take(pa.array(source_indices, pa.int64()))
