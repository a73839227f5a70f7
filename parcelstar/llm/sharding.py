"""Assign rows to contiguous shards balanced by byte size, using global prefix sums.

Rows are range-partitioned and materialized. Per-partition totals give each partition's starting
offset, and a running sum within the partition gives each row its global byte offset. No task
processes more than one partition, regardless of the number of shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.operators.ordered import row_index_in_partition
from parcelstar.sources.tables import literal_table, materialize

RECORD_OVERHEAD = 16
MAX_SHARDS = 1_000_000


def record_size() -> Column:
    """Return a document's stored size in bytes: its UTF-8 text (0 if null) plus a header."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame,
    shards: int,
    size: Column | None = None,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``size``, ``byte_offset``, ``shard`` and ``slot``, replacing columns of those names.

    The sorted data is split into ``shards`` equal byte ranges, and each row is assigned to the
    range containing its midpoint. Shard sizes therefore differ from the mean by at most the largest
    row. ``slot`` is the zero-based row index within a shard. ``size`` defaults to ``record_size``;
    null and negative sizes count as 0.

    Null keys sort first. Tied and duplicate rows each get a slot and may land in different shards.
    A shard is empty only if a row exceeds the target size or there are too few rows. Empty input
    produces empty output.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    partitioned_df = _range_partition(
        df, record_size() if size is None else size, order_by
    )
    offsets_df, total_bytes, n_partitions = _compute_partition_offsets(partitioned_df)

    window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("bytes_before") + F.sum("size").over(window) - F.col("size")
    shard_id = F.expr(
        f"(2 * decimal_offset + size) * {shards} DIV {2 * max(total_bytes, 1)}"
    )
    sharded_df = (
        partitioned_df.repartitionById(n_partitions, "part")
        .join(F.broadcast(offsets_df), "part")
        .withColumns({"byte_offset": offset, "position": F.expr("rows_before + place")})
        .withColumn("decimal_offset", F.col("byte_offset").cast("decimal(20,0)"))
        .withColumn("shard", F.least(shard_id, F.lit(shards - 1)).cast("int"))
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = F.col("position") - F.col("first")
    indexed_df = sharded_df.join(F.broadcast(shard_starts_df), "shard").withColumn(
        "slot", slot
    )
    row = F.col("row")
    for name in ("size", "byte_offset", "shard", "slot"):
        row = row.withField(name, F.col(name))
    return indexed_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new folder, partitioned by shard.

    The shards are already contiguous, so no further shuffle is needed.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _range_partition(df: DataFrame, size: Column, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, materializing them to fix the sampled range boundaries."""
    keyed_df = df.select(
        F.struct(*order_by).alias("key"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        F.struct("*").alias("row"),
    )
    # Materialize first so sampling does not recompute the rows and retries break ties consistently.
    indexed_df = materialize(
        keyed_df.withColumn("tie", F.monotonically_increasing_id()), "sized"
    )
    sort_cols = ("key", "size", "tie")
    partitioned_df = indexed_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    position_cols = {"part": F.spark_partition_id(), "place": row_index_in_partition()}
    return materialize(
        partitioned_df.withColumns(position_cols).drop("key", "tie"), "parts"
    )


def _compute_partition_offsets(partitioned_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return each partition's byte and row offsets, the total bytes, and the partition count."""
    totals = sorted(
        partitioned_df.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    )
    offsets, bytes_before, rows_before = [], 0, 0
    for partition_id, partition_bytes, partition_rows in totals:
        offsets.append((partition_id, bytes_before, rows_before))
        bytes_before += partition_bytes
        rows_before += partition_rows
    schema = "part int, bytes_before long, rows_before long"
    n_partitions = totals[-1].part + 1 if totals else 1
    return (
        literal_table(partitioned_df.sparkSession, offsets, schema),
        bytes_before,
        n_partitions,
    )
