"""Exactly-once sink that publishes micro-batches to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from parcelstar.sources.warehouse import Load, Warehouse


def build_warehouse_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    write_batch: Callable[[Load, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that runs ``write_batch`` in a load and publishes it with the batch ID.

    After a crash Spark replays the last batch; it is skipped if it was already published.
    The checkpoint is stored inside the warehouse, so the two stay in sync.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if not warehouse.apply_once(
            job_name, batch_id, lambda load: write_batch(load, batch)
        ):
            # Stateful operators commit their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/progress/{job_name}")
        .foreachBatch(publish_batch)
    )
