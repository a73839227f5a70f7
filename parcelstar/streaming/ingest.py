"""Streaming ingestion: load CSV files into staging and deduplicate order messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelstar.functions.text import null_if_token
from parcelstar.schemas import ORDERS, Feed
from parcelstar.sources.warehouse import Load, Warehouse
from parcelstar.streaming.sink import build_warehouse_writer

ORDER_MESSAGES = "order_messages"


def ingest_extracts(folder: str, feed: Feed, warehouse: Warehouse) -> DataStreamWriter:
    """Append the CSV files that arrive in ``folder`` to the feed's staging table.

    The files must have a header and all columns of that table in order. A header mismatch fails
    the stream instead of loading data into the wrong columns.
    """
    raw_df = warehouse.spark.readStream.schema(feed.table.ddl).csv(
        folder, header=True, enforceSchema=False, escape='"'
    )
    cleaned_df = raw_df.withColumns(
        {name: null_if_token(F.col(name)) for name in feed.columns}
    )
    table_name = feed.table.name
    return build_warehouse_writer(
        cleaned_df,
        warehouse,
        f"ingest_{feed.name}",
        lambda load, batch: load.append(table_name, batch),
    )


def deduplicate_orders(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each distinct order message exactly once, in the batch where it first arrives.

    ``dropDuplicates`` would send every copy of a message to one task. An aggregation combines them
    before the shuffle; a message is new when all its occurrences have the same batch time.
    """
    distinct_messages = (
        orders.withColumn("batch_time", F.current_timestamp())
        .groupBy(*ORDERS.columns)
        .agg(F.expr("min(batch_time) = max(batch_time)").alias("is_new"))
    )

    def write_batch(load: Load, batch: DataFrame) -> None:
        load.append(ORDER_MESSAGES, batch.where("is_new").drop("is_new"))

    return build_warehouse_writer(
        distinct_messages, warehouse, ORDER_MESSAGES, write_batch, "update"
    )
