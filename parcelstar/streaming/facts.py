"""Streaming jobs that maintain order totals and the delivery fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelstar.incremental.fact import changed_fact_rows
from parcelstar.incremental.repair import publish_dimensions
from parcelstar.incremental.runs import upsert_with_key_check
from parcelstar.operators.shaping import conform_to_schema
from parcelstar.plans import fact
from parcelstar.schemas import FACT
from parcelstar.sources.tables import TableProvider, materialized
from parcelstar.sources.warehouse import Load, Warehouse
from parcelstar.streaming.sink import build_warehouse_writer

ORDER_TOTALS = "order_totals"


def maintain_order_totals(items: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the totals, first seller and ``last_load`` of the orders affected by each batch.

    The state holds exact sums, so amounts are cast to cent precision only on output.
    """
    totals = fact.cast_totals_to_fact_types(
        fact.aggregate_order_items(items, last_load=F.max("load_timestamp"))
    )

    def write_batch(load: Load, batch: DataFrame) -> None:
        load.upsert(ORDER_TOTALS, batch, ["order_id"])

    return build_warehouse_writer(
        totals, warehouse, ORDER_TOTALS, write_batch, "update"
    )


def prepare_fact_stream(staging: TableProvider, warehouse: Warehouse) -> None:
    """Publish the static inputs of ``maintain_fact``: the dimensions and the order totals.

    Call it again after new parties or items are staged. Existing surrogate keys are preserved.
    """
    publish_dimensions(warehouse, staging)
    load = warehouse.begin()
    load.replace(ORDER_TOTALS, fact.order_totals(staging["stg_order_items"]))
    load.publish()


def maintain_fact(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the fact row for each order message whose order has items."""
    return build_warehouse_writer(orders, warehouse, "maintain_fact", upsert_messages)


def upsert_messages(load: Load, messages: DataFrame) -> None:
    """Upsert fact rows, skipping replayed or outdated messages and preserving surrogate keys."""
    existing = load.rows_to_join(FACT.name, messages, "order_id").selectExpr(
        "order_id", "src_seq AS stored_seq", "order_delivery_key AS known_key"
    )
    updates = (
        fact.get_latest_orders(messages)
        .join(load.rows_to_join(ORDER_TOTALS, messages, "order_id"), "order_id")
        .join(existing, "order_id", "left")
        .where("stored_seq IS NULL OR src_seq > stored_seq")
    )
    with materialized(updates, "order-messages") as orders:
        upsert_with_key_check(
            load,
            FACT,
            conform_to_schema(changed_fact_rows(orders, load), FACT),
            "order_id",
        )
