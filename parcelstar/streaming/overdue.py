"""Alerts for overdue orders, from an order stream that arrives in ``load_timestamp`` order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelstar.functions.dates import timestamp_literal
from parcelstar.functions.text import is_abandoned
from parcelstar.plans.fact import with_milestone_timestamps
from parcelstar.sources.tables import materialized
from parcelstar.sources.warehouse import Load, Warehouse
from parcelstar.streaming.sink import build_warehouse_writer

OVERDUE_ORDERS = "overdue_orders"
WATCHLIST = "overdue_watchlist"

# An order becomes overdue this many days after the start of its estimated delivery date.
OVERDUE_AFTER_DAYS = 2

_CLOCK_KEY = "overdue_clock"


def report_overdue_orders(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append an alert for each order that is neither delivered nor canceled by its deadline.

    The watermark is the latest load time seen. A streaming aggregation tracks each order's first
    delivery estimate and earliest close time. Orders with a pending deadline are kept in a
    watchlist table, which every batch checks against the watermark, so that orders with no further
    messages are also detected.
    """
    estimate = F.struct(
        "load_timestamp", "src_seq", F.to_date("estimated_at").alias("day")
    )
    is_closed = F.isnotnull("delivered_at") | is_abandoned("order_status")
    order_state = (
        with_milestone_timestamps(orders)
        .groupBy("order_id")
        .agg(
            F.min(F.when(F.isnotnull("estimated_at"), estimate)).alias("promise"),
            F.min(F.when(is_closed, F.col("load_timestamp"))).alias("closed_at"),
            F.max("load_timestamp").alias("last_load"),
        )
    )
    return build_warehouse_writer(
        order_state, warehouse, OVERDUE_ORDERS, _advance_clock, "update"
    )


def _advance_clock(load: Load, batch: DataFrame) -> None:
    with materialized(batch, "changed-orders") as changed:
        prev_watermark = datetime.fromisoformat(
            load.marks.get(_CLOCK_KEY, datetime.min.isoformat())
        )
        watermark = max(
            prev_watermark, changed.agg(F.max("last_load")).first()[0] or prev_watermark
        )

        # Deadlines before the previous watermark were already handled by an earlier batch.
        at_risk = _get_at_risk_orders(changed).where(
            F.col("deadline") >= timestamp_literal(prev_watermark)
        )
        if WATCHLIST in load:
            at_risk = at_risk.unionByName(
                load[WATCHLIST].join(changed, "order_id", "left_anti")
            )
        is_overdue = F.col("deadline") < timestamp_literal(watermark)
        load.append(OVERDUE_ORDERS, at_risk.where(is_overdue))
        load.replace(WATCHLIST, at_risk.where(~is_overdue))
        load.marks[_CLOCK_KEY] = watermark.isoformat()


def _get_at_risk_orders(order_state: DataFrame) -> DataFrame:
    """Return the orders that were first seen by their deadline and not closed by then."""
    deadline = F.date_add("promise.day", OVERDUE_AFTER_DAYS).cast("timestamp_ntz")
    return (
        order_state.select(
            "order_id",
            F.col("promise.day").alias("estimated_date"),
            F.col("promise.load_timestamp").alias("first_seen"),
            deadline.alias("deadline"),
            "closed_at",
        )
        .where("order_id IS NOT NULL AND first_seen <= deadline")
        .where("closed_at IS NULL OR closed_at > deadline")
        .drop("closed_at")
    )
