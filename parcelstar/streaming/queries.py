"""Entry points that backfill the streaming jobs from a folder of Parquet staging tables.

Each returns the table that its stream maintains, as of the last batch. Jobs publish to
``warehouse`` if one is given, otherwise to a scratch warehouse. Rerunning a job on the same
warehouse processes only the rows loaded since the previous run.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelstar.incremental.runs import DEFAULT_CUTOFFS
from parcelstar.plans import star
from parcelstar.schemas import FACT, PARTIES
from parcelstar.sources.tables import ParquetFolder
from parcelstar.sources.warehouse import Warehouse
from parcelstar.streaming import facts, handovers, ingest, monitors, overdue
from parcelstar.streaming.backfill import backfill


def stream_order_dedup(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Return the deduplicated order messages."""
    orders = ParquetFolder(spark, data_dir)["stg_orders"]
    warehouse = warehouse or Warehouse.scratch(spark)
    release = backfill(ingest.deduplicate_orders, [orders], warehouse, cutoffs)
    return release[ingest.ORDER_MESSAGES]


def stream_order_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Return the running totals and first seller of every order."""
    items = ParquetFolder(spark, data_dir)["stg_order_items"]
    warehouse = warehouse or Warehouse.scratch(spark)
    release = backfill(facts.maintain_order_totals, [items], warehouse, cutoffs)
    return release[facts.ORDER_TOTALS]


def stream_fact_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Return the fact table upserted from the order stream, with customer and seller states."""
    staging = ParquetFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    facts.prepare_fact_stream(staging, warehouse)
    release = backfill(facts.maintain_fact, [staging["stg_orders"]], warehouse, cutoffs)
    fact_df = release[FACT.name]
    for party in PARTIES:
        fact_df = star.join_party_dimension(fact_df, release, party, party.state)
    return fact_df.select(
        "order_id",
        "src_seq",
        "order_status",
        "customer_state",
        "seller_state",
        "purchase_date_key",
        "delivered_customer_date_key",
        "delivery_time_days",
        "carrier_shipping_hours",
        "is_late_delivery_flag",
        "total_price",
    )


def stream_handover_breaches(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Return the item lines that were handed to the carrier after their shipping limit."""
    staging = ParquetFolder(spark, data_dir)
    source_dfs = [staging["stg_order_items"], staging["stg_orders"]]
    warehouse = warehouse or Warehouse.scratch(spark)
    release = backfill(handovers.report_breaches, source_dfs, warehouse, cutoffs)
    return release[handovers.BREACHES_TABLE]


def stream_overdue_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Return the orders that passed their estimated date with no delivery or cancellation event."""
    orders = ParquetFolder(spark, data_dir)["stg_orders"]
    warehouse = warehouse or Warehouse.scratch(spark)
    release = backfill(overdue.report_overdue_orders, [orders], warehouse, cutoffs)
    return release[overdue.OVERDUE_ORDERS]


def stream_daily_late_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Count deliveries, late deliveries and stale messages by delivery day and customer state."""
    staging = ParquetFolder(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    monitors.prepare_late_rate(staging, warehouse)
    release = backfill(
        monitors.track_late_rate, [staging["stg_orders"]], warehouse, cutoffs
    )
    return release[monitors.DAILY_LATE_RATE]


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Return the order feed's data quality violation counts and pass/fail status per load day."""
    orders = ParquetFolder(spark, data_dir)["stg_orders"]
    warehouse = warehouse or Warehouse.scratch(spark)
    release = backfill(monitors.monitor_quality, [orders], warehouse, cutoffs)
    return release[monitors.FEED_QUALITY]
