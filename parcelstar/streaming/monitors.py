"""Streaming jobs for daily metrics: late delivery rate by state and order feed data quality."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelstar.functions.dates import utc_now
from parcelstar.functions.measures import days_between, late_flag
from parcelstar.operators.joins import lookup_join, semi_join
from parcelstar.operators.shaping import alias_columns
from parcelstar.plans.dimensions import (
    build_party_dimension,
    current_rows,
    materialize_geo_map,
)
from parcelstar.plans.fact import count_malformed_milestones, with_milestone_timestamps
from parcelstar.quality.checks import FAIL, PASS
from parcelstar.schemas import CUSTOMER, UNKNOWN_STATE
from parcelstar.sources.tables import TableProvider
from parcelstar.sources.warehouse import Load, Warehouse
from parcelstar.streaming.sink import build_warehouse_writer

DAILY_LATE_RATE = "daily_late_rate"
STALE_ORDERS = "stale_orders"
FEED_QUALITY = "order_feed_quality"

_LATE_RATE_CUSTOMERS = "late_rate_customers"


def prepare_late_rate(staging: TableProvider, warehouse: Warehouse) -> None:
    """Publish the customer dimension for ``track_late_rate``, unless another job maintains it."""
    load = warehouse.begin()
    owned_by_other_job = load.was_written(CUSTOMER.dimension) and (
        load.locations(CUSTOMER.dimension) != load.marks.get(_LATE_RATE_CUSTOMERS)
    )
    if not owned_by_other_job:
        staged = staging[CUSTOMER.staging]
        geo_map = materialize_geo_map(staging)
        customer_dim = build_party_dimension(CUSTOMER, staged, geo_map, utc_now())
        load.replace(CUSTOMER.dimension, customer_dim)
        load.marks[_LATE_RATE_CUSTOMERS] = load.locations(CUSTOMER.dimension)
        load.publish()


def track_late_rate(
    orders: DataFrame, warehouse: Warehouse, stale_after: timedelta = timedelta(days=7)
) -> DataStreamWriter:
    """Count deliveries and late deliveries by day and customer state.

    A message loaded more than ``stale_after`` after its delivery is counted separately and written
    to a side table. A watermark would silently drop such rows, and which ones would depend on batch
    boundaries. The warehouse must contain the customer dimension.
    """
    is_stale = F.col("load_timestamp") - F.col("delivered_at") > F.lit(stale_after)
    is_late = late_flag(days_between("estimated_at", "delivered_at"))
    counts = {
        "deliveries": F.count_if(~is_stale),
        "late_deliveries": F.count_if(~is_stale & is_late),
        "stale_rows": F.count_if(is_stale),
    }

    def write_batch(load: Load, batch: DataFrame) -> None:
        load.append(STALE_ORDERS, batch.where(is_stale).select(*orders.columns))
        customers = semi_join(
            current_rows(load[CUSTOMER.dimension]), batch, CUSTOMER.id
        )
        daily_counts = (
            lookup_join(
                batch, customers.select(CUSTOMER.id, CUSTOMER.state), CUSTOMER.id
            )
            .fillna({CUSTOMER.state: UNKNOWN_STATE})
            .groupBy(F.to_date("delivered_at").alias("delivery_date"), CUSTOMER.state)
            .agg(*alias_columns(counts))
        )
        if DAILY_LATE_RATE in load:
            daily_counts = daily_counts.unionByName(
                load[DAILY_LATE_RATE].drop("late_rate")
            )
        totals = daily_counts.groupBy("delivery_date", CUSTOMER.state).agg(
            *(F.sum(name).alias(name) for name in counts),
            F.try_divide(F.sum("late_deliveries"), F.sum("deliveries")).alias(
                "late_rate"
            ),
        )
        load.replace(DAILY_LATE_RATE, totals)

    delivered = with_milestone_timestamps(orders).where("delivered_at IS NOT NULL")
    return build_warehouse_writer(delivered, warehouse, DAILY_LATE_RATE, write_batch)


def monitor_quality(orders: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count incomplete, malformed and out-of-order rows per load day, with a pass/fail status."""
    required = (
        "order_id",
        "customer_id",
        "order_status",
        "purchased_at",
        "estimated_at",
    )
    violations = {
        "missing_required": F.expr(" OR ".join(f"{name} IS NULL" for name in required)),
        "malformed_times": count_malformed_milestones() > 0,
        "out_of_order": (days_between("purchased_at", "approved_at") < 0)
        | (days_between("approved_at", "carrier_at") < 0),
    }
    daily_metrics = (
        with_milestone_timestamps(orders)
        .groupBy(F.to_date("load_timestamp").alias("load_date"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
        .withColumn(
            "status", F.when(F.greatest(*violations) == 0, PASS).otherwise(FAIL)
        )
    )

    def write_batch(load: Load, batch: DataFrame) -> None:
        load.upsert(FEED_QUALITY, batch, ["load_date"])

    return build_warehouse_writer(
        daily_metrics, warehouse, FEED_QUALITY, write_batch, "update"
    )
