"""Job entry points that run each report on a directory of Parquet staging tables."""

from pyspark.sql import DataFrame, SparkSession

from parcelstar.plans.mart import open_mart
from parcelstar.reports import buyers, delivery, lanes, products, sellers
from parcelstar.sources.tables import ParquetFolder
from parcelstar.sources.warehouse import Warehouse


def delivery_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, revenue and late deliveries by month, quarter, year and overall."""
    return delivery.calendar_rollup(open_mart(spark, data_dir))


def stage_times_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval, processing and shipping times by the weekday each stage starts."""
    return delivery.stage_times_by_weekday(open_mart(spark, data_dir))


def estimate_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of days from estimated to actual delivery, including early deliveries."""
    return delivery.estimate_error_histogram(open_mart(spark, data_dir))


def order_funnel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's orders at every funnel stage from purchase to delivery."""
    return delivery.order_funnel(open_mart(spark, data_dir))


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered orders at the end of each day."""
    return delivery.open_backlog(open_mart(spark, data_dir))


def delivery_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each destination city's delivery performance with that of its state."""
    return lanes.by_destination(open_mart(spark, data_dir))


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times per lane (seller state to customer state)."""
    return lanes.lane_performance(open_mart(spark, data_dir))


def shipping_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments that are unusually slow for their lane, for follow-up with the carrier."""
    return lanes.shipping_outliers(open_mart(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight cost and shipping time by 250 km distance band."""
    return lanes.freight_by_distance(open_mart(spark, data_dir))


def approx_shipping_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast, approximate percentiles of carrier shipping time for dashboards."""
    return lanes.approximate_shipping_percentiles(open_mart(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of key metrics per seller."""
    return sellers.scorecard(open_mart(spark, data_dir))


def worst_sellers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten sellers with the highest late delivery rate in each state."""
    return sellers.worst_per_state(open_mart(spark, data_dir))


def rolling_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's late delivery rate over a trailing 28-day window."""
    return sellers.rolling_late_rate(open_mart(spark, data_dir))


def shipping_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missed shipping deadlines and the associated late deliveries per seller."""
    return sellers.shipping_limit_breaches(open_mart(spark, data_dir))


def seller_attribution_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's actual revenue with the fact table's first-seller attribution."""
    return sellers.credit_gap(open_mart(spark, data_dir))


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue and compute their cumulative share of the total."""
    return sellers.revenue_concentration(open_mart(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new buyers."""
    return buyers.cohort_retention(open_mart(spark, data_dir))


def repurchase_after_late_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare 180-day repurchase rates after late and on-time deliveries."""
    return buyers.repurchase_after_delivery(open_mart(spark, data_dir))


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish buyer sketches by state and month, then merge them to estimate buyers per period."""
    load = (warehouse or Warehouse.scratch(spark)).begin()
    load.replace(
        "buyer_sketches", buyers.monthly_buyer_sketches(open_mart(spark, data_dir))
    )
    return buyers.distinct_buyers(load.publish()["buyer_sketches"])


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that belong to the same person."""
    return buyers.identity_groups(ParquetFolder(spark, data_dir)["stg_customers"])


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products estimated to account for at least 0.1% of all line items."""
    return products.frequent_products(ParquetFolder(spark, data_dir)["stg_order_items"])


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-purchased product pairs that could be stocked and shipped together."""
    return products.ordered_together(ParquetFolder(spark, data_dir)["stg_order_items"])
