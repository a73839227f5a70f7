"""Seller reports.

One seller can account for a large share of all orders. To avoid skew, facts are aggregated per
seller before joining the seller dimension or applying a window function.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.dates import date_key, elapsed_seconds
from parcelstar.functions.measures import (
    days_between,
    exact_mean,
    late_flag,
    share_of,
    sum_or_zero,
)
from parcelstar.functions.parsing import lenient_amount, lenient_timestamp
from parcelstar.operators.dedup import first_non_null
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.ordered import Ordered
from parcelstar.plans.mart import Mart
from parcelstar.schemas import CUSTOMER, SELLER, UNKNOWN_STATE


def scorecard(mart: Mart) -> DataFrame:
    """Compute sales, delivery and state coverage metrics per seller, including inactive sellers."""
    metrics = (
        mart.with_party(mart.facts, CUSTOMER, CUSTOMER.state)
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_late_delivery_flag").alias("late_orders"),
            F.sum("total_price").alias("total_price"),
            F.count_distinct(F.nullif(CUSTOMER.state, F.lit(UNKNOWN_STATE))).alias(
                "states_served"
            ),
            share_of("is_late_delivery_flag").alias("late_rate"),
            exact_mean("seller_processing_hours").alias("avg_processing_hours"),
            date_key(F.max("purchase_date")).alias("last_purchase_date_key"),
        )
    )
    return (
        mart.members(SELLER, SELLER.state)
        .where("seller_id IS NOT NULL")
        .join(metrics, "seller_id", "left")
        .fillna(0, ["order_count", "late_orders", "total_price", "states_served"])
    )


def worst_per_state(mart: Mart, places: int = 10, min_orders: int = 10) -> DataFrame:
    """Return the top ``places`` sellers by late rate per state, with ``min_orders`` or more."""
    late_rates = (
        mart.facts.groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_late_delivery_flag").alias("late_orders"),
            share_of("is_late_delivery_flag").alias("late_rate"),
        )
        .where(f"order_count >= {min_orders} AND late_orders > 0")
    )
    # Spark applies the limit within each task before the shuffle, so the window input is small.
    rank_window = Window.partitionBy(SELLER.state).orderBy(
        F.desc("late_rate"), F.desc("order_count"), "seller_id"
    )
    return (
        mart.of_known_party(late_rates, SELLER, SELLER.state)
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= places)
        .select(
            SELLER.state,
            "position",
            "seller_id",
            "order_count",
            "late_orders",
            "late_rate",
        )
    )


def rolling_late_rate(mart: Mart, days: int = 28) -> DataFrame:
    """Compute the late rate over the trailing ``days`` days for each seller and delivery date."""
    daily_counts = (
        mart.facts.where("delivery_date IS NOT NULL")
        .groupBy("seller_id", "delivery_date")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if("is_late_delivery_flag").alias("late"),
        )
    )
    # After aggregation, each seller has at most one row per calendar day.
    window = (
        Window.partitionBy("seller_id")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(1 - days, 0)
    )
    delivery_count = F.sum("deliveries").over(window)
    late_count = F.sum("late").over(window)
    return mart.of_known_party(daily_counts, SELLER).select(
        "seller_id",
        "delivery_date",
        "deliveries",
        delivery_count.alias(f"deliveries_{days}d"),
        late_count.alias(f"late_{days}d"),
        (late_count / delivery_count).alias(f"late_rate_{days}d"),
    )


def shipping_limit_breaches(mart: Mart) -> DataFrame:
    """Count shipping deadline breaches per seller, and late deliveries with and without a breach.

    A consignment is one seller's part of an order. Its deadline is the earliest shipping limit
    among its line items.
    """
    consignments = (
        mart.items.where("seller_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(F.min(lenient_timestamp(F.col("shipping_limit_date"))).alias("deadline"))
        .where("deadline IS NOT NULL")
    )
    shipped_orders = mart.orders.where("carrier_at IS NOT NULL").select(
        "order_id",
        "carrier_at",
        late_flag(days_between("estimated_at", "delivered_at")).alias("late"),
    )
    is_breach = F.col("carrier_at") > F.col("deadline")
    seconds_overdue = F.when(
        is_breach, elapsed_seconds(F.col("deadline"), F.col("carrier_at"))
    )
    return (
        lookup_join(consignments, shipped_orders, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("consignments"),
            F.count_if(is_breach).alias("breaches"),
            F.count_if(F.col("late") & is_breach).alias("late_after_breach"),
            F.count_if(F.col("late") & ~is_breach).alias("late_without_breach"),
            (exact_mean(seconds_overdue) / 3600).alias("avg_hours_over"),
        )
    )


def credit_gap(mart: Mart) -> DataFrame:
    """Compare each seller's actual sales with its sales under first-seller attribution."""
    consignments = (
        mart.items.where("order_id IS NOT NULL")
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum(lenient_amount(F.col("price"))).alias("price"),
            F.min("src_seq").alias("src_seq"),
        )
        .withColumn("seller", F.col("seller_id"))
    )
    # Grouping sets compute order and seller totals in one pass. Order totals are attributed to
    # the first seller, so both are keyed by seller_id and can be combined without a join.
    totals = consignments.groupingSets(
        [["order_id"], ["seller"]], "order_id", "seller"
    ).agg(
        first_non_null("seller_id").alias("seller_id"),
        F.count("seller_id").alias("consignments"),
        F.sum("price").alias("price"),
    )
    is_order_total = F.isnotnull("order_id")
    own_orders = F.sum(F.when(~is_order_total, F.col("consignments")))
    own_price = F.sum(F.when(~is_order_total, F.col("price"))).cast("decimal(28,6)")
    credited_price = sum_or_zero(F.when(is_order_total, F.col("price"))).cast(
        "decimal(28,6)"
    )
    single_seller_orders = F.count_if(is_order_total & (F.col("consignments") == 1))
    return (
        totals.where("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(
            own_orders.alias("own_orders"),
            (own_orders - single_seller_orders).alias("shared_orders"),
            F.count_if(is_order_total).alias("credited_orders"),
            own_price.alias("own_price"),
            credited_price.alias("credited_price"),
            (credited_price - own_price).cast("decimal(28,6)").alias("price_gap"),
        )
    )


def revenue_concentration(mart: Mart) -> DataFrame:
    """Rank sellers by descending revenue, with cumulative revenue and its share of the total."""
    revenue = mart.facts.groupBy("seller_id").agg(
        sum_or_zero("total_price").alias("revenue")
    )
    ranking = Ordered.by(
        mart.of_known_party(revenue, SELLER), F.desc("revenue"), "seller_id"
    )
    total_revenue = ranking.rows.agg(F.sum("revenue").cast("double")).scalar()
    return (
        ranking.with_position("position")
        .with_running_total("running", "revenue")
        .rows.select(
            "position",
            "seller_id",
            "revenue",
            F.col("running").cast("decimal(20,2)").alias("cumulative_revenue"),
            F.try_divide(F.col("running").cast("double"), total_revenue).alias(
                "cumulative_share"
            ),
        )
    )
