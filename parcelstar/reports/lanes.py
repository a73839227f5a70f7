"""Delivery performance by geography: destination, state-to-state shipping lane and distance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.measures import HOURS_BLOCK, exact_mean, share_of, sum_or_zero
from parcelstar.geography.zips import with_distance
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.quantiles import compute_percentiles
from parcelstar.plans.mart import Mart
from parcelstar.schemas import CUSTOMER, HOURS_TYPE, PARTIES, SELLER
from parcelstar.sources.tables import materialize

LANE_COLUMNS = [SELLER.state, CUSTOMER.state]
PERCENTILES = (50, 90, 99)
UNKNOWN_BAND = -1

# The relative rank error of percentile_approx is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5000


def by_destination(mart: Mart) -> DataFrame:
    """Compute delivery time, late rate and freight per customer city, plus its state's late rate."""
    destination_columns = [CUSTOMER.state, CUSTOMER.city]
    city_metrics_df = (
        mart.with_party(
            mart.facts, CUSTOMER, *destination_columns, "customer_unique_id"
        )
        .groupBy(*destination_columns)
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_unique_id").alias("buyers"),
            F.count_if("is_late_delivery_flag").alias("late"),
            exact_mean("delivery_time_days").alias("avg_delivery_days"),
            exact_mean("total_freight_value").alias("avg_freight"),
        )
    )
    # Cities come from the zip lookup, so this window processes at most one row per zip prefix.
    state_window = Window.partitionBy(CUSTOMER.state)
    return city_metrics_df.select(
        *destination_columns,
        "order_count",
        "buyers",
        (F.col("late") / F.col("order_count")).alias("late_rate"),
        (
            F.sum("late").over(state_window) / F.sum("order_count").over(state_window)
        ).alias("state_late_rate"),
        "avg_delivery_days",
        "avg_freight",
    )


def lane_performance(mart: Mart) -> DataFrame:
    """Compute volume, late rate and exact delivery-time percentiles per state-to-state lane.

    Delivery times are whole days, so each lane is aggregated to a small histogram before ranking.
    """
    delivery_days = F.col("delivery_time_days")
    histogram_df = (
        _with_lane(mart)
        .groupBy(*LANE_COLUMNS, delivery_days)
        .agg(
            F.count("*").alias("orders"),
            F.count(delivery_days).alias("timed"),
            F.count_if("is_late_delivery_flag").alias("late"),
            F.sum("carrier_shipping_hours").alias("hours"),
            F.count("carrier_shipping_hours").alias("shipped"),
        )
    )
    lane_window = Window.partitionBy(*LANE_COLUMNS)
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("timed").over(lane_window.orderBy(delivery_days)),
            "of": F.sum("timed").over(lane_window),
        }
    )

    def build_percentile_expr(percent: int) -> Column:
        reaches_percentile = F.col("reached") * 100 >= F.col("of") * percent
        return F.min(F.when(reaches_percentile, delivery_days)).alias(
            f"p{percent}_days"
        )

    return cumulative_df.groupBy(*LANE_COLUMNS).agg(
        F.sum("orders").alias("order_count"),
        (F.sum("late") / F.sum("orders")).alias("late_rate"),
        sum_or_zero("timed").alias("timed_orders"),
        *map(build_percentile_expr, PERCENTILES),
        F.try_divide(F.sum("hours").cast("double"), F.sum("shipped")).alias(
            "avg_shipping_hours"
        ),
    )


def shipping_outliers(mart: Mart, spreads: int = 3) -> DataFrame:
    """Return shipments whose shipping time exceeds Q3 + ``spreads`` * IQR for their lane."""
    hours_col = "carrier_shipping_hours"
    shipments_df = materialize(
        _with_lane(mart)
        .where(F.isnotnull(hours_col))
        .select("order_id", *LANE_COLUMNS, hours_col),
        "shipments",
    )
    quartiles_df = compute_percentiles(
        shipments_df,
        LANE_COLUMNS,
        hours_col,
        {"q1_hours": 25, "q3_hours": 75},
        HOURS_BLOCK,
    )
    thresholds_df = quartiles_df.selectExpr(
        *LANE_COLUMNS,
        "q1_hours",
        "q3_hours",
        f"CAST(q3_hours + {spreads} * (q3_hours - q1_hours) AS decimal(12,2)) AS fence_hours",
    )
    return (
        lookup_join(
            shipments_df, materialize(thresholds_df, "fences"), LANE_COLUMNS, "inner"
        )
        .where(F.col(hours_col) > F.col("fence_hours"))
        .select(
            "order_id", *LANE_COLUMNS, hours_col, "q1_hours", "q3_hours", "fence_hours"
        )
    )


def freight_by_distance(mart: Mart, band_km: int = 250) -> DataFrame:
    """Compute freight, shipping time and late rate per distance band (-1 for unknown distance)."""
    distance_band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("int")
    return (
        with_distance(mart.facts, mart)
        .groupBy(F.coalesce(distance_band, F.lit(UNKNOWN_BAND)).alias("band_km"))
        .agg(
            F.count("*").alias("order_count"),
            share_of("is_late_delivery_flag").alias("late_rate"),
            F.avg("distance_km").alias("avg_km"),
            exact_mean("total_freight_value").alias("avg_freight"),
            exact_mean("carrier_shipping_hours").alias("avg_shipping_hours"),
        )
    )


def approximate_shipping_percentiles(mart: Mart) -> DataFrame:
    """Estimate shipping-time percentiles per customer state and overall with fixed-size sketches."""
    shipments_df = mart.facts.where("carrier_shipping_hours IS NOT NULL")
    fractions = [percent / 100 for percent in PERCENTILES]
    approx_percentiles = F.percentile_approx(
        "carrier_shipping_hours", fractions, PERCENTILE_ACCURACY
    )
    percentiles_df = (
        mart.with_party(shipments_df, CUSTOMER, CUSTOMER.state)
        .rollup(CUSTOMER.state)
        .agg(F.count("*").alias("order_count"), approx_percentiles.alias("at"))
    )
    return percentiles_df.select(
        F.when(F.isnull(CUSTOMER.state), "all").otherwise("state").alias("scope"),
        F.coalesce(CUSTOMER.state, F.lit("all")).alias(CUSTOMER.state),
        "order_count",
        *(
            F.col("at")[i].cast(HOURS_TYPE).alias(f"p{p}_hours")
            for i, p in enumerate(PERCENTILES)
        ),
    )


def _with_lane(mart: Mart) -> DataFrame:
    df = mart.facts
    for party in PARTIES:
        df = mart.with_party(df, party, party.state)
    return df
