"""Delivery performance over time: periods, weekdays, the order funnel and the open backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.dates import calendar_attributes
from parcelstar.functions.measures import HOURS_BLOCK, days_between, sum_or_zero
from parcelstar.functions.text import ABANDONED_STATUSES, is_abandoned, normalize_status
from parcelstar.operators.quantiles import compute_medians
from parcelstar.operators.shaping import unpivot_groups
from parcelstar.plans.mart import Mart

# Maps each stage to its (duration column, start date column).
STAGES = {
    "approval": ("time_to_approve_hours", "purchase_date"),
    "processing": ("seller_processing_hours", "approved_date"),
    "shipping": ("carrier_shipping_hours", "carrier_date"),
}

# Date format pattern for the period label at each grain.
PERIOD_FORMATS = {"month": "yyyy-MM", "quarter": "yyyy-'Q'Q", "year": "yyyy"}


def calendar_rollup(mart: Mart) -> DataFrame:
    """Roll up orders, amounts and delivery metrics by purchase month, quarter, year and overall.

    Facts are pre-aggregated by day, so only the daily totals are expanded to the four grains.
    """
    daily_df = (
        mart.facts.groupBy("purchase_date")
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_late_delivery_flag").alias("late"),
            F.sum("item_count").alias("items"),
            F.sum("total_price").alias("price"),
            F.sum("total_freight_value").alias("freight"),
            F.sum("delivery_time_days").alias("days"),
            F.count("delivery_time_days").alias("timed"),
        )
        .where("purchase_date IS NOT NULL")
    )
    # An all-null row leaves the sums unchanged but guarantees a grand total row for empty input.
    daily_df = daily_df.unionByName(
        mart.spark.range(1).drop("id"), allowMissingColumns=True
    )
    periods = {
        grain: {"period": F.date_format("purchase_date", pattern)}
        for grain, pattern in PERIOD_FORMATS.items()
    }
    return (
        daily_df.select(
            "*", unpivot_groups("grain", periods | {"all": {"period": F.lit("all")}})
        )
        .where("period IS NOT NULL")
        .groupBy("period", "grain")
        .agg(
            sum_or_zero("orders").alias("order_count"),
            sum_or_zero("late").alias("late_orders"),
            F.try_divide(F.sum("late"), F.sum("orders")).alias("late_rate"),
            sum_or_zero("items").alias("item_count"),
            sum_or_zero("price").cast("decimal(20,2)").alias("total_price"),
            sum_or_zero("freight").cast("decimal(20,2)").alias("total_freight_value"),
            F.try_divide(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"),
        )
    )


def stage_times_by_weekday(mart: Mart) -> DataFrame:
    """Compute each stage's mean and exact median duration in hours by starting weekday."""
    stage_columns = {
        stage: {"hours": F.col(hours_col), "day": F.col(date_col)}
        for stage, (hours_col, date_col) in STAGES.items()
    }
    # Map each date to the same weekday in a fixed reference week to group by day of week.
    reference_date = F.date_add(F.lit("2001-01-01").cast("date"), F.weekday("day"))
    durations_df = mart.facts.select(unpivot_groups("stage", stage_columns)).withColumn(
        "day", reference_date
    )
    date_attributes = calendar_attributes("day")
    return compute_medians(durations_df, ["stage", "day"], "hours", HOURS_BLOCK).select(
        "stage",
        date_attributes["day_of_week"].cast("smallint").alias("day_of_week"),
        date_attributes["day_name"].alias("day_name"),
        date_attributes["is_weekend"].alias("is_weekend"),
        F.col("value_count").alias("order_count"),
        F.col("value_mean").alias("avg_hours"),
        F.col("median").alias("median_hours"),
    )


def estimate_error_histogram(mart: Mart) -> DataFrame:
    """Build a histogram of actual minus estimated delivery date, in days, per purchase year."""
    errors_df = mart.orders.select(
        F.year("purchased_at").alias("purchase_year"),
        days_between("estimated_at", "delivered_at").alias("difference_days"),
    ).dropna()
    year_window = Window.partitionBy("purchase_year")
    year_total = F.sum("order_count").over(year_window)
    running_total = F.sum("order_count").over(year_window.orderBy("difference_days"))
    return (
        errors_df.groupBy("purchase_year", "difference_days")
        .agg(F.count("*").alias("order_count"))
        .withColumns(
            {
                "share": F.col("order_count") / year_total,
                "cumulative_share": running_total / year_total,
            }
        )
    )


def order_funnel(mart: Mart) -> DataFrame:
    """Count the orders that reached each funnel stage, and those abandoned, by purchase month."""
    orders_with_items_df = (
        mart.items.select("order_id").distinct().withColumn("has_items", F.lit(True))
    )
    status = normalize_status("order_status")
    return (
        mart.orders.where("purchased_at IS NOT NULL")
        .join(orders_with_items_df, "order_id", "left")
        .groupBy(F.trunc(F.to_date("purchased_at"), "month").alias("purchase_month"))
        .agg(
            F.count("*").alias("purchased"),
            F.count("has_items").alias("with_items"),
            F.count("approved_at").alias("approved"),
            F.count("carrier_at").alias("shipped"),
            F.count("delivered_at").alias("delivered"),
            *(F.count_if(status == name).alias(name) for name in ABANDONED_STATUSES),
        )
    )


def open_backlog(mart: Mart) -> DataFrame:
    """Count open, in-transit and overdue orders at the end of each calendar day.

    Each order emits a +1 delta on the day it enters a state and a -1 on the day it is delivered.
    A running total of the deltas gives the backlog without a range join of orders to dates.
    """
    purchase_date = F.to_date("purchased_at")
    start_dates = {
        "open_orders": purchase_date,
        "with_carrier": F.to_date("carrier_at"),
        "overdue": F.date_add(F.to_date("estimated_at"), 1),
    }
    calendar_start = F.lit(mart.calendar.first)
    intervals_df = (
        mart.orders.where(F.isnotnull("purchased_at") & ~is_abandoned("order_status"))
        .select(
            "*",
            unpivot_groups(
                "state", {state: {"start": day} for state, day in start_dates.items()}
            ),
        )
        .where("start IS NOT NULL")
        .select(
            "state",
            F.greatest("start", purchase_date, calendar_start).alias("start"),
            F.to_date("delivered_at").alias("stop"),
        )
        .where("stop IS NULL OR stop > start")
    )
    deltas_df = intervals_df.selectExpr(
        "state", "stack(2, start, 1, stop, -1) AS (full_date, step)"
    )
    date_spine_df = mart.calendar.days(mart.spark).select(
        F.explode(F.lit(list(start_dates))).alias("state"),
        "full_date",
        F.lit(0).alias("step"),
    )
    cumulative_window = Window.partitionBy("state").orderBy("full_date")
    return (
        deltas_df.where(mart.calendar.covers(F.col("full_date")))
        .unionByName(date_spine_df)
        .groupBy("state", "full_date")
        .agg(F.sum("step").alias("step"))
        .withColumn("orders", F.sum("step").over(cumulative_window))
        .groupBy("full_date")
        .agg(
            *(
                F.max(F.when(F.col("state") == state, F.col("orders"))).alias(state)
                for state in start_dates
            )
        )
    )
