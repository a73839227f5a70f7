"""Daily order forecasts by customer state, for carrier capacity planning."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.plans.mart import Mart
from parcelstar.schemas import CUSTOMER
from parcelstar.sources.tables import materialize


def daily_orders(mart: Mart) -> DataFrame:
    """Count ``orders`` per customer state and purchase date (``full_date``)."""
    return (
        mart.with_party(
            mart.facts.where("purchase_date IS NOT NULL"), CUSTOMER, CUSTOMER.state
        )
        .groupBy(CUSTOMER.state, F.col("purchase_date").alias("full_date"))
        .agg(F.count("*").alias("orders"))
    )


def forecast_orders(
    daily_df: DataFrame,
    last_known_date: date,
    weeks_ahead: int = 4,
    half_life_days: float = 91,
) -> DataFrame:
    """Forecast daily orders after ``last_known_date``, with actuals and a seasonal naive baseline.

    Per-state series are too noisy to model individually, so the forecast is top-down: trend and
    weekly seasonality are fitted on the total across states, then allocated by each state's share.
    All days since the first order are used, with weights that halve every ``half_life_days``. The
    baseline repeats the last known week.
    """
    daily_df = materialize(daily_df, "daily-orders")
    history_df = daily_df.withColumn(
        "age", F.datediff(F.lit(last_known_date), "full_date")
    ).where("age >= 0")
    totals = dict(history_df.groupBy("age").sum("orders").collect())
    orders_by_age = np.array(
        [totals.get(age, 0) for age in range(max(totals, default=0) + 1)]
    )
    weights = 0.5 ** (np.arange(len(orders_by_age)) / half_life_days)
    forecast_rates = _forecast_seasonal_trend(
        orders_by_age, weights, 7 * weeks_ahead
    ) / (weights @ orders_by_age or 1)

    forecast_df = (
        history_df.groupBy(CUSTOMER.state)
        .agg(
            F.sum(F.col("orders") * F.pow(0.5, F.col("age") / half_life_days)).alias(
                "recent"
            )
        )
        .select(
            "*", F.posexplode(F.lit(forecast_rates.tolist())).alias("ahead", "rate")
        )
        .select(
            CUSTOMER.state,
            F.date_add(F.lit(last_known_date), F.col("ahead") + 1).alias("full_date"),
            F.date_add(F.lit(last_known_date), F.col("ahead") % 7 - 6).alias(
                "baseline_date"
            ),
            (F.col("recent") * F.col("rate")).alias("forecast_orders"),
        )
    )
    for date_col, count_col in (
        ("full_date", "actual_orders"),
        ("baseline_date", "baseline_orders"),
    ):
        forecast_df = forecast_df.join(
            daily_df.toDF(CUSTOMER.state, date_col, count_col),
            [CUSTOMER.state, date_col],
            "left",
        )
    return forecast_df.fillna(0).select(
        CUSTOMER.state,
        "full_date",
        "actual_orders",
        "baseline_orders",
        "forecast_orders",
    )


def _forecast_seasonal_trend(
    orders_by_age: np.ndarray, weights: np.ndarray, days_ahead: int
) -> np.ndarray:
    """Extrapolate a linear trend times weekday factors. The trend is flat with under 14 days of data."""
    past_days = -np.arange(len(orders_by_age))
    future_days = np.arange(1, days_ahead + 1)
    order_sums, weight_sums = (
        np.bincount(past_days % 7, values, 7)
        for values in (weights * orders_by_age, weights)
    )
    weekday_factors = np.divide(
        order_sums,
        weight_sums,
        out=np.full(7, order_sums.sum() / weight_sums.sum()),
        where=weight_sums > 0,
    )
    num_terms = 2 if len(orders_by_age) >= 14 else 1

    def build_design_matrix(days: np.ndarray) -> np.ndarray:
        return np.vander(days, num_terms) * weekday_factors[days % 7, None]

    sqrt_weights = np.sqrt(weights)
    coefficients, *_ = np.linalg.lstsq(
        build_design_matrix(past_days) * sqrt_weights[:, None],
        orders_by_age * sqrt_weights,
        rcond=None,
    )
    return (build_design_matrix(future_days) @ coefficients).clip(min=0)
