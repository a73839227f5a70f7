"""Predict an order's delivery time and late-delivery risk at the time of purchase.

Features use only the customer and seller, their locations, the purchase time and the promised date.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.measures import days_between, null_if_negative
from parcelstar.geography.zips import with_distance
from parcelstar.models.linear import EffectsRegression, LinearScore
from parcelstar.plans.fact import order_totals
from parcelstar.plans.mart import Mart
from parcelstar.schemas import CUSTOMER
from parcelstar.sources.tables import TableProvider, literal_table
from parcelstar.sources.warehouse import Load

DISTANCE_TERMS = (
    "distance_km IS NULL",
    "sqrt(distance_km)",
    "log1p(distance_km / 300)",
)

# Promised dates before the purchase, or over 90 days after it, are treated as data entry errors.
MAX_ALLOWED_DAYS = 90

_PROMISE_TERMS = ("allowed_days IS NULL", "log1p(allowed_days)")

DELIVERY_DAYS_MODEL = EffectsRegression(
    "delivery_days",
    target="actual_days",
    terms=(
        *DISTANCE_TERMS,
        *_PROMISE_TERMS,
        "hour(purchased_at)",
        *(f"weekday(purchased_at) = {day}" for day in range(1, 7)),
        *(f"month(purchased_at) = {month}" for month in range(2, 13)),
    ),
    groups={CUSTOMER.state: 3, "seller_id": 5},
)

PROMISE_WEIGHTS_TABLE = "delivery_promise_weights"
RISK_WEIGHTS_TABLE = "late_risk_weights"


def order_features(mart: Mart, max_allowed_days: int = MAX_ALLOWED_DAYS) -> DataFrame:
    """Build purchase-time features and delivery outcomes for each order that has items.

    The promised lead time, ``allowed_days``, is clamped between 0 and ``max_allowed_days``.
    """
    lead_days = days_between("purchased_at", "estimated_at")
    clamped_days = F.when(lead_days < 0, 0).when(
        lead_days > max_allowed_days, max_allowed_days
    )
    orders = mart.orders.join(order_totals(mart.items), "order_id")
    return with_distance(orders, mart, CUSTOMER.state).select(
        "order_id",
        "seller_id",
        CUSTOMER.state,
        "distance_km",
        "purchased_at",
        clamped_days.otherwise(lead_days).alias("allowed_days"),
        "delivered_at",
        null_if_negative(days_between("purchased_at", "delivered_at")).alias(
            "actual_days"
        ),
        (days_between("estimated_at", "delivered_at") > 0).alias("was_late"),
    )


def train_delivery_days(
    load: Load, delivered_df: DataFrame, on_time_rate: float = 0.9
) -> None:
    """Learn delivery days, and the margin on them that ``kept_share`` of past orders stayed in."""
    DELIVERY_DAYS_MODEL.train(load, delivered_df)
    overrun_ratio = F.expr("actual_days / (predicted_days + 1)")
    predictions_df = DELIVERY_DAYS_MODEL.predict(load, delivered_df, "predicted_days")
    margin = predictions_df.agg(
        F.percentile_approx(overrun_ratio, on_time_rate)
    ).first()[0]
    LinearScore({"predicted_days + 1": margin or 1.0}).save(load, PROMISE_WEIGHTS_TABLE)


def predict_delivery_days(model: TableProvider, orders: DataFrame) -> DataFrame:
    """Add ``predicted_days`` and the more conservative ``promised_days``."""
    promised_days = F.greatest(
        "predicted_days", LinearScore.read(model, PROMISE_WEIGHTS_TABLE).value()
    )
    return DELIVERY_DAYS_MODEL.predict(model, orders, "predicted_days").withColumn(
        "promised_days", promised_days
    )


def train_late_risk(load: Load, delivered_df: DataFrame) -> None:
    """Learn delivery days, then the odds of lateness given those days and the days allowed."""
    DELIVERY_DAYS_MODEL.train(load, delivered_df.where("actual_days IS NOT NULL"))
    predictions_df = DELIVERY_DAYS_MODEL.predict(
        load, delivered_df.where("was_late IS NOT NULL"), "predicted_days"
    )
    terms = ("log1p(predicted_days)", *_PROMISE_TERMS)
    LinearScore.log_odds(predictions_df, terms, F.col("was_late")).save(
        load, RISK_WEIGHTS_TABLE
    )


def predict_late_risk(model: TableProvider, orders: DataFrame) -> DataFrame:
    """Add ``late_probability``."""
    probability = 1 / (1 + F.exp(-LinearScore.read(model, RISK_WEIGHTS_TABLE).value()))
    return DELIVERY_DAYS_MODEL.predict(model, orders, "predicted_days").withColumn(
        "late_probability", probability
    )


def compute_roc_auc(scored_df: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, which is null unless both classes are present."""
    labelled_df = scored_df.where("was_late IS NOT NULL").withColumn(
        "label", F.expr("double(was_late)")
    )
    n_rows, n_late = labelled_df.agg(F.count("*"), F.count_if("was_late")).first()
    auc = None
    if 0 < n_late < n_rows:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="late_probability"
        ).evaluate(labelled_df)
    return literal_table(
        scored_df.sparkSession,
        [(n_rows, auc)],
        "rows_evaluated bigint, area_under_roc double",
    )
