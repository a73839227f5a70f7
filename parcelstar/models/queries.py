"""Model backtests over a directory of Parquet staging tables.

Each backtest trains on historical data, publishes the model, and scores the holdout set with the
published copy. Evaluation metrics are logged and published as a ``<model>_metrics`` table. Jobs
publish to ``warehouse`` if provided, otherwise to a scratch warehouse.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.dates import timestamp_literal
from parcelstar.models import attribution, delivery, demand, segments
from parcelstar.models.freight import FREIGHT_MODEL, line_features
from parcelstar.models.linear import compute_mae_with_baseline
from parcelstar.plans.mart import open_mart
from parcelstar.sources.tables import materialize
from parcelstar.sources.warehouse import Warehouse

TRAINING_CUTOFF = datetime(2019, 1, 1)
LAST_KNOWN_DAY = date(2019, 9, 1)

log = logging.getLogger(__name__)


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    max_allowed_days: int = delivery.MAX_ALLOWED_DAYS,
) -> DataFrame:
    """Predict the late delivery probability for each order purchased at or after ``cutoff``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    features_df = delivery.order_features(open_mart(spark, data_dir), max_allowed_days)
    orders_df = materialize(features_df, "order-features")
    purchased_before_cutoff = F.col("purchased_at") < timestamp_literal(cutoff)
    delivered_before_cutoff = F.col("delivered_at") < timestamp_literal(cutoff)

    load = warehouse.begin()
    delivery.train_late_risk(
        load, orders_df.where(purchased_before_cutoff & delivered_before_cutoff)
    )
    predictions_df = delivery.predict_late_risk(
        load.publish(), orders_df.where(~purchased_before_cutoff)
    )
    predictions_df = materialize(
        predictions_df.select("order_id", "was_late", "late_probability"), "late-risk"
    )
    _report_backtest_metrics(
        warehouse, "late_risk", delivery.compute_roc_auc(predictions_df)
    )
    return predictions_df


def delivery_days_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
    max_allowed_days: int = delivery.MAX_ALLOWED_DAYS,
) -> DataFrame:
    """Predict delivery days and a P90 delivery promise for each order purchased at or after ``cutoff``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    features_df = delivery.order_features(open_mart(spark, data_dir), max_allowed_days)
    orders_df = materialize(features_df, "order-features")
    cutoff_ts = timestamp_literal(cutoff)
    train_df = orders_df.where(
        F.isnotnull("actual_days") & (F.col("delivered_at") < cutoff_ts)
    )

    load = warehouse.begin()
    delivery.train_delivery_days(load, train_df)
    predictions_df = delivery.predict_delivery_days(
        load.publish(), orders_df.where(F.col("purchased_at") >= cutoff_ts)
    )
    on_time_rate = F.expr("avg(int(actual_days <= promised_days)) AS promises_kept")
    metrics_df = compute_mae_with_baseline(
        predictions_df, train_df, "actual_days", "predicted_days", on_time_rate
    )
    _report_backtest_metrics(warehouse, "delivery_days", metrics_df)
    return predictions_df.select(
        "order_id", "actual_days", "predicted_days", "promised_days"
    )


def freight_estimate(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the freight cost of each line item purchased at or after ``cutoff``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    items_df = materialize(line_features(open_mart(spark, data_dir)), "line-features")
    purchased_before_cutoff = F.col("purchased_at") < timestamp_literal(cutoff)
    train_df = items_df.where(purchased_before_cutoff & F.isnotnull("actual_freight"))

    load = warehouse.begin()
    FREIGHT_MODEL.train(load, train_df)
    predictions_df = FREIGHT_MODEL.predict(
        load.publish(), items_df.where(~purchased_before_cutoff), "predicted_freight"
    )
    metrics_df = compute_mae_with_baseline(
        predictions_df, train_df, "actual_freight", "predicted_freight"
    )
    _report_backtest_metrics(warehouse, "freight", metrics_df)
    return predictions_df.select("src_seq", "actual_freight", "predicted_freight")


def daily_order_forecast(
    spark: SparkSession, data_dir: str, last_known_date: date = LAST_KNOWN_DAY
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders per customer state after ``last_known_date``."""
    return demand.forecast_orders(
        demand.daily_orders(open_mart(spark, data_dir)), last_known_date
    )


def delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery days of each seller and destination prefix, adjusted for the other."""
    return attribution.attribute_delays(
        attribution.delivery_cells(open_mart(spark, data_dir))
    )


def seller_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Profile each active seller and assign it to one of five segments."""
    profiles_df = materialize(
        segments.seller_profiles(open_mart(spark, data_dir)), "seller-profiles"
    )
    load = (warehouse or Warehouse.scratch(spark)).begin()
    segments.train_segments(load, profiles_df)
    return segments.assign_segments(load.publish(), profiles_df)


def _report_backtest_metrics(
    warehouse: Warehouse, model_name: str, metrics_df: DataFrame
) -> None:
    load = warehouse.begin()
    stored_df = load.replace(f"{model_name}_metrics", metrics_df)
    load.publish()
    log.info("Backtest of %s: %s", model_name, stored_df.first().asDict())
