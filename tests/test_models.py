"""Tests for model accuracy on held-out data."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from parcelstar.models import demand, queries, segments, sql
from parcelstar.schemas import MILESTONES
from parcelstar.sources.tables import literal_table
from tests.building import collect_as_dict, rows_of, staging, write_parquet
from tests.comparing import assert_matches_sql, run_sql, to_tuples

PROFILE_SCHEMA = "order_count bigint, median_processing_hours double, late_rate double"


def query_scalar(query: str, data_dir: str) -> float:
    return to_tuples(run_sql(query, data_dir))[0][0]


def test_late_risk_ranks_late_orders_first(spark, sample_dir, warehouse):
    scored = queries.late_delivery_risk(spark, sample_dir, warehouse)
    assert_matches_sql(scored, sql.ACTUAL_LATENESS, sample_dir, ["late_probability"])
    labeled = scored.where("was_late IS NOT NULL").toPandas()
    late, on_time = (
        labeled.late_probability[labeled.was_late == x].to_numpy()
        for x in (True, False)
    )
    auc = (np.sign(late[:, None] - on_time).mean() + 1) / 2
    assert auc >= 0.70
    metrics = warehouse.current()["late_risk_metrics"].first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.001)


def test_delivery_days_forecast_beats_median_baseline_and_meets_coverage_target(
    spark, sample_dir, warehouse
):
    scored = queries.delivery_days_forecast(spark, sample_dir, warehouse)
    prediction_columns = ["predicted_days", "promised_days"]
    assert_matches_sql(scored, sql.ACTUAL_DELIVERY_DAYS, sample_dir, prediction_columns)
    labeled = scored.where("actual_days IS NOT NULL").toPandas()
    mae = (labeled.actual_days - labeled.predicted_days).abs().mean()
    baseline_mae = (
        (labeled.actual_days - query_scalar(sql.TRAINING_MEDIAN_DAYS, sample_dir))
        .abs()
        .mean()
    )
    coverage = (labeled.actual_days <= labeled.promised_days).mean()
    assert mae <= 0.85 * baseline_mae and 0.82 <= coverage <= 0.96
    metrics = warehouse.current()["delivery_days_metrics"].first()
    assert tuple(metrics) == pytest.approx((len(labeled), mae, baseline_mae, coverage))


def test_freight_estimates_beat_median_baseline(spark, sample_dir, warehouse):
    scored = queries.freight_estimate(spark, sample_dir, warehouse)
    assert_matches_sql(scored, sql.ACTUAL_FREIGHT, sample_dir, ["predicted_freight"])
    labeled = scored.where("actual_freight IS NOT NULL").toPandas().astype(float)
    mae = (labeled.actual_freight - labeled.predicted_freight).abs().mean()
    median = query_scalar(sql.TRAINING_MEDIAN_FREIGHT, sample_dir)
    assert mae <= 0.85 * (labeled.actual_freight - median).abs().mean()
    metrics = warehouse.current()["freight_metrics"].first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


@pytest.fixture(scope="module")
def without_outcomes(rough_dir, tmp_path_factory) -> str:
    """Copy the `rough_dir` tables, masking all post-purchase information for scored orders."""
    is_scored = "trim(order_purchase_timestamp) >= '2019'"
    outcome_columns = [
        "order_status",
        *(milestone.source for milestone in MILESTONES[1:4]),
    ]
    mask_exprs = ", ".join(
        f"IF({is_scored}, NULL, {name}) AS {name}" for name in outcome_columns
    )
    masking_queries = {
        "stg_orders": f"SELECT * REPLACE ({mask_exprs}) FROM stg_orders",
        "stg_order_items": f"""
            SELECT * REPLACE (NULL::VARCHAR AS shipping_limit_date,
                IF(src_seq IN (SELECT src_seq FROM ({sql.ACTUAL_FREIGHT})), '1', freight_value)
                    AS freight_value)
            FROM stg_order_items""",
    }
    output_dir = tmp_path_factory.mktemp("without-outcomes")
    for path in Path(rough_dir).glob("stg_*.parquet"):
        table = run_sql(masking_queries.get(path.stem, f"FROM {path.stem}"), rough_dir)
        pq.write_table(table, output_dir / path.name)
    return str(output_dir)


@pytest.mark.parametrize(
    ("model", "prediction", "is_sane"),
    [
        (
            queries.late_delivery_risk,
            "late_probability",
            "late_probability BETWEEN 0 AND 1",
        ),
        (
            queries.delivery_days_forecast,
            "promised_days",
            "predicted_days BETWEEN 0 AND promised_days",
        ),
        (
            queries.freight_estimate,
            "predicted_freight",
            "predicted_freight BETWEEN 0 AND 1e12",
        ),
    ],
    ids=["late risk", "delivery days", "freight"],
)
def test_predictions_have_no_target_leakage(
    spark, rough_dir, without_outcomes, model, prediction, is_sane
):
    scored = model(spark, rough_dir)
    predictions = collect_as_dict(scored, scored.columns[0], prediction)
    assert scored.where(is_sane).count() == len(predictions) > 0
    masked_predictions = collect_as_dict(
        model(spark, without_outcomes), scored.columns[0], prediction
    )
    assert masked_predictions == pytest.approx(predictions, rel=1e-6)


def test_order_forecast_covers_every_state_and_includes_actuals(spark, data_dir):
    forecast = queries.daily_order_forecast(spark, data_dir)
    assert_matches_sql(forecast, sql.ACTUAL_DAILY_ORDERS, data_dir, ["forecast_orders"])
    assert (
        forecast.where("forecast_orders BETWEEN 0 AND 1e6").count() == forecast.count()
    )


def test_order_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    daily = queries.daily_order_forecast(
        spark, str(Path(sample_dir).with_name("sf0.1"))
    ).toPandas()
    forecast_sse, baseline_sse = (
        ((daily.actual_orders - daily[name]) ** 2).sum()
        for name in ("forecast_orders", "baseline_orders")
    )
    assert forecast_sse <= 0.9 * baseline_sse


def test_order_forecast_trains_on_full_history_and_ignores_data_after_cutoff(spark):
    cutoff = date(2019, 9, 1)

    def forecast_next_day(*periods: tuple[str, range, int]) -> dict[str, float]:
        rows = [
            (state, cutoff + timedelta(day), n)
            for state, days, n in periods
            for day in days
        ]
        daily = literal_table(
            spark, rows, "customer_state string, full_date date, orders bigint"
        )
        forecast = demand.forecast_orders(daily, cutoff).where(
            "full_date = DATE '2019-09-02'"
        )
        return collect_as_dict(forecast, "customer_state", "forecast_orders")

    steady_period = ("AA", range(-20, 1), 10)
    assert forecast_next_day(steady_period) == pytest.approx({"AA": 10})
    future_periods = [("AA", range(1, 9), 500), ("BB", range(1, 9), 5)]
    assert forecast_next_day(steady_period, *future_periods) == pytest.approx(
        {"AA": 10}, rel=1e-12
    )
    low_volume, high_volume = (
        forecast_next_day(steady_period, ("BB", range(-900, -200), n)) for n in (5, 50)
    )
    assert low_volume["BB"] > 0 and low_volume["AA"] != pytest.approx(high_volume["AA"])


def test_freight_model_trains_on_free_shipping_and_high_price_items(spark, tmp_path):
    orders = [{}, {"order_id": "scored", "order_purchase_timestamp": "2019-02-01"}]
    train_items = [{"freight_value": "0"}, {"price": "200000", "freight_value": "90"}]
    test_items = [
        item | {"order_id": "scored", "product_id": "new"} for item in train_items
    ]
    input_dir = write_parquet(
        tmp_path, staging(spark, orders=orders, order_items=train_items + test_items)
    )
    estimates = queries.freight_estimate(spark, input_dir)
    predictions = collect_as_dict(estimates, "actual_freight", "predicted_freight")
    assert predictions == pytest.approx({0: 0, 90: 90}, abs=0.1)


def test_delay_effects_match_closed_form_ridge_solution(spark, data_dir):
    deliveries = to_tuples(run_sql(sql.TIMED_DELIVERIES, data_dir))
    members = sorted(
        {m for s, d, _ in deliveries for m in (("seller", s), ("destination", d))}
    )
    column_index = {member: n for n, member in enumerate(members)}
    design = np.zeros((len(deliveries), len(members)))
    for row, (seller, destination, _) in enumerate(deliveries):
        design[
            row,
            [column_index["seller", seller], column_index["destination", destination]],
        ] = 1
    days = np.array([days for *_, days in deliveries])
    normal_matrix = design.T @ design + 10 * np.eye(len(members))
    adjusted_days = days.mean() + np.linalg.solve(
        normal_matrix, design.T @ (days - days.mean())
    )

    result = queries.delay_attribution(spark, data_dir)
    assert_matches_sql(result, sql.RAW_DELIVERY_DAYS, data_dir, ["adjusted_days"])
    actual = {(row.factor, row.member): row.adjusted_days for row in result.collect()}
    assert actual == pytest.approx(dict(zip(members, adjusted_days)), abs=1e-8)


def test_five_segments_explain_most_of_the_variance(spark, sample_dir, warehouse):
    result = queries.seller_segments(spark, sample_dir, warehouse)
    assert_matches_sql(result, sql.SELLER_PROFILES, sample_dir, ["segment"])
    sellers = result.toPandas()
    features = sellers[["median_processing_hours", "late_rate"]].assign(
        n=np.log(sellers.order_count)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((features - features.groupby(sellers.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(sellers.segment) == {1, 2, 3, 4, 5}
    assert within_cluster_sse <= 0.45 * (features**2).sum().sum()

    _, *profile, segment = result.first()
    new_seller = literal_table(spark, [profile], PROFILE_SCHEMA)
    assert (
        segments.assign_segments(warehouse.current(), new_seller).first().segment
        == segment
    )


def test_seller_profiles_match_sql_on_dirty_data(spark, rough_dir):
    result = queries.seller_segments(spark, rough_dir)
    assert_matches_sql(result, sql.SELLER_PROFILES, rough_dir, ["segment"])


@pytest.mark.parametrize("sellers", [0, 1, 4])
def test_fewer_distinct_sellers_than_segments(spark, warehouse, sellers):
    rows = [(5 + n % 2, 48.0, 0.0) for n in range(sellers)]
    profiles = literal_table(spark, rows, PROFILE_SCHEMA)
    load = warehouse.begin()
    segments.train_segments(load, profiles)
    assigned = segments.assign_segments(load, profiles)
    assert rows_of(assigned) == sorted((*row, row[0] - 4) for row in rows)


def test_late_risk_scores_orders_without_training_data(spark, rough_dir):
    scored = queries.late_delivery_risk(spark, rough_dir, cutoff=datetime(1678, 1, 1))
    assert set(collect_as_dict(scored, "order_id", "late_probability").values()) == {
        0.5
    }
