"""Tests for physical plan properties that results on small tables would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from parcelstar.functions.dates import utc_now
from parcelstar.geography import zips
from parcelstar.incremental.runs import DEFAULT_CUTOFFS, build_runs
from parcelstar.operators.ordered import Ordered
from parcelstar.plans import fact, star
from parcelstar.plans.mart import open_mart
from parcelstar.reports import buyers, delivery, lanes, products, sellers
from parcelstar.schemas import FACT
from parcelstar.sources.tables import literal_table
from tests.building import get_executed_plan, rows_of, settings, staging


@pytest.fixture
def mart(spark, rough_dir):
    """Yield a mart with automatic broadcast joins disabled to simulate large tables."""
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, large_table_settings):
        yield open_mart(spark, rough_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[+:]- Exchange ", plan))


def test_facts_shuffle_orders_and_items_once_each(mart):
    assert count_shuffles(get_executed_plan(mart.facts)) == 2


def test_unused_columns_are_pruned_from_scan(mart):
    plan = get_executed_plan(mart.facts.select("seller_id", "is_late_delivery_flag"))
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) == {
        "src_seq",
        "order_id",
        "seller_id",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    }


def test_run_filter_is_pushed_down_to_scan(mart):
    plan = get_executed_plan(build_runs(DEFAULT_CUTOFFS)[1].rows_of(mart.items))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(load_t.*LessThan\(load_t", plan
    )


def test_build_fact_broadcasts_only_the_calendar_and_reuses_it(mart, warehouse):
    dimensions = star.publish_dimensions(warehouse, mart.tables)
    plan = get_executed_plan(fact.build_fact(mart.tables, dimensions, utc_now()))
    assert plan.count("BroadcastHashJoin") == 5
    assert len(re.findall(r"[+:]- BroadcastExchange ", plan)) == 1


def test_exact_medians_scan_their_input_once(mart):
    assert get_executed_plan(zips.centroids(mart.geolocation)).count("FileScan") == 1
    assert (
        get_executed_plan(delivery.stage_times_by_weekday(mart)).count("FileScan") == 2
    )


def test_reading_an_upserted_table_does_not_shuffle_its_base(spark, warehouse):
    load = warehouse.begin()
    load.replace("numbers", spark.range(100_000).selectExpr("id", "id AS value"))
    load.upsert(
        "numbers", literal_table(spark, [(7, 0)], "id bigint, value bigint"), ["id"]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert count_shuffles(get_executed_plan(load["numbers"])) == 0


def test_base_is_not_shuffled_after_many_equal_sized_upserts(spark, warehouse):
    load = warehouse.begin()
    for batch_id in range(40):
        batch = spark.range(
            batch_id * 1000 - 10, batch_id * 1000 + 1000, numPartitions=1
        )
        load.upsert(
            "numbers", batch.selectExpr("id", "sha(string(id)) AS value"), ["id"]
        )
    base_path, *_ = load.locations("numbers")
    assert (
        load["numbers"].count() == 40_010
        and spark.read.parquet(base_path).count() > 30_000
    )
    plan = get_executed_plan(load["numbers"])
    assert re.search(
        r"BroadcastHashJoin .*LeftAnti.*\n.*ColumnarToRow\n.*FileScan", plan
    )

    # The only shuffle runs after every data directory has been filtered by the batch's keys.
    plan = get_executed_plan(
        load.rows_matching("numbers", spark.range(5, numPartitions=1), "id")
    )
    assert count_shuffles(plan) == 1 and plan.index("- Exchange") < plan.index(
        "BroadcastHashJoin"
    )


def test_month_filter_prunes_partitions_after_upserts(spark, warehouse):
    days = ["2018-05-31", "2018-06-01", None]
    orders = [{"order_id": str(day), "order_purchase_timestamp": day} for day in days]
    tables = staging(spark, orders=orders, order_items=orders)
    load = warehouse.begin()
    star.write_dimensions(load, tables)
    star.write_fact(load, tables, by_month=True)
    for status in ("a", "b", "c"):
        updates_df = load[FACT.name].withColumn("order_status", F.lit(status))
        load.upsert(FACT.name, updates_df, ["order_id"])
    published_df = warehouse.release(load.publish().number)[FACT.name]
    months = rows_of(published_df, "purchase_month", "order_status")
    assert months == [(None, "c"), (201805, "c"), (201806, "c")]
    plan = get_executed_plan(published_df.where("purchase_month = 201806"))
    assert re.search(r"PartitionFilters: \[.*201806", plan)


def test_chained_lag_and_lead_share_one_shuffle_with_one_task_per_partition(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ordered = Ordered.by(spark.range(8000), "id").with_previous(
            "before", F.col("id")
        )
        df = ordered.where("before % 2 = 0").with_next("after", F.col("id")).rows
        assert count_shuffles(get_executed_plan(df)) == 1
        rows = df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows}) == 8


@pytest.mark.parametrize(
    "report",
    [
        delivery.open_backlog,
        lanes.shipping_outliers,
        sellers.revenue_concentration,
        buyers.repurchase_after_delivery,
        zips.nearest_mapped_prefixes,
        pytest.param(
            lambda mart: products.ordered_together(mart.items), id="ordered_together"
        ),
    ],
)
def test_reports_avoid_cross_joins_and_single_partition_windows(mart, report):
    plan = get_executed_plan(report(mart))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Window .*\n(.*(Sort|Shuffle).*\n)*.*SinglePartition", plan)


def test_worst_sellers_applies_window_group_limit_before_shuffle(mart):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(sellers.worst_per_state(mart))
    )
