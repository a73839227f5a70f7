from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from parcelstar.schemas import FACT, FEEDS, ORDER_ITEMS
from parcelstar.sources.warehouse import Load
from parcelstar.streaming import facts, handovers, ingest, monitors, overdue
from parcelstar.streaming.backfill import backfill, run_available_now
from tests.building import rows_of, settings, make_staging_table, staging


class StreamInputFolder:
    """Input directory that backs a Parquet streaming source for one feed."""

    def __init__(self, spark, folder, feed):
        self.spark = spark
        self.folder = folder / feed
        self.feed = feed
        self.folder.mkdir()
        self.stream = spark.readStream.schema(FEEDS[feed].table.ddl).parquet(
            str(self.folder)
        )

    def deliver(self, *rows):
        batch_df = make_staging_table(self.spark, self.feed, *rows)
        batch_df.coalesce(1).write.mode("append").parquet(str(self.folder))


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def orders(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path, "orders")


@pytest.fixture
def items(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path, "order_items")


def loaded(month: int, day: int, **values) -> dict:
    return {"load_timestamp": datetime(2018, month, day), **values}


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    items, warehouse, monkeypatch, published
):
    job = facts.maintain_order_totals(items.stream, warehouse)
    original_publish = Load.publish

    def failing_publish(load):
        if published:
            original_publish(load)
        raise ConnectionError("lost the cluster")

    items.deliver({"src_seq": 5, "price": "0.004"})
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Load, "publish", failing_publish)
        run_available_now(job)
    items.deliver({"src_seq": 2, "price": "0.004", "seller_id": "earlier"})
    run_available_now(job)
    totals_df = warehouse.current()[facts.ORDER_TOTALS]
    assert rows_of(totals_df, "item_count", "total_price", "seller_id") == [
        (2, Decimal("0.01"), "earlier")
    ]


def test_repeated_backfill_processes_only_new_rows(spark, warehouse):
    rows = [loaded(1, 1), loaded(6, 1), loaded(6, 2)]
    cutoffs = [datetime(2018, 3, 1)]
    for row_count in (2, 2, 3, 3):
        history_df = make_staging_table(spark, "order_items", *rows[:row_count])
        release = backfill(
            facts.maintain_order_totals, [history_df], warehouse, cutoffs
        )
        assert rows_of(release[facts.ORDER_TOTALS], "item_count") == [(row_count,)]


def test_ingest_reads_each_file_once_and_fails_on_header_mismatch(warehouse, tmp_path):
    header = ",".join(ORDER_ITEMS.table.columns)
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    job = ingest.ingest_extracts(str(input_dir), ORDER_ITEMS, warehouse)
    for src_seq in (1, 2):
        line = f'{src_seq}, o1,01,"p,""1""",N/A,,"",a\\,2018-05-15 03:00:00'
        (input_dir / f"{src_seq}.csv").write_text(f"{header}\n{line}\n")
        run_available_now(job)
    values = (" o1", "01", 'p,"1"', None, None, None, "a\\", datetime(2018, 5, 15, 3))
    assert rows_of(warehouse.current()["stg_order_items"]) == [
        (1, *values),
        (2, *values),
    ]

    (input_dir / "3.csv").write_text(f"{header.replace('price', 'cost')}\n{line}\n")
    with pytest.raises(StreamingQueryException):
        run_available_now(job)
    assert warehouse.current()["stg_order_items"].count() == 2


def test_order_messages_are_deduplicated_and_emitted_on_first_arrival(
    orders, warehouse
):
    job = ingest.deduplicate_orders(orders.stream, warehouse)
    orders.deliver({}, {}, {"order_status": None})
    run_available_now(job)
    assert warehouse.current()[ingest.ORDER_MESSAGES].count() == 2
    orders.deliver(loaded(12, 31), {"order_status": None}, {"order_status": ""})
    run_available_now(job)
    messages_df = warehouse.current()[ingest.ORDER_MESSAGES]
    assert rows_of(messages_df, "order_status") == [(None,), ("",), ("delivered",)]


def test_fact_upsert_ignores_stale_and_duplicate_messages(spark, warehouse):
    def upsert_and_get_row(*messages):
        load = warehouse.begin()
        facts.upsert_messages(load, make_staging_table(spark, "orders", *messages))
        (row,) = load.publish()[FACT.name].collect()
        return row

    facts.prepare_fact_stream(staging(spark), warehouse)
    first = upsert_and_get_row(
        {"src_seq": 5, "order_status": "shipped"}, {"order_id": "no items"}
    )
    assert list(first.asDict()) == FACT.columns
    assert (
        upsert_and_get_row({"src_seq": 5, "order_status": "shipped"}, {"src_seq": 4})
        == first
    )
    newer = upsert_and_get_row({"src_seq": 6})
    assert (newer.order_status, newer.order_delivery_key) == (
        "delivered",
        first.order_delivery_key,
    )


def test_breach_join_matches_within_sixty_days_and_evicts_expired_rows(
    items, orders, warehouse
):
    job = handovers.report_breaches(items.stream, orders.stream, warehouse)
    missed_limit = {"shipping_limit_date": "2018-05-09 10:29:59"}
    items.deliver(
        loaded(1, 1, src_seq=1, **missed_limit), loaded(1, 2, src_seq=2, **missed_limit)
    )
    run_available_now(job)
    items.deliver(
        loaded(3, 3, src_seq=3, shipping_limit_date="2018-05-09 10:30:00"),
        loaded(5, 2, src_seq=4, **missed_limit),
        loaded(5, 3, src_seq=5, **missed_limit),
    )
    orders.deliver(loaded(3, 3, src_seq=10, order_id="another"))
    run_available_now(job)
    orders.deliver(loaded(3, 3, src_seq=11), loaded(12, 1, src_seq=12))
    items.deliver(loaded(12, 1, src_seq=6, **missed_limit))
    run_available_now(job)

    release = warehouse.current()
    pairs = rows_of(release[handovers.BREACHES_TABLE], "item_seq", "order_seq")
    assert pairs == [(2, 11), (4, 11), (6, 12)]
    assert rows_of(release[handovers.RECENT_EVENTS_TABLE], "src_seq") == [(6,), (12,)]


def test_breach_join_avoids_cartesian_product_on_skewed_key(spark, warehouse):
    # One order has 200,000 handovers, then 200,000 shipping limits, all on the same day.
    # The two ranges overlap by 50 timestamps.
    def make_skewed_df(feed, column, offset):
        interval_sql = f"make_interval(0, 0, 0, 0, 0, 0, (src_seq + {offset}) / 10)"
        timestamp = F.expr(f"string(TIMESTAMP_NTZ '2018-05-09' + {interval_sql})")
        src_seq = F.expr("explode(sequence(0L, 199999))")
        return (
            make_staging_table(spark, feed, {})
            .withColumn("src_seq", src_seq)
            .withColumn(column, timestamp)
        )

    items_df = make_skewed_df("order_items", "shipping_limit_date", 199_950)
    orders_df = make_skewed_df("orders", "order_delivered_carrier_date", 0)
    release = backfill(
        handovers.report_breaches, [items_df, orders_df], warehouse, cutoffs=()
    )
    expected = [
        (item, order) for item in range(50) for order in range(199_951 + item, 200_000)
    ]
    assert (
        rows_of(release[handovers.BREACHES_TABLE], "item_seq", "order_seq") == expected
    )


def test_overdue_alerts_fire_as_load_time_advances_and_are_never_retracted(
    orders, warehouse
):
    def run_batch(*messages):
        orders.deliver(*messages)
        run_available_now(overdue.report_overdue_orders(orders.stream, warehouse))
        return rows_of(
            warehouse.current()[overdue.OVERDUE_ORDERS], "order_id", "deadline"
        )

    undelivered = {"order_delivered_customer_date": None}
    open_orders = [
        loaded(5, 10, order_id=key, **undelivered)
        for key in ("silent", "canceled", "slow")
    ]
    assert run_batch(*open_orders, loaded(5, 22, order_id=None)) == []
    assert (
        run_batch(
            loaded(5, 22, order_id="canceled", order_status=" Canceled", **undelivered)
        )
        == []
    )
    alerts = [("silent", datetime(2018, 5, 22)), ("slow", datetime(2018, 5, 22))]
    assert (
        run_batch(loaded(5, 23, order_id="slow"), loaded(5, 23, **undelivered))
        == alerts
    )
    postponed = {"order_estimated_delivery_date": "2018-06-01", **undelivered}
    assert (
        run_batch(loaded(5, 24, order_id="silent", **postponed), loaded(9, 9)) == alerts
    )


def test_stale_deliveries_are_counted_separately_and_retained(spark, orders, warehouse):
    monitors.prepare_late_rate(staging(spark), warehouse)
    job = monitors.track_late_rate(orders.stream, warehouse)
    orders.deliver({"order_estimated_delivery_date": "2018-05-13"})
    run_available_now(job)
    orders.deliver(
        {"src_seq": 2, "load_timestamp": datetime(2018, 5, 21, 16, 30)},
        {"src_seq": 3, "load_timestamp": datetime(2018, 5, 21, 16, 30, 1)},
    )
    run_available_now(job)
    release = warehouse.current()
    assert rows_of(release[monitors.DAILY_LATE_RATE]) == [
        (date(2018, 5, 14), "AA", 2, 1, 1, 0.5)
    ]
    assert rows_of(release[monitors.STALE_ORDERS], "src_seq") == [(3,)]


def test_daily_quality_status_is_updated_when_invalid_rows_arrive(orders, warehouse):
    job = monitors.monitor_quality(orders.stream, warehouse)
    day = date(2018, 5, 15)
    orders.deliver({})
    run_available_now(job)
    assert rows_of(warehouse.current()[monitors.FEED_QUALITY]) == [
        (day, 1, 0, 0, 0, "PASS")
    ]
    orders.deliver(
        {"order_purchase_timestamp": "pending"}, {"order_approved_at": "2018-05-06"}
    )
    run_available_now(job)
    assert rows_of(warehouse.current()[monitors.FEED_QUALITY]) == [
        (day, 3, 1, 1, 1, "FAIL")
    ]
