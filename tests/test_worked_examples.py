"""Boundary tests for reports and audits, with manually calculated expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from parcelstar.geography import zips
from parcelstar.plans.mart import StagedMart
from parcelstar.quality import audits
from parcelstar.reports import delivery, lanes, sellers
from parcelstar.schemas import CUSTOMER, PARTIES
from parcelstar.sources.tables import literal_table
from tests.building import rows_of, staging

PURCHASE_COL = "order_purchase_timestamp"
HANDOVER_COL = "order_delivered_carrier_date"
DELIVERY_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"


def build_mart_from_orders(spark, *orders: dict) -> StagedMart:
    """Build a mart in which each order has a unique ID and one line item."""
    rows = [{"order_id": f"o{index}"} | order for index, order in enumerate(orders)]
    return StagedMart(spark, staging(spark, orders=rows, order_items=rows))


def test_backlog_counts_open_orders_at_end_of_day(spark):
    late_order = {
        PURCHASE_COL: "2018-05-07 23:59:59",
        HANDOVER_COL: "2018-05-08",
        ESTIMATED_DELIVERY_COL: "2018-05-09",
    }
    null_fields = dict.fromkeys(
        ["order_status", HANDOVER_COL, DELIVERY_COL, ESTIMATED_DELIVERY_COL]
    )
    mart = build_mart_from_orders(
        spark,
        late_order | {DELIVERY_COL: "2018-05-11 23:00:00"},
        late_order | {DELIVERY_COL: "2018-05-07"},
        late_order | {DELIVERY_COL: None, "order_status": " Canceled"},
        null_fields | {PURCHASE_COL: "2015-01-01"},
    )
    backlog = {
        day: tuple(counts) for day, *counts in rows_of(delivery.open_backlog(mart))
    }
    assert len(backlog) == 1461 and backlog[date(2016, 1, 1)] == backlog[
        date(2019, 12, 31)
    ] == (1, 0, 0)
    assert [backlog[date(2018, 5, day)] for day in range(6, 12)] == [
        (1, 0, 0),
        (2, 0, 0),
        (2, 1, 0),
        (2, 1, 0),
        (2, 1, 1),
        (1, 0, 0),
    ]


def test_rolling_late_rate_excludes_deliveries_outside_28_day_window(spark):
    delivery_dates = ["2018-06-01", "2018-06-28", "2018-06-28", "2018-06-29"]
    estimated_dates = ["2018-05-31", "2018-06-28", "2018-06-30", "2018-06-30"]
    orders = [
        {DELIVERY_COL: f"{day} 12:00", ESTIMATED_DELIVERY_COL: due}
        for day, due in zip(delivery_dates, estimated_dates)
    ]
    assert rows_of(
        sellers.rolling_late_rate(build_mart_from_orders(spark, *orders))
    ) == [
        ("s1", date(2018, 6, 1), 1, 1, 1, 1.0),
        ("s1", date(2018, 6, 28), 2, 3, 1, 1 / 3),
        ("s1", date(2018, 6, 29), 1, 3, 0, 0.0),
    ]


def test_shipping_outliers_strictly_exceed_upper_iqr_fence(spark):
    # With eight values, Q1 is the second and Q3 the sixth: Q3 + 3 * IQR = 20 + 3 * 10.
    handover_time = datetime(2018, 5, 9, 10, 30)
    shipping_hours = [1, 10, 12, 14, 16, 20, 50, 50.01]
    orders = [
        {DELIVERY_COL: str(handover_time + timedelta(hours=h))} for h in shipping_hours
    ]
    outliers_df = lanes.shipping_outliers(
        build_mart_from_orders(spark, *orders, {DELIVERY_COL: None})
    )
    assert rows_of(outliers_df) == [("o7", "AA", "AA", Decimal("50.01"), 10, 20, 50)]


def test_all_order_items_are_attributed_to_first_non_null_seller(spark):
    item_rows = [
        ("o1", None, "1"),
        ("o1", "b", "10"),
        ("o1", "a", "100"),
        ("o2", "b", "free"),
        ("o2", None, "0.5"),
        (None, "a", "1000"),
    ]
    items = [dict(zip(["order_id", "seller_id", "price"], row)) for row in item_rows]
    assert rows_of(
        sellers.credit_gap(StagedMart(spark, staging(spark, order_items=items)))
    ) == [
        ("a", 1, 1, 0, 100, 0, -100),
        ("b", 2, 1, 2, 10, Decimal("111.5"), Decimal("101.5")),
    ]


def test_unmapped_zip_prefix_uses_nearest_complete_prefix_preferring_lower_on_tie(
    spark,
):
    locations = [("01000", "Low"), ("01005", " "), ("01008", "High"), ("1006", "Short")]
    prefixes = ["01004", "01004", "01006", "01005", "0100"]
    tables = staging(
        spark,
        geolocation=[
            {"geolocation_zip_code_prefix": p, "geolocation_city": c}
            for p, c in locations
        ],
        customers=[
            {CUSTOMER.id: str(n), CUSTOMER.zip: p} for n, p in enumerate(prefixes)
        ],
        sellers=[
            {"seller_zip_code_prefix": "99999"},
            {"seller_zip_code_prefix": "01004"},
        ],
    )
    assert rows_of(zips.nearest_mapped_prefixes(StagedMart(spark, tables))) == [
        ("01004", 2, 1, "01000", "low", "AA"),
        ("01006", 1, 0, "01008", "high", "AA"),
    ]


def test_validity_audit_allows_contiguous_scd2_versions(spark):
    def to_year_start(offset):
        return offset and datetime(2000 + offset, 1, 1)

    periods = [(1, 1, 2), (1, 1, 2), (2, 2, 3), (3, 4, 6), (4, 5, None)]
    periods += [(5, 7, 6), (6, 8, None), (7, None, 1)]
    versions = [
        (key, "id", to_year_start(start), to_year_start(end))
        for key, start, end in periods
    ]
    validity_ddl = (
        "effective_start_date timestamp_ntz, effective_end_date timestamp_ntz"
    )
    dimensions = {
        p.dimension: literal_table(
            spark, rows, f"{p.key} bigint, {p.id} string, {validity_ddl}"
        )
        for p, rows in zip(PARTIES, (versions, versions[:1]))
    }
    violations_df = audits.find_validity_violations(dimensions)
    assert rows_of(violations_df, "party", "surrogate_key", "next_start", "fault") == [
        ("customer", 2, to_year_start(4), "gap"),
        ("customer", 3, to_year_start(5), "overlap"),
        ("customer", 4, to_year_start(7), "overlap"),
        ("customer", 5, to_year_start(8), "reversed"),
    ]
