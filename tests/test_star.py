from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from parcelstar.operators.shaping import MissingColumnsError
from parcelstar.plans import dimensions, star
from parcelstar.quality.constraints import count_violations
from parcelstar.schemas import CUSTOMER, FACT, PARTIES, SELLER
from parcelstar.sources.tables import ParquetFolder, literal_table
from tests.building import collect_as_dict, rows_of, make_staging_table, staging


def stage_two_orders(spark, **feeds):
    orders = [{"order_id": "o1"}, {"order_id": "o2"}]
    return staging(spark, **{"orders": orders, "order_items": orders, **feeds})


def test_calendar_matches_python_datetime(spark):
    days = [date(2016, 1, 1) + timedelta(n) for n in range(1461)]
    assert rows_of(dimensions.build_calendar(spark)) == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.isoweekday(),
            f"{day:%A}",
            day.day,
            int(f"{day:%j}"),
            day.isocalendar().week,
            f"{day:%B}",
            day.month,
            (day.month + 2) // 3,
            day.year,
            day.isoweekday() > 5,
            day.isoweekday() <= 5,
        )
        for day in days
    ]


def test_party_dimension_uses_latest_record_and_first_location_per_zip_prefix(spark):
    geolocation = make_staging_table(
        spark,
        "geolocation",
        {"geolocation_city": " Três Rios ", "geolocation_state": "aa "},
        {"geolocation_city": "later"},
        {"geolocation_zip_code_prefix": "02002", "geolocation_city": None},
    )
    customers = make_staging_table(
        spark,
        "customers",
        {"customer_id": "moved", "customer_zip_code_prefix": "99999"},
        {"customer_id": "moved"},
        {"customer_id": "no city", "customer_zip_code_prefix": "02002"},
        {"customer_id": "no zip", "customer_zip_code_prefix": None},
        {"customer_id": "unpadded", "customer_zip_code_prefix": "1001"},
    )
    dim_customer = dimensions.build_party_dimension(
        CUSTOMER, customers, dimensions.build_geo_map(geolocation), datetime(2020, 1, 1)
    )
    assert rows_of(
        dim_customer, CUSTOMER.id, CUSTOMER.zip, CUSTOMER.city, CUSTOMER.state
    ) == [
        ("moved", "01001", "três rios", "AA"),
        ("no city", "02002", "Unknown", "AA"),
        ("no zip", "None", "Unknown", "NA"),
        ("unpadded", "1001", "Unknown", "NA"),
    ]


def test_fact_measures_and_keys(spark, warehouse):
    orders = {
        "early": {},
        "on the day": {"order_delivered_customer_date": "2018-05-20 23:00:00"},
        "just late": {
            "order_estimated_delivery_date": "2018-05-20 23:59:59",
            "order_delivered_customer_date": "2018-05-21 00:00:01",
        },
        "reversed": {"order_approved_at": "2018-05-15 00:00:00"},
        "undelivered": {
            "order_delivered_customer_date": "pending",
            "customer_id": "stranger",
        },
        "far off": {"order_delivered_customer_date": "2020-01-01"},
    }
    tables = staging(
        spark,
        orders=[
            {"order_id": "no items"},
            *({"order_id": o} | row for o, row in orders.items()),
        ],
        order_items=[{"order_id": order_id} for order_id in [*orders, "no order"]],
    )
    fact = star.publish_star(warehouse, tables)[FACT.name]
    result_df = fact.selectExpr(
        "order_id",
        "delivery_time_days",
        "delivery_time_difference_days",
        "is_late_delivery_flag",
        "seller_processing_hours",
        "delivered_customer_date_key",
        "customer_key = -1",
    )
    assert rows_of(result_df) == [
        ("early", 7, None, False, 48, 20180514, False),
        ("far off", 604, 591, True, 48, None, False),
        ("just late", 14, 1, True, 48, 20180521, False),
        ("on the day", 13, 0, False, 48, 20180520, False),
        ("reversed", None, None, False, None, 20180514, False),
        ("undelivered", None, None, False, 48, None, True),
    ]


def test_fact_uses_first_non_null_seller_and_aggregates_all_order_items(
    spark, warehouse
):
    items = [
        {"seller_id": None, "price": "10.504", "order_item_id": "9"},
        {"seller_id": "s2", "price": "abc", "order_item_id": None},
        {"seller_id": "s1", "price": "0.001"},
    ]
    fact = star.publish_star(warehouse, staging(spark, order_items=items))[FACT.name]
    assert rows_of(fact, "seller_id", "seller_key", "item_count", "total_price") == [
        ("s2", -1, 2, Decimal("10.51"))
    ]


def test_surrogate_keys_are_unique_resolvable_and_stable_across_reruns(
    spark, warehouse, rough_dir
):
    first_release = star.publish_star(warehouse, ParquetFolder(spark, rough_dir))
    keys = collect_as_dict(first_release[FACT.name], "order_delivery_key", "src_seq")
    assert min(keys) > 0
    for party in PARTIES:
        ids_by_key = collect_as_dict(
            first_release[party.dimension], party.key, party.id
        )
        assert min(ids_by_key) > 0
        assert (
            first_release[party.dimension]
            .select("effective_start_date")
            .distinct()
            .count()
            == 1
        )
        foreign_keys = star.with_matched_ids(first_release[FACT.name]).select(
            party.key, party.id
        )
        for key, matched_id in foreign_keys.collect():
            assert matched_id == (None if key == -1 else ids_by_key[key])

    second_release = star.publish_star(warehouse, ParquetFolder(spark, rough_dir))
    assert (
        collect_as_dict(second_release[FACT.name], "order_delivery_key", "src_seq")
        == keys
    )


def test_missing_columns_are_reported_and_nothing_is_published(spark, warehouse):
    initial_release = star.publish_star(warehouse, staging(spark))
    tables = staging(spark)
    tables["stg_order_items"] = tables["stg_order_items"].drop("price", "seller_id")
    with pytest.raises(MissingColumnsError, match="seller_id, price"):
        star.publish_star(warehouse, tables)
    tables["stg_sellers"] = tables["stg_sellers"].drop("seller_id")
    with pytest.raises(MissingColumnsError, match="stg_sellers"):
        star.publish_dimensions(warehouse, tables)
    assert warehouse.current().number == initial_release.number


def test_publishing_dimensions_truncates_stale_fact_table(spark, warehouse):
    assert star.publish_star(warehouse, staging(spark))[FACT.name].count() == 1
    assert star.publish_dimensions(warehouse, staging(spark))[FACT.name].isEmpty()


def test_regions_are_populated_from_lookup_table(spark, warehouse):
    ddl = "state_code string, state_name string, region_name string"
    regions = literal_table(spark, [("AA", "Alderland", "North")], ddl)
    load = warehouse.begin()
    star.write_dimensions(load, staging(spark), state_regions=regions)
    for party in PARTIES:
        rows = rows_of(load[party.dimension], party.state_name, party.region)
        assert rows == [("Alderland", "North")]


@pytest.mark.parametrize(
    ("feeds", "allow_unknown", "violations", "published", "fact_rows"),
    [
        ({}, False, [], 3, 2),
        (
            {"customers": [{"customer_id": "other"}]},
            False,
            [(FACT.name, "foreign_key", 2)],
            2,
            0,
        ),
        ({"customers": [{"customer_id": "other"}]}, True, [], 3, 2),
        ({"orders": [{}, {}]}, False, [(FACT.name, "unique", 2)], 2, 0),
        (
            {"sellers": [{SELLER.zip: "123456"}]},
            False,
            [("dim_seller", "width", 1)],
            0,
            1,
        ),
    ],
    ids=[
        "clean",
        "unknown customer",
        "unknown allowed",
        "repeated order",
        "wide prefix",
    ],
)
def test_enforcement_publishes_only_tables_that_satisfy_constraints(
    spark, warehouse, feeds, allow_unknown, violations, published, fact_rows
):
    star.publish_star(warehouse, staging(spark))
    report = star.publish_star_enforced(
        warehouse, stage_two_orders(spark, **feeds), allow_unknown
    )
    violations_df = report.where("violating_rows > 0")
    assert (
        rows_of(violations_df, "table_name", "constraint_kind", "violating_rows")
        == violations
    )
    assert report.where("published").count() == 4 * published
    assert warehouse.current()[FACT.name].count() == fact_rows


def test_row_violating_two_unique_constraints_is_counted_once(spark, warehouse):
    df = star.publish_star(warehouse, staging(spark))[FACT.name].drop(
        FACT.primary_key, "order_id"
    )
    keys = "stack(5, 1L, 'a', 1L, 'a', 1L, 'b', 2L, 'b', 3L, 'c') AS (order_delivery_key, order_id)"
    violation_counts = count_violations(
        spark, {FACT.name: df.selectExpr("*", keys)}, [FACT]
    )
    assert violation_counts[FACT.name]["unique"] == 4


def test_quarantine_stores_full_rows_with_rejection_reason(spark, warehouse):
    tables = stage_two_orders(
        spark, orders=[{}, {"order_status": None}, {"order_id": "o2"}]
    )
    load = warehouse.begin()
    star.write_dimensions(load, tables)
    star.write_fact_with_quarantine(load, tables)
    release = load.publish()
    assert rows_of(release[FACT.name], "order_id") == [("o2",)]
    assert release[star.QUARANTINE_TABLE].columns == [*FACT.columns, "reason"]
    reasons = collect_as_dict(release[star.QUARANTINE_TABLE], "src_seq", "reason")
    assert reasons == {1: "superseded", 2: "not_null"}
