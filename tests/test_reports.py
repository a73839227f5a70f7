"""Tests for reports with no exact SQL equivalent and for properties the SQL comparison misses."""

import bisect
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from parcelstar.plans.mart import StagedMart, StoredMart, open_mart
from parcelstar.plans.star import publish_star
from parcelstar.reports import buyers, delivery, lanes, products, queries, sellers, sql
from parcelstar.schemas import STAGING_TABLES
from parcelstar.sources.tables import literal_table
from tests.brute_force import connected_component_labels
from tests.building import rows_of, staging
from tests.comparing import assert_same_rows, run_sql, to_tuples


def test_approx_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    exact = dict(to_tuples(run_sql(sql.SHIPPING_HOURS_BY_STATE, data_dir)))
    estimated = queries.approx_shipping_percentiles(spark, data_dir).collect()
    assert sorted(row.customer_state for row in estimated) == sorted(exact)
    for scope, state, count, *estimates in estimated:
        hours = exact[state]
        assert (scope == "all", count) == (state == "all", len(hours))
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            first = bisect.bisect_left(hours, value) + 1
            last = bisect.bisect_right(hours, value)
            tolerance = 0.002 * count + 1
            assert (
                first <= last
                and first - tolerance <= quantile * count <= last + tolerance
            )


def test_approx_distinct_buyers_is_within_five_percent(spark, data_dir):
    exact = sorted(to_tuples(run_sql(sql.EXACT_DISTINCT_BUYERS, data_dir)))
    assert rows_of(queries.approx_distinct_buyers(spark, data_dir)) == [
        (*group, pytest.approx(count, rel=0.05, abs=2)) for *group, count in exact
    ]


def assert_frequent_products(result_df, counts: dict[str, int]) -> None:
    total = sum(counts.values())
    estimates = {
        product: estimate for product, estimate, n in result_df.collect() if n == total
    }
    assert {
        product for product, count in counts.items() if count >= total / 1000
    } <= set(estimates)
    for product, estimate in estimates.items():
        assert (
            counts[product] >= total / 2000
            and abs(estimate - counts[product]) <= total / 2000
        )


def test_approx_frequent_products_are_within_error_bounds(spark, data_dir):
    counts = dict(to_tuples(run_sql(sql.PRODUCT_LINE_COUNTS, data_dir)))
    assert_frequent_products(queries.approx_frequent_products(spark, data_dir), counts)


def test_frequent_products_are_found_when_sketch_capacity_is_exceeded(spark):
    id_expr = "IF(id % 1000 < 20, id % 1000, IF(id % 2500 = 999, -1, id + 1000))"
    items = spark.range(0, 500_000, numPartitions=7).selectExpr(
        f"string({id_expr}) AS product_id"
    )
    counts = dict(to_tuples(items.groupBy("product_id").count().toArrow()))
    assert_frequent_products(products.frequent_products(items), counts)


def test_identity_groups_match_connected_components(spark, data_dir):
    query = "SELECT customer_id, customer_unique_id FROM stg_customers WHERE customer_id NOT NULL"
    edges = [
        (
            ("account", account),
            ("account", account) if buyer is None else ("buyer", buyer),
        )
        for account, buyer in to_tuples(run_sql(query, data_dir))
    ]
    labels = connected_component_labels(edges)
    sizes = Counter((kind, label) for (kind, _), label in labels.items())
    assert rows_of(queries.buyer_identity_groups(spark, data_dir)) == sorted(
        (node_id, label[1], sizes["account", label], sizes["buyer", label])
        for (kind, node_id), label in labels.items()
        if kind == "account"
    )


def test_product_pair_counts_are_exact_for_large_overlapping_orders(spark, monkeypatch):
    monkeypatch.setattr(products, "CHUNK_PRODUCTS", 8)
    rng = random.Random(7)
    baskets = [
        rng.sample(range(150), size) for size in [140, 60, 60, 30, *[3, 2, 1] * 40]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    order_lines = [
        (order, product) for order, basket in enumerate(baskets) for product in basket
    ]
    items = literal_table(spark, order_lines * 2, "order_id int, product_id int")
    assert rows_of(
        products.ordered_together(items), "product_a", "product_b", "orders_both"
    ) == [
        (*pair, order_count)
        for pair, order_count in sorted(pair_counts.items())
        if order_count > 1
    ]


def test_single_huge_order_does_not_cause_pair_explosion(spark):
    huge_order = spark.range(200_000).select(F.lit(-1).alias("order_id"), "id")
    two_item_orders = spark.range(200_000).selectExpr("int(id div 2) AS order_id", "id")
    items = huge_order.unionByName(two_item_orders).withColumnRenamed(
        "id", "product_id"
    )
    assert products.ordered_together(items).where("orders_both = 2").count() == 100_000


def test_order_is_not_counted_as_its_own_repurchase(spark):
    def make_order(order_id, purchased, delivered=None):
        times = {
            "order_purchase_timestamp": purchased,
            "order_delivered_customer_date": delivered,
        }
        return {"order_id": order_id, **times}

    orders = [
        make_order("misdated", "2018-05-12", "2018-05-10"),
        make_order("next", "2018-05-30"),
    ]
    mart = StagedMart(spark, staging(spark, orders=orders, order_items=orders))
    assert rows_of(buyers.repurchase_after_delivery(mart)) == [
        (2018, False, 1, 1, 1.0, 20.0)
    ]


def test_stored_and_staged_marts_produce_identical_reports(spark, warehouse, rough_dir):
    staged_mart = open_mart(spark, rough_dir)
    tables = {table.name: staged_mart.tables[table.name] for table in STAGING_TABLES}
    stored_mart = StoredMart(spark, tables | dict(publish_star(warehouse, tables)))
    assert stored_mart.calendar == staged_mart.calendar
    assert_same_rows(stored_mart.facts.collect(), staged_mart.facts.collect())
    for report in (delivery.calendar_rollup, lanes.by_destination, sellers.scorecard):
        assert_same_rows(report(stored_mart).collect(), report(staged_mart).collect())
