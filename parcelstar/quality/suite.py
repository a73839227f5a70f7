"""The 28 data quality checks that run after every refresh of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.dedup import find_duplicate_keys
from parcelstar.operators.joins import lookup_join, anti_join
from parcelstar.operators.sieve import KeySieve
from parcelstar.plans.dimensions import current_rows
from parcelstar.quality import reconcile
from parcelstar.quality.checks import (
    COMPARE_AGGREGATES,
    COMPARE_COUNT,
    EXPECT_EMPTY,
    EXPECT_ZERO,
    EXPECT_ZERO_OR_WARNING,
    REPORT_COUNT,
    REPORT_ROWS,
    Check,
    Suite,
)
from parcelstar.schemas import (
    CUSTOMER,
    DIM_DATE,
    FACT,
    PARTIES,
    SELLER,
    UNKNOWN_KEY,
    Party,
    Table,
)
from parcelstar.sources.tables import TableProvider

_FACT_ID_COLUMNS = ("order_delivery_key", "order_id")


def _select_distinct_ids(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).dropna().distinct()


def _get_order_ids_with_items(tables: TableProvider) -> DataFrame:
    order_ids_df = _select_distinct_ids(tables["stg_orders"], "order_id")
    return order_ids_df.join(
        _select_distinct_ids(tables["stg_order_items"], "order_id"), "order_id"
    )


def _build_dimension_count_check(party: Party) -> Check:
    return Check(
        f"count_dim_{party.name}_vs_staging",
        COMPARE_COUNT,
        f"The dimension has one current row for each staged {party.name}.",
        rows=party.dimension,
        where="is_current",
        against=lambda tables: _select_distinct_ids(tables[party.staging], party.id),
    )


def _build_fact_check(name: str, kind: str, predicate: str, description: str) -> Check:
    return Check(name, kind, description, FACT.name, predicate, show=_FACT_ID_COLUMNS)


def _build_party_key_checks(party: Party) -> tuple[Check, Check]:
    null_key_check = _build_fact_check(
        f"key_null_{party.name}",
        EXPECT_ZERO_OR_WARNING,
        f"{party.key} IS NULL",
        f"Every order has a {party.name} key, if only the unknown one.",
    )
    unknown_key_check = _build_fact_check(
        f"key_unknown_{party.name}",
        REPORT_COUNT,
        f"{party.key} = {UNKNOWN_KEY}",
        f"Orders whose {party.name} is not in the dimension.",
    )
    return null_key_check, unknown_key_check


def _build_orphan_key_check(name: str, column: str, parent: Table) -> Check:
    def find_orphans(tables: TableProvider) -> DataFrame:
        parent_keys_df = tables[parent.name].select(
            F.col(parent.primary_key).alias(column)
        )
        return anti_join(
            tables[FACT.name].where(f"{column} <> {UNKNOWN_KEY}"),
            parent_keys_df,
            column,
        )

    description = (
        f"Every {column} that is neither null nor unknown is in {parent.name}."
    )
    return Check(name, EXPECT_ZERO, description, find_orphans, show=_FACT_ID_COLUMNS)


def _find_duplicate_ids(df: DataFrame, column: str) -> DataFrame:
    """Find duplicate IDs. Nearly all are unique, so shuffle and count only those whose hash repeats."""
    return find_duplicate_keys(
        KeySieve.of_repeated(df, column).candidates(df), [column]
    )


def _build_duplicate_member_check(party: Party) -> Check:
    return Check(
        f"duplicate_current_{party.name}s",
        EXPECT_EMPTY,
        f"No {party.name} has more than one current row.",
        lambda tables: _find_duplicate_ids(
            current_rows(tables[party.dimension]), party.id
        ),
        show=(f"{party.id} AS natural_key", "row_count"),
        subject="natural_key",
    )


def _build_non_negative_check(name: str, column: str) -> Check:
    output_columns = (*_FACT_ID_COLUMNS, f"CAST({column} AS decimal(12,2)) AS value")
    description = f"{column} is never negative."
    return Check(
        name,
        EXPECT_EMPTY,
        description,
        FACT.name,
        f"{column} < 0",
        output_columns,
        subject="order_id",
    )


def _build_date_order_check(
    name: str, first_key: str, second_key: str, description: str
) -> Check:
    def find_out_of_order_dates(tables: TableProvider) -> DataFrame:
        # Collapse duplicate calendar rows to counts so that only violating rows fan out.
        date_counts_df = tables[DIM_DATE.name].groupBy("date_key", "full_date").count()
        df = tables[FACT.name]
        for key, prefix in ((first_key, "first"), (second_key, "second")):
            df = lookup_join(
                df,
                date_counts_df.toDF(key, f"{prefix}_date", f"{prefix}_copies"),
                key,
                "inner",
            )
        return (
            df.where("second_date < first_date")
            .withColumn("first_copy", F.expr("explode(sequence(1L, first_copies))"))
            .withColumn("second_copy", F.expr("explode(sequence(1L, second_copies))"))
        )

    output_columns = ("order_id", "first_date", "second_date")
    return Check(
        name,
        EXPECT_EMPTY,
        description,
        find_out_of_order_dates,
        show=output_columns,
        subject="order_id",
    )


ROW_COUNT_CHECKS = (
    Check(
        "count_fact_vs_staging_orders",
        COMPARE_COUNT,
        "The fact has as many distinct orders as staging has orders with items.",
        rows=lambda tables: _select_distinct_ids(tables[FACT.name], "order_id"),
        against=_get_order_ids_with_items,
    ),
    *(_build_dimension_count_check(party) for party in PARTIES),
)

TOTALS_CHECK = Check(
    "agg_fact_vs_staging_items",
    COMPARE_AGGREGATES,
    "Price, freight and items in the fact add up to the staged lines of its orders.",
    rows=lambda tables: reconcile.compute_fact_totals(tables[FACT.name]),
    against=lambda tables: reconcile.compute_staging_totals(
        tables["stg_order_items"], tables[FACT.name]
    ),
    tolerance=reconcile.MONEY_TOLERANCE,
)

KEY_INTEGRITY_CHECKS = (
    _build_fact_check(
        "key_null_purchase_date",
        EXPECT_ZERO,
        "purchase_date_key IS NULL",
        "Every order was purchased on a day of the calendar.",
    ),
    _build_fact_check(
        "key_null_estimated_date",
        EXPECT_ZERO,
        "estimated_delivery_date_key IS NULL",
        "Every order was promised for a day of the calendar.",
    ),
    *_build_party_key_checks(CUSTOMER),
    *_build_party_key_checks(SELLER),
    _build_orphan_key_check("key_orphan_customer", CUSTOMER.key, CUSTOMER.table),
    _build_orphan_key_check("key_orphan_seller", SELLER.key, SELLER.table),
    _build_orphan_key_check("key_orphan_approved_date", "approved_date_key", DIM_DATE),
)

DUPLICATE_CHECKS = (
    *(_build_duplicate_member_check(party) for party in PARTIES),
    Check(
        "duplicate_fact_orders",
        EXPECT_EMPTY,
        "No order has more than one fact row.",
        lambda tables: _find_duplicate_ids(tables[FACT.name], "order_id"),
        show=("order_id AS natural_key", "row_count"),
        subject="natural_key",
    ),
)

NEGATIVE_TIME_CHECKS = (
    _build_non_negative_check("rule_negative_delivery_time", "delivery_time_days"),
    _build_non_negative_check(
        "rule_negative_processing_hours", "seller_processing_hours"
    ),
    _build_non_negative_check("rule_negative_shipping_hours", "carrier_shipping_hours"),
    _build_non_negative_check("rule_negative_approve_hours", "time_to_approve_hours"),
)

DATE_ORDER_CHECKS = (
    _build_date_order_check(
        "rule_approved_before_purchase",
        "purchase_date_key",
        "approved_date_key",
        "No order was approved on a day before its purchase.",
    ),
    _build_date_order_check(
        "rule_carrier_before_approved",
        "approved_date_key",
        "delivered_carrier_date_key",
        "No order went to the carrier on a day before its approval.",
    ),
)

NEGATIVE_PRICE_CHECK = _build_non_negative_check(
    "rule_negative_total_price", "total_price"
)

ORDER_STATUS_CHECK = Check(
    "rule_distinct_order_statuses",
    REPORT_ROWS,
    "The order statuses that occur in the fact.",
    lambda tables: tables[FACT.name].select("order_status").distinct(),
    subject="order_status",
)

REQUIRED_VALUE_CHECKS = (
    _build_fact_check(
        "null_order_status",
        EXPECT_ZERO,
        "order_status IS NULL",
        "Every order has a status.",
    ),
    _build_fact_check(
        "null_item_count",
        EXPECT_ZERO,
        "coalesce(item_count, 0) < 1",
        "Every order has at least one item.",
    ),
    _build_fact_check(
        "null_total_price",
        EXPECT_ZERO,
        "total_price IS NULL",
        "Every order has a price.",
    ),
    _build_fact_check(
        "null_total_freight",
        EXPECT_ZERO,
        "total_freight_value IS NULL",
        "Every order has a freight total.",
    ),
)

STAR_SUITE = Suite.of(
    (
        *ROW_COUNT_CHECKS,
        TOTALS_CHECK,
        *KEY_INTEGRITY_CHECKS,
        *DUPLICATE_CHECKS,
        *NEGATIVE_TIME_CHECKS,
        *DATE_ORDER_CHECKS,
        NEGATIVE_PRICE_CHECK,
        ORDER_STATUS_CHECK,
        *REQUIRED_VALUE_CHECKS,
    )
)
