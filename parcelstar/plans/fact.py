"""Builders for the order delivery fact table: order totals, stage durations and dimension keys."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions import measures
from parcelstar.functions.dates import timestamp_literal
from parcelstar.functions.keys import key_from_position
from parcelstar.functions.parsing import lenient_amount, lenient_timestamp
from parcelstar.operators.dedup import first_non_null, keep_last
from parcelstar.operators.joins import has_hot_key, lookup_join
from parcelstar.operators.shaping import (
    conform_to_schema,
    alias_columns,
    require_columns,
)
from parcelstar.plans.dimensions import DateRange, current_rows
from parcelstar.schemas import (
    CUSTOMER,
    DIM_DATE,
    FACT,
    MILESTONES,
    ORDERS,
    PARTIES,
    SELLER,
    UNKNOWN_KEY,
    Party,
)
from parcelstar.sources.tables import TableProvider

_ITEM_COLUMNS = (
    "src_seq",
    "order_id",
    "order_item_id",
    "seller_id",
    "price",
    "freight_value",
)


def with_milestone_timestamps(orders: DataFrame) -> DataFrame:
    """Add the five parsed milestone timestamps to staged orders. Malformed values become null."""
    require_columns(orders, ["src_seq", *ORDERS.columns], ORDERS.table.name)
    return orders.withColumns(
        {m.time: lenient_timestamp(F.col(m.source)) for m in MILESTONES}
    )


def count_malformed_milestones() -> Column:
    """Count the non-null milestone values in each row that failed to parse.

    Requires the columns added by ``with_milestone_timestamps``.
    """
    malformed_flags = (
        f"int({m.source} IS NOT NULL AND {m.time} IS NULL)" for m in MILESTONES
    )
    return F.expr(" + ".join(malformed_flags))


def parse_orders(orders: DataFrame) -> DataFrame:
    """Replace the milestone strings in staged orders with timestamps, halving the shuffle size."""
    return with_milestone_timestamps(orders).select(
        "src_seq",
        "order_id",
        "customer_id",
        "order_status",
        *(m.time for m in MILESTONES),
    )


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest parsed row for each order, dropping rows with a null order ID."""
    return keep_last(parse_orders(orders).where("order_id IS NOT NULL"), ["order_id"])


def with_signed_measures(orders: DataFrame) -> DataFrame:
    """Add the late flag and durations, which are negative for out-of-order milestones."""
    day_measures = {
        name: measures.days_between(start, end)
        for name, (start, end) in measures.DAY_MEASURES.items()
    }
    hour_measures = {
        name: measures.hours_between(F.col(start), F.col(end))
        for name, (start, end) in measures.HOUR_MEASURES.items()
    }
    is_late = measures.late_flag(day_measures["delivery_time_difference_days"])
    return orders.withColumns(
        {**day_measures, **hour_measures, "is_late_delivery_flag": is_late}
    )


def with_measures(orders: DataFrame) -> DataFrame:
    """Add the fact table measures, replacing negative durations with null.

    As a result, early deliveries have a null ``delivery_time_difference_days``.
    """
    return with_signed_measures(orders).withColumns(
        {
            name: measures.null_if_negative(F.col(name))
            for name in measures.TIME_MEASURES
        }
    )


def aggregate_order_items(items: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Compute item count, exact price and freight, first seller and ``extra_aggregates`` per order.

    Line items are not deduplicated. The whole order is attributed to the first non-null seller.
    """
    require_columns(items, _ITEM_COLUMNS, "stg_order_items")
    aggregates = {
        "item_count": F.count("order_item_id"),
        "total_price": F.sum(lenient_amount(F.col("price"))),
        "total_freight_value": F.sum(lenient_amount(F.col("freight_value"))),
        "seller_id": first_non_null("seller_id"),
    }
    return (
        items.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(*alias_columns(aggregates | extra_aggregates))
    )


def cast_totals_to_fact_types(totals: DataFrame) -> DataFrame:
    """Cast exact totals to the fact table's types. Values that overflow become null."""
    return totals.withColumns(
        {
            "item_count": F.col("item_count").try_cast("int"),
            "total_price": measures.to_cents(F.col("total_price")),
            "total_freight_value": measures.to_cents(F.col("total_freight_value")),
        }
    )


def order_totals(items: DataFrame) -> DataFrame:
    """Return one row per order with the totals and seller used in the fact table."""
    return cast_totals_to_fact_types(aggregate_order_items(items))


def join_orders_with_totals(
    staging: TableProvider, customers: DataFrame | None = None
) -> DataFrame:
    """Parse staged orders and join them to their totals, dropping orders without items.

    If the ``customers`` dimension is given, its key is looked up first to keep the totals out of
    that shuffle. The join reuses the totals' partitioning unless ``order_id`` has a hot key with
    too many rows for one task.
    """
    orders = parse_orders(staging["stg_orders"])
    totals = order_totals(staging["stg_order_items"])
    is_skewed = has_hot_key(orders, "order_id")
    if customers is not None:
        orders = with_party_key(orders, CUSTOMER, customers)
    if is_skewed:
        return lookup_join(orders, totals, "order_id", "inner")
    return orders.join(totals, "order_id")


def get_order_year_range(orders: DataFrame) -> DateRange | None:
    """Return the range of full years covering all valid milestones, or None if there are none."""
    timestamp_columns = [milestone.time for milestone in MILESTONES]
    year_bounds = F.year(F.min(F.least(*timestamp_columns))), F.year(
        F.max(F.greatest(*timestamp_columns))
    )
    min_year, max_year = with_milestone_timestamps(orders).agg(*year_bounds).first()
    return DateRange(date(min_year, 1, 1), date(max_year, 12, 31)) if min_year else None


def with_date_keys(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add each milestone's date key, or null if the date is not in the date dimension."""
    # The lookup has one row per day regardless of order volume. All five joins reuse one broadcast.
    date_lookup = F.broadcast(calendar.select("full_date", "date_key"))
    for milestone in MILESTONES:
        milestone_lookup = date_lookup.toDF("_day", milestone.key)
        orders = orders.join(
            milestone_lookup, F.expr(f"to_date({milestone.time}) = _day"), "left"
        ).drop("_day")
    return orders


def with_party_key(rows: DataFrame, party: Party, dimension: DataFrame) -> DataFrame:
    """Add the party's current surrogate key, or -1 if its ID is null or unmatched."""
    key_lookup = current_rows(dimension).select(party.id, party.key)
    return lookup_join(rows, key_lookup, party.id).fillna({party.key: UNKNOWN_KEY})


def as_fact_rows(
    orders: DataFrame,
    dimensions: TableProvider,
    load_time: datetime,
    parties: Sequence[Party] = PARTIES,
) -> DataFrame:
    """Add keys, measures and audit columns to parsed orders that already have totals.

    ``parties`` lists the parties whose keys still need to be looked up. These joins may shuffle,
    so they run first, while the rows are still narrow.
    """
    for party in parties:
        orders = with_party_key(orders, party, dimensions[party.dimension])
    return with_date_keys(with_measures(orders), dimensions[DIM_DATE.name]).withColumns(
        {
            "order_delivery_key": key_from_position(F.col("src_seq")),
            "order_count": F.lit(1),
            "dw_load_timestamp": timestamp_literal(load_time),
        }
    )


def build_fact(
    staging: TableProvider, dimensions: TableProvider, load_time: datetime
) -> DataFrame:
    """Build one fact row per staged order row with items, keeping all statuses and duplicates."""
    orders = join_orders_with_totals(staging, dimensions[CUSTOMER.dimension])
    return conform_to_schema(
        as_fact_rows(orders, dimensions, load_time, [SELLER]), FACT
    )
