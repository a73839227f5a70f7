"""Incremental merges of orders and items into the fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.dates import utc_now
from parcelstar.functions.keys import key_from_position
from parcelstar.incremental.runs import (
    Run,
    split_existing_and_new,
    upsert_with_key_check,
    union_with_existing,
)
from parcelstar.operators.shaping import conform_to_schema
from parcelstar.plans import fact
from parcelstar.schemas import DIM_DATE, FACT, MILESTONES, PARTIES
from parcelstar.sources.tables import TableProvider, materialized
from parcelstar.sources.warehouse import Load, Release, Warehouse

# State table with each order's latest row and exact running item totals. Orders without items,
# and items whose order has not arrived, are held here and excluded from the fact table.
LEDGER = "order_ledger"

_ORDER_COLUMNS = (
    "src_seq",
    "customer_id",
    "order_status",
    *(m.time for m in MILESTONES),
)
_SUM_COLUMN_TYPES = {
    "item_count": "bigint",
    "total_price": "decimal(28,6)",
    "total_freight_value": "decimal(28,6)",
}


def merge_orders(warehouse: Warehouse, staging: TableProvider, run: Run) -> bool:
    """Upsert fact rows for the orders affected by a run. Return False if it was already applied.

    An order is inserted once it has both an order row and an item, and its surrogate key is stable
    from then on. Fact rows also include ``first_run`` and ``last_run``. The dimensions must already
    exist in the warehouse. Reloading them truncates the fact table, and the next run rebuilds it
    from the ledger.
    """
    write = partial(write_run, staging=staging, run=run)
    return warehouse.apply_once("merge_orders", run.number, write)


def write_run(load: Load, staging: TableProvider, run: Run) -> None:
    """Write the ledger and fact upserts for ``merge_orders``. The caller publishes the load."""
    with materialized(
        _build_ledger_entries(staging, run), "arrived-orders"
    ) as incoming:
        updates, inserts = split_existing_and_new(incoming, load, LEDGER, "order_id")
        merged = _merge_ledger_entries(
            union_with_existing(updates, load, LEDGER, "order_id")
        ).unionByName(inserts)
        upserted = load.upsert(LEDGER, _assign_run_and_keys(merged, run), ["order_id"])
    entries = upserted if load.was_written(FACT.name) else load[LEDGER]
    orders = fact.cast_totals_to_fact_types(entries.where("first_run IS NOT NULL"))
    fact_rows = conform_to_schema(
        changed_fact_rows(orders, load), FACT, "first_run", "last_run"
    )
    upsert_with_key_check(load, FACT, fact_rows, "order_id")


def changed_fact_rows(orders: DataFrame, release: Release) -> DataFrame:
    """Build fact rows from a batch of typed orders with totals, reusing any non-null ``known_key``.

    The dimensions are pre-filtered to the batch's parties, because a left join cannot broadcast
    the batch and would shuffle the full dimension tables.
    """
    dimensions = {
        p.dimension: release.rows_to_join(p.dimension, orders, p.id) for p in PARTIES
    }
    dimensions[DIM_DATE.name] = release[DIM_DATE.name]
    fact_rows = fact.as_fact_rows(orders, dimensions, utc_now())
    return fact_rows.withColumn(
        "order_delivery_key", F.coalesce("known_key", "order_delivery_key")
    )


def _build_ledger_entries(staging: TableProvider, run: Run) -> DataFrame:
    orders = fact.get_latest_orders(run.rows_of(staging["stg_orders"]))
    item_totals = fact.aggregate_order_items(
        run.rows_of(staging["stg_order_items"]),
        seller_seq=F.min(F.when(F.isnotnull("seller_id"), F.col("src_seq"))),
    )
    return orders.join(item_totals, "order_id", "full").selectExpr(
        "*", "bigint(NULL) AS known_key", "int(NULL) AS first_run"
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("order_id").agg(
        *(F.max_by(c, "src_seq").alias(c) for c in _ORDER_COLUMNS),
        *(F.sum(c).cast(dtype).alias(c) for c, dtype in _SUM_COLUMN_TYPES.items()),
        F.min_by("seller_id", "seller_seq").alias("seller_id"),
        *(F.min(c).alias(c) for c in ("seller_seq", "known_key", "first_run")),
    )


def _assign_run_and_keys(entries: DataFrame, run: Run) -> DataFrame:
    """Record the run number and assign surrogate keys to orders that now have a row and items."""
    is_complete = F.expr("src_seq IS NOT NULL AND item_count IS NOT NULL")
    new_key = F.when(is_complete, key_from_position(F.col("src_seq")))
    return entries.withColumns(
        {
            "known_key": F.coalesce("known_key", new_key),
            "first_run": F.coalesce("first_run", F.when(is_complete, run.number)),
            "last_run": F.lit(run.number),
        }
    )
