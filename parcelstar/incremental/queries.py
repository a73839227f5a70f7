"""Incremental loads run as backfills over a directory of Parquet staging tables.

The staged history is split into runs at ``cutoffs`` and merged one run at a time. Jobs publish to
``warehouse`` if given, otherwise to a scratch warehouse. Rerunning a job on the same warehouse
merges only the rows loaded since its last run.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.incremental.changes import changed_orders
from parcelstar.incremental.dimensions import (
    extend_history,
    backfill_missing_locations,
    upsert_members,
    with_address_as_of,
)
from parcelstar.incremental.fact import merge_orders
from parcelstar.incremental.repair import publish_dimensions, repair_unknown_keys
from parcelstar.incremental.runs import DEFAULT_CUTOFFS, process_pending_runs
from parcelstar.operators.shaping import union_all
from parcelstar.operators.sieve import KeySieve
from parcelstar.plans import star
from parcelstar.plans.mart import StagedMart, open_mart
from parcelstar.plans.queries import EARLIER_STAR_CUTOFF
from parcelstar.plans.staging import StagingAsOf
from parcelstar.schemas import CUSTOMER, FACT, PARTIES, SELLER, UNKNOWN_KEY, Party
from parcelstar.sources.tables import ParquetFolder
from parcelstar.sources.warehouse import Warehouse


def fact_incremental_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Build the fact table incrementally, showing the runs that inserted and last updated a row."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staging = ParquetFolder(spark, data_dir)
    publish_dimensions(warehouse, staging)
    feeds = [staging["stg_orders"], staging["stg_order_items"]]
    process_pending_runs(
        warehouse, FACT.name, feeds, partial(merge_orders, warehouse, staging), cutoffs
    )
    return star.with_matched_ids(warehouse.current()[FACT.name]).select(
        "order_delivery_key",
        "order_id",
        "order_status",
        "customer_id",
        "seller_id",
        "purchase_date_key",
        "delivered_customer_date_key",
        "delivery_time_days",
        "is_late_delivery_flag",
        "item_count",
        "total_freight_value",
        "total_price",
        "first_run",
        "last_run",
    )


def dim_seller_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Build the SCD Type 1 seller dimension, overwriting addresses and keeping surrogate keys."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return _merged(upsert_members, SELLER, data_dir, warehouse, cutoffs).select(
        SELLER.key,
        SELLER.id,
        SELLER.zip,
        SELLER.city,
        SELLER.state,
        "first_run",
        "last_run",
    )


def dim_customer_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking changes to buyer ID and zip prefix."""
    return _build_dimension_history(
        CUSTOMER, data_dir, warehouse or Warehouse.scratch(spark), cutoffs
    )


def dim_seller_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Build the SCD Type 2 seller dimension, tracking address changes to trace shipment origins."""
    return _build_dimension_history(
        SELLER, data_dir, warehouse or Warehouse.scratch(spark), cutoffs
    )


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's address as of the purchase time."""
    mart = open_mart(spark, data_dir)
    orders = mart.orders.select("order_id", "customer_id", "purchased_at")
    staged = mart.tables[CUSTOMER.staging]
    enriched = with_address_as_of(
        orders, "purchased_at", CUSTOMER, staged, mart.geo_map
    )
    return enriched.drop("purchased_at")


def late_dimension_repair(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = EARLIER_STAR_CUTOFF,
) -> DataFrame:
    """Repair a star schema with late-arriving parties and report the result per unknown key."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staging = ParquetFolder(spark, data_dir)
    before = star.publish_star(
        warehouse, StagingAsOf(staging, cutoff, [p.feed for p in PARTIES])
    )
    after = repair_unknown_keys(warehouse, staging)

    def get_repair_results(party: Party) -> DataFrame:
        unresolved = before[FACT.name].where(F.col(party.key) == UNKNOWN_KEY)
        candidates = KeySieve.of(unresolved, FACT.primary_key).candidates(
            after[FACT.name]
        )
        fact_rows = candidates.join(unresolved, FACT.primary_key, "left_semi")
        return star.join_party_dimension(fact_rows, after, party, party.zip).selectExpr(
            "src_seq",
            f"'{party.name}' AS party",
            "order_id",
            f"{party.id} AS natural_id",
            f"{party.key} <> {UNKNOWN_KEY} AS repaired",
            f"{party.zip} AS zip_code_prefix",
        )

    return union_all(get_repair_results(party) for party in PARTIES)


def fact_change_feed(
    spark: SparkSession, data_dir: str, cutoff: datetime = EARLIER_STAR_CUTOFF
) -> DataFrame:
    """Return orders inserted or updated by loads since ``cutoff``, with old and new values."""
    current_mart = open_mart(spark, data_dir)
    return changed_orders(
        StagedMart(spark, StagingAsOf(current_mart.tables, cutoff)), current_mart
    )


def _build_dimension_history(
    party: Party, data_dir: str, warehouse: Warehouse, cutoffs: Sequence[datetime]
) -> DataFrame:
    versions = _merged(extend_history, party, data_dir, warehouse, cutoffs)
    return versions.drop(party.state_name, party.region, "src_seq")


def _merged(
    merge_fn: Callable,
    party: Party,
    data_dir: str,
    warehouse: Warehouse,
    cutoffs: Sequence[datetime],
) -> DataFrame:
    mart = open_mart(warehouse.spark, data_dir)
    staged = mart.tables[party.staging]
    apply_run = partial(merge_fn, warehouse, party, staged, mart.geo_map)
    backfill_missing_locations(warehouse, party, mart.geo_map)
    process_pending_runs(
        warehouse, f"{merge_fn.__name__}_{party.name}", [staged], apply_run, cutoffs
    )
    return warehouse.current()[party.dimension]
