"""Batch load steps exposed as jobs over a directory of Parquet staging tables.

Jobs that publish tables write to ``warehouse`` if provided, or to a scratch warehouse otherwise.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.dates import utc_now
from parcelstar.functions.measures import TIME_MEASURES
from parcelstar.functions.parsing import amount_form, lenient_amount
from parcelstar.operators.ordered import add_row_number
from parcelstar.operators.shaping import union_all
from parcelstar.plans import dimensions, fact, star
from parcelstar.plans.mart import open_mart
from parcelstar.plans.staging import StagingAsOf
from parcelstar.schemas import (
    CUSTOMER,
    CUSTOMERS,
    FACT,
    GEOLOCATION,
    MILESTONES,
    PARTIES,
    SELLER,
    SELLERS,
    UNKNOWN_CITY,
    Party,
)
from parcelstar.sources.jdbc import Database
from parcelstar.sources.tables import ParquetFolder, query_tables
from parcelstar.sources.warehouse import Release, Warehouse

# Refresh jobs build their baseline star schema from the rows loaded before this cutoff.
EARLIER_STAR_CUTOFF = datetime(2019, 1, 1)

# Quarterly intrastate and interstate trade. Joins all three dimensions by key.
QUARTERLY_TRADE = """
SELECT d.year, d.quarter, c.customer_state = s.seller_state AS within_state,
       sum(f.order_count) AS order_count, sum(f.total_price) AS total_price,
       count_if(f.is_late_delivery_flag) AS late_orders
FROM {fact_order_delivery} f
JOIN {dim_date} d ON d.date_key = f.purchase_date_key
JOIN {dim_customer} c USING (customer_key)
JOIN {dim_seller} s USING (seller_key)
WHERE c.customer_state <> 'NA' AND s.seller_state <> 'NA'
GROUP BY ALL"""


def dim_date_for_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for all years the orders span, so that every date has a key."""
    date_range = fact.get_order_year_range(ParquetFolder(spark, data_dir)["stg_orders"])
    return dimensions.build_calendar(spark, date_range or dimensions.DEFAULT_CALENDAR)


def geo_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized city and state for each zip prefix."""
    return dimensions.build_geo_map(ParquetFolder(spark, data_dir)["stg_geolocation"])


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per account, with location looked up by zip prefix."""
    return _party_dimension(spark, data_dir, CUSTOMER)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension: one row per seller, with location looked up by zip prefix."""
    return _party_dimension(spark, data_dir, SELLER)


def dim_region_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state name and region of each customer and seller, null for unmatched states."""
    mart = open_mart(spark, data_dir)

    def get_party_regions(party: Party) -> DataFrame:
        members = mart.members(party, party.state).where(F.isnotnull(party.id))
        return dimensions.with_regions(
            members, party, mart.tables["state_regions"]
        ).selectExpr(
            f"'{party.name}' AS party",
            f"{party.id} AS natural_id",
            f"{party.state} AS state",
            f"{party.state_name} AS state_name",
            f"{party.region} AS region_name",
        )

    return union_all(get_party_regions(party) for party in PARTIES)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line item's price and freight as the load does, and classify their raw formats."""
    price = F.col("price")
    freight = F.col("freight_value")
    return ParquetFolder(spark, data_dir)["stg_order_items"].select(
        "src_seq",
        lenient_amount(price).alias("price"),
        lenient_amount(freight).alias("freight_value"),
        amount_form(price).alias("price_form"),
        amount_form(freight).alias("freight_form"),
    )


def parse_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order row's five timestamps as the load does, and count the malformed values."""
    return fact.with_milestone_timestamps(
        ParquetFolder(spark, data_dir)["stg_orders"]
    ).select(
        "src_seq",
        *(milestone.time for milestone in MILESTONES),
        fact.count_malformed_milestones().alias("malformed_count"),
    )


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item count, price, freight and first seller for each order with line items."""
    return fact.order_totals(ParquetFolder(spark, data_dir)["stg_order_items"])


def delivery_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's durations, including negatives that the fact table stores as null."""
    orders = fact.parse_orders(ParquetFolder(spark, data_dir)["stg_orders"])
    return fact.with_signed_measures(orders).select(
        "src_seq", "order_id", *TIME_MEASURES, "is_late_delivery_flag"
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to order, customer and seller IDs.

    Keys start at 1 for each entity and follow natural key order.
    """
    staging = ParquetFolder(spark, data_dir)
    natural_ids = union_all(
        staging[f"stg_{entity}s"].selectExpr(
            f"'{entity}' AS entity", f"{entity}_id AS natural_id"
        )
        for entity in ("order", "customer", "seller")
    )
    return add_row_number(
        natural_ids.dropna().distinct(),
        "surrogate_key",
        ["natural_id"],
        within=["entity"],
    )


def dimensions_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish both party dimensions in one release and summarize their rows by party and state."""
    release = star.publish_dimensions(
        warehouse or Warehouse.scratch(spark), ParquetFolder(spark, data_dir)
    )
    members = union_all(
        release[party.dimension].selectExpr(
            f"'{party.name}' AS party",
            f"{party.state} AS state",
            f"{party.city} AS city",
            f"{party.key} AS key",
            "is_current",
        )
        for party in PARTIES
    )
    return members.groupBy("party", "state").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("key").alias("distinct_keys"),
        F.count_if("is_current").alias("current_rows"),
        F.count_distinct("city").alias("cities"),
        F.count_if(F.col("city") == UNKNOWN_CITY).alias("unknown_city_rows"),
    )


def fact_order_delivery(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the star schema and return the fact table, showing only IDs found in a dimension."""
    release = star.publish_star(
        warehouse or Warehouse.scratch(spark), ParquetFolder(spark, data_dir)
    )
    return star.with_matched_ids(release[FACT.name])


def star_sql_report(
    spark: SparkSession, data_dir: str, query: str = QUARTERLY_TRADE
) -> DataFrame:
    """Publish the star schema and run a SQL query against it, as a reporting tool would."""
    release = star.publish_star(
        Warehouse.scratch(spark), ParquetFolder(spark, data_dir)
    )
    return query_tables(query, release)


def dependent_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = EARLIER_STAR_CUTOFF,
) -> DataFrame:
    """Reload a star schema's dimensions and return each order's zip prefixes before and after."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staging = ParquetFolder(spark, data_dir)
    baseline_staging = StagingAsOf(staging, cutoff, [CUSTOMERS, SELLERS, GEOLOCATION])

    def get_order_zip_prefixes(release: Release, suffix: str) -> DataFrame:
        df = release[FACT.name]
        for party in PARTIES:
            df = star.join_party_dimension(df, release, party, party.zip)
        return df.selectExpr(
            "src_seq",
            "order_id",
            *(f"{p.zip} AS {p.name}_zip_{suffix}" for p in PARTIES),
        )

    before_df = get_order_zip_prefixes(
        star.publish_star(warehouse, baseline_staging), "before"
    ).drop("order_id")
    after_df = get_order_zip_prefixes(star.publish_star(warehouse, staging), "after")
    return after_df.join(before_df, "src_seq", "left").select(
        "src_seq",
        "order_id",
        *(
            f"{party.name}_zip_{suffix}"
            for party in PARTIES
            for suffix in ("before", "after")
        ),
    )


def enforced_publish(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = EARLIER_STAR_CUTOFF,
) -> DataFrame:
    """Try to replace a baseline star schema with constraints enforced, and report violations."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staging = ParquetFolder(spark, data_dir)
    star.publish_star(warehouse, StagingAsOf(staging, cutoff))
    return star.publish_star_enforced(warehouse, staging)


def fact_load_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish valid fact rows, quarantine invalid ones and return each row's outcome.

    The outcome is either ``published`` or the reason the row was quarantined.
    """
    staging = ParquetFolder(spark, data_dir)
    load = (warehouse or Warehouse.scratch(spark)).begin()
    star.write_dimensions(load, staging)
    star.write_fact_with_quarantine(load, staging)
    release = load.publish()
    published_df = release[FACT.name].selectExpr(
        "src_seq", "order_id", "'published' AS outcome"
    )
    quarantined_df = release[star.QUARANTINE_TABLE].selectExpr(
        "src_seq", "order_id", "reason AS outcome"
    )
    return published_df.unionByName(quarantined_df)


def _party_dimension(spark: SparkSession, data_dir: str, party: Party) -> DataFrame:
    staging = ParquetFolder(spark, data_dir)
    zip_lookup = dimensions.materialize_geo_map(staging)
    return dimensions.build_party_dimension(
        party, staging[party.staging], zip_lookup, utc_now()
    )
