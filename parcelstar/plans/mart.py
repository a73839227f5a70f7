"""The data mart used by reports and models.

It has one row per order, uses dates instead of date keys, and identifies parties by natural key.
``StagedMart`` derives it from staging, so a report computes only the columns that it needs.
``StoredMart`` reads it from a published star schema. Both return the same results.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.dates import date_of_key
from parcelstar.functions.measures import TIME_MEASURES
from parcelstar.operators.dedup import keep_last
from parcelstar.operators.joins import lookup_join
from parcelstar.plans import dimensions, fact
from parcelstar.plans.dimensions import DEFAULT_CALENDAR, DateRange
from parcelstar.schemas import (
    DIM_DATE,
    FACT,
    MILESTONES,
    UNKNOWN_CITY,
    UNKNOWN_STATE,
    Party,
)
from parcelstar.sources.tables import ParquetFolder, TableProvider

_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "seller_id",
    "order_status",
    *TIME_MEASURES,
    "is_late_delivery_flag",
    "item_count",
    "total_price",
    "total_freight_value",
)


class Mart(ABC):
    """Base class exposing the staging tables and the facts and dimensions derived from them."""

    calendar: DateRange

    def __init__(self, spark: SparkSession, tables: TableProvider):
        self.spark = spark
        self.tables = tables

    @property
    @abstractmethod
    def facts(self) -> DataFrame:
        """The latest fact row for each order. Milestone dates outside the calendar are null."""

    @abstractmethod
    def members(self, party: Party, *columns: str) -> DataFrame:
        """Return the natural key and ``columns`` from the party's current dimension rows."""

    @cached_property
    def orders(self) -> DataFrame:
        """The latest row for each order with parsed timestamps, including orders without items."""
        return fact.get_latest_orders(self.tables["stg_orders"])

    @property
    def items(self) -> DataFrame:
        return self.tables["stg_order_items"]

    @property
    def geolocation(self) -> DataFrame:
        return self.tables["stg_geolocation"]

    @cached_property
    def geo_map(self) -> DataFrame:
        return dimensions.materialize_geo_map(self.tables)

    def with_party(self, df: DataFrame, party: Party, *columns: str) -> DataFrame:
        """Left join ``columns`` from the party dimension.

        Unmatched rows get the default city and state, and nulls for the other joined columns.
        """
        enriched_df = lookup_join(df, self.members(party, *columns), party.id)
        defaults = {party.city: UNKNOWN_CITY, party.state: UNKNOWN_STATE}
        fill_values = {
            name: default for name, default in defaults.items() if name in columns
        }
        return enriched_df.fillna(fill_values) if fill_values else enriched_df

    def of_known_party(self, df: DataFrame, party: Party, *columns: str) -> DataFrame:
        """Inner join ``columns`` from the party dimension, dropping unmatched rows."""
        return lookup_join(df, self.members(party, *columns), party.id, "inner")


class StagedMart(Mart):
    """A mart computed on the fly from the five staging tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: TableProvider,
        calendar: DateRange = DEFAULT_CALENDAR,
    ):
        super().__init__(spark, tables)
        self.calendar = calendar

    @cached_property
    def facts(self) -> DataFrame:
        # Both sides of the join already have one row per order and are partitioned by order_id.
        measures_df = fact.with_measures(
            self.orders.join(fact.order_totals(self.items), "order_id")
        )
        milestone_dates = {m.date: F.to_date(m.time) for m in MILESTONES}
        date_columns = [
            F.when(self.calendar.covers(day), day).alias(name)
            for name, day in milestone_dates.items()
        ]
        return measures_df.select(*_FACT_COLUMNS, *date_columns)

    def members(self, party: Party, *columns: str) -> DataFrame:
        df = dimensions.get_latest_party_rows(party, self.tables[party.staging])
        if party.city in columns or party.state in columns:
            df = dimensions.with_place(df, party, self.geo_map)
        return df.select(party.id, *columns)


class StoredMart(Mart):
    """A mart read from a warehouse release containing the staging tables and star schema."""

    @cached_property
    def calendar(self) -> DateRange:
        date_bounds = (
            self.tables[DIM_DATE.name]
            .agg(F.min("full_date"), F.max("full_date"))
            .first()
        )
        return DateRange(*date_bounds)

    @cached_property
    def facts(self) -> DataFrame:
        date_columns = [date_of_key(F.col(m.key)).alias(m.date) for m in MILESTONES]
        return keep_last(self.tables[FACT.name], ["order_id"]).select(
            *_FACT_COLUMNS, *date_columns
        )

    def members(self, party: Party, *columns: str) -> DataFrame:
        return dimensions.current_rows(self.tables[party.dimension]).select(
            party.id, *columns
        )


def open_mart(spark: SparkSession, data_dir: str) -> Mart:
    """Open a mart over a directory of Parquet staging tables."""
    return StagedMart(spark, ParquetFolder(spark, data_dir))
