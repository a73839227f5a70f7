"""Builders for the date, customer and seller dimensions and the zip prefix lookup."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.dates import calendar_attributes, date_key, timestamp_literal
from parcelstar.functions.keys import key_from_position
from parcelstar.functions.text import normalize_city, normalize_state, zip_as_string
from parcelstar.operators.dedup import keep_first, keep_last
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.shaping import conform_to_schema, require_columns
from parcelstar.schemas import DIM_DATE, UNKNOWN_CITY, UNKNOWN_STATE, Party
from parcelstar.sources.tables import TableProvider, materialize


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day in a ``full_date`` column."""
        offsets = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        day = F.date_add(F.lit(self.first), F.col("id").cast("int"))
        return offsets.select(day.alias("full_date"))

    def covers(self, day: Column) -> Column:
        return day.between(F.lit(self.first), F.lit(self.last))


DEFAULT_CALENDAR = DateRange(date(2016, 1, 1), date(2019, 12, 31))


def build_calendar(
    spark: SparkSession, span: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the date dimension for the given date range."""
    attributes = {"date_key": date_key("full_date"), **calendar_attributes("full_date")}
    return conform_to_schema(span.days(spark).withColumns(attributes), DIM_DATE)


def select_zip_locations(geolocation: DataFrame) -> DataFrame:
    """Select ``zip_code_prefix`` and the raw ``city`` and ``state``, dropping null prefixes."""
    return geolocation.selectExpr(
        "geolocation_zip_code_prefix AS zip_code_prefix",
        "geolocation_city AS city",
        "geolocation_state AS state",
        "src_seq",
    ).where("zip_code_prefix IS NOT NULL")


def normalize_city_state(rows: DataFrame) -> DataFrame:
    """Normalize the case of ``city`` and ``state`` and trim surrounding whitespace."""
    return rows.withColumns(
        {"city": normalize_city("city"), "state": normalize_state("state")}
    )


def build_geo_map(geolocation: DataFrame) -> DataFrame:
    """Map each ``zip_code_prefix`` to the normalized ``city`` and ``state`` of its first row."""
    deduplicated_df = keep_first(select_zip_locations(geolocation), ["zip_code_prefix"])
    return normalize_city_state(deduplicated_df).drop("src_seq")


def materialize_geo_map(staging: TableProvider) -> DataFrame:
    """Build and eagerly materialize the zip prefix lookup.

    The optimizer cannot estimate how much smaller the lookup is than its source. Materializing it
    gives it a known size, so it is broadcast if it fits, before party rows are shuffled by prefix.
    """
    return materialize(build_geo_map(staging["stg_geolocation"]), "geo-map")


def select_party_columns(
    party: Party, staged_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select a dimension's source columns, omitting the party's own unreliable city and state."""
    columns = ["src_seq", party.id, *party.other_ids, party.zip, *extra_columns]
    require_columns(staged_df, columns, party.staging)
    return staged_df.select(*columns).withColumn(
        party.zip, zip_as_string(F.col(party.zip))
    )


def get_latest_party_rows(party: Party, staged_df: DataFrame) -> DataFrame:
    """Return the latest staged row for each ID. Null IDs are deduplicated as one group."""
    return keep_last(select_party_columns(party, staged_df), [party.id])


def with_place(rows: DataFrame, party: Party, geo_map: DataFrame) -> DataFrame:
    """Look up the party's city and state by zip prefix, filling nulls with per-column defaults."""
    locations = geo_map.selectExpr(
        f"zip_code_prefix AS {party.zip}",
        f"city AS {party.city}",
        f"state AS {party.state}",
    )
    defaults = {party.city: UNKNOWN_CITY, party.state: UNKNOWN_STATE}
    return lookup_join(rows, locations, party.zip).fillna(defaults)


def as_current_members(
    rows: DataFrame, party: Party, effective_from: Column | datetime
) -> DataFrame:
    """Add a surrogate key and open-ended SCD Type 2 columns, starting at a fixed or per-row time."""
    start = (
        timestamp_literal(effective_from)
        if isinstance(effective_from, datetime)
        else effective_from
    )
    return rows.withColumns(
        {
            party.key: key_from_position(F.col("src_seq")),
            party.state_name: F.lit(None).cast("string"),
            party.region: F.lit(None).cast("string"),
            "effective_start_date": start,
            "effective_end_date": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
        }
    )


def build_party_dimension(
    party: Party, staged_df: DataFrame, geo_map: DataFrame, load_time: datetime
) -> DataFrame:
    """Build a dimension with one current row per ID, deduplicating before the zip prefix join."""
    enriched_df = with_place(get_latest_party_rows(party, staged_df), party, geo_map)
    return conform_to_schema(
        as_current_members(enriched_df, party, load_time), party.table
    )


def current_rows(dimension: DataFrame) -> DataFrame:
    """Return the current dimension rows. A null ``is_current`` is treated as false."""
    return dimension.where("is_current")


def with_regions(rows: DataFrame, party: Party, state_regions: DataFrame) -> DataFrame:
    """Populate the party's state name and region from a lookup with one row per ``state_code``."""
    regions = state_regions.selectExpr(
        f"state_code AS {party.state}",
        f"state_name AS {party.state_name}",
        f"region_name AS {party.region}",
    )
    return lookup_join(rows.drop(party.state_name, party.region), regions, party.state)
