"""Zip prefix centroids, and data quality checks for the prefix-to-location lookup (geo map)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.geometry import haversine_km
from parcelstar.functions.parsing import parse_number
from parcelstar.functions.text import normalize_city, normalize_state, strip_accents
from parcelstar.operators.dedup import keep_last
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.ordered import Ordered
from parcelstar.operators.quantiles import compute_medians
from parcelstar.operators.shaping import union_all
from parcelstar.plans.dimensions import select_zip_locations, normalize_city_state
from parcelstar.plans.mart import Mart
from parcelstar.schemas import PARTIES, Party
from parcelstar.sources.tables import materialize

PREFIX = "zip_code_prefix"

# At six decimal places, a 0.01-degree bucket holds at most 10,000 distinct values.
_DEGREE_BLOCK = 0.01


def centroids(geolocation: DataFrame) -> DataFrame:
    """Return the number of ``points`` and the median ``lat`` and ``lng`` for each zip prefix.

    Medians are robust to outliers such as zeroed coordinates or missing signs. Rows with an
    unparseable or out-of-range coordinate are ignored.
    """
    parsed = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(PREFIX),
        parse_number(F.col("geolocation_lat")).alias("lat"),
        parse_number(F.col("geolocation_lng")).alias("lng"),
    )
    valid_point = F.expr(
        "IF(abs(lat) <= 90 AND abs(lng) <= 180, array(lat, lng), NULL)"
    )
    coordinates = parsed.select(
        PREFIX, F.posexplode(valid_point).alias("axis", "degrees")
    )
    return (
        compute_medians(coordinates, [PREFIX, "axis"], "degrees", _DEGREE_BLOCK)
        .groupBy(PREFIX)
        .agg(
            F.max("value_count").alias("points"),
            F.min_by("median", "axis").alias("lat"),
            F.max_by("median", "axis").alias("lng"),
        )
    )


def with_distance(df: DataFrame, mart: Mart, *columns: str) -> DataFrame:
    """Add the seller-to-customer ``distance_km`` and the requested dimension ``columns``."""
    zip_centroids = materialize(centroids(mart.geolocation).drop("points"), "centroids")
    coordinate_cols = []
    for party in PARTIES:
        lat = f"{party.name}_lat"
        lng = f"{party.name}_lng"
        members = mart.members(
            party, party.zip, *(c for c in columns if c in party.table.columns)
        )
        geocoded = lookup_join(
            members, zip_centroids.toDF(party.zip, lat, lng), party.zip
        )
        df = lookup_join(df, geocoded.drop(party.zip), party.id)
        coordinate_cols += [lat, lng]
    distance = haversine_km(*map(F.col, coordinate_cols))
    return df.withColumn("distance_km", distance).drop(*coordinate_cols)


def find_place_conflicts(geolocation: DataFrame) -> DataFrame:
    """Find prefixes with multiple locations and flag whether the geo map uses the most frequent."""
    location_counts = (
        normalize_city_state(select_zip_locations(geolocation))
        .groupBy(PREFIX, "city", "state")
        .agg(F.count("*").alias("rows"), F.min("src_seq").alias("src_seq"))
    )
    is_complete = F.expr("city IS NOT NULL AND state IS NOT NULL")
    location = F.struct("city", "state")
    by_frequency = F.struct(
        (-F.col("rows")).alias("minus_rows"), location.alias("place")
    )
    return (
        location_counts.groupBy(PREFIX)
        .agg(
            F.count_if(is_complete).alias("places"),
            F.sum(F.when(is_complete, F.col("rows"))).alias("row_count"),
            F.min(F.when(is_complete, by_frequency)).alias("majority"),
            F.min_by(location, "src_seq").alias("mapped"),
        )
        .where("places > 1")
        .selectExpr(
            PREFIX,
            "places",
            "row_count",
            "majority.place.city AS majority_city",
            "majority.place.state AS majority_state",
            "-majority.minus_rows AS majority_rows",
            "mapped <=> majority.place AS map_agrees",
        )
    )


def nearest_mapped_prefixes(mart: Mart) -> DataFrame:
    """For each unmapped five-digit prefix in use, find the numerically nearest one with a location.

    Used and mapped prefixes are sorted together, so each is compared with only two neighbours.
    """
    is_five_digits = F.col(PREFIX).rlike(r"\A[0-9]{5}\z")
    used_prefixes = (
        union_all(
            mart.members(party, party.zip).selectExpr(
                f"{party.zip} AS {PREFIX}", f"'{party.name}' AS party"
            )
            for party in PARTIES
        )
        .where(is_five_digits)
        .groupBy(PREFIX)
        .agg(
            *(F.count_if(F.col("party") == p.name).alias(f"{p.name}s") for p in PARTIES)
        )
    )
    mapped_prefixes = mart.geo_map.where(is_five_digits).selectExpr(
        PREFIX,
        "true AS is_mapped",
        f"IF(city <> '' AND state <> '', struct({PREFIX} AS nearest_prefix, city, state), NULL)"
        " AS place",
    )

    def distance_to(side: str) -> Column:
        return F.abs(
            F.col(f"{side}.nearest_prefix").cast("int") - F.col(PREFIX).cast("int")
        )

    nearest = F.when(
        distance_to("above") < distance_to("below"), F.col("above")
    ).otherwise(F.coalesce("below", "above"))
    return (
        Ordered.by(used_prefixes.join(mapped_prefixes, PREFIX, "full"), PREFIX)
        .with_previous("below", F.col("place"))
        .with_next("above", F.col("place"))
        .rows.where("is_mapped IS NULL")
        .withColumn("nearest", nearest)
        .select(PREFIX, "customers", "sellers", "nearest.*")
    )


def address_mismatches(mart: Mart) -> DataFrame:
    """Find parties whose staged city (ignoring accents) or state differs from the geo map."""

    def get_staged_addresses(party: Party) -> DataFrame:
        staged = mart.tables[party.staging].where(F.isnotnull(party.id))
        return keep_last(staged, [party.id]).select(
            F.lit(party.name).alias("party"),
            F.col(party.id).alias("natural_id"),
            normalize_city(party.city).alias("own_city"),
            normalize_state(party.state).alias("own_state"),
            F.col(party.zip).alias(PREFIX),
        )

    def differs(name: str) -> Column:
        mismatch = F.expr(
            f"own_{name} <> '' AND map_{name} <> '' AND own_{name} <> map_{name}"
        )
        return F.coalesce(mismatch, F.lit(False))

    geo_map = mart.geo_map.toDF(PREFIX, "map_city", "map_state")
    unaccented_differs = strip_accents("own_city") != strip_accents("map_city")
    return (
        lookup_join(
            union_all(get_staged_addresses(p) for p in PARTIES),
            geo_map,
            PREFIX,
            "inner",
        )
        # Filter first so that accent stripping only runs on the few mismatched rows.
        .where(differs("city") | differs("state"))
        .withColumns(
            {
                "city_differs": differs("city") & unaccented_differs,
                "state_differs": differs("state"),
            }
        )
        .where("city_differs OR state_differs")
        .drop(PREFIX)
    )
