"""Delivery network planning: contiguous zones and depot placement."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.geometry import cartesian_km, chord_km, nearest_centre
from parcelstar.functions.measures import sum_or_zero
from parcelstar.geography.zips import PREFIX, centroids
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.proximity import cluster_points
from parcelstar.operators.shaping import alias_columns
from parcelstar.plans.mart import Mart
from parcelstar.schemas import CUSTOMER
from parcelstar.sources.tables import literal_table, materialize


def delivery_zones(mart: Mart, reach_km: float = 5.0) -> DataFrame:
    """Cluster zip prefixes into zones by transitively linking centroids at most ``reach_km`` apart.

    Return each prefix with its ``zone_id`` (the zone's lowest prefix) and the zone's prefix and
    customer counts.
    """
    points = centroids(mart.geolocation).select(
        F.col(PREFIX).alias("id"), *alias_columns(cartesian_km("lat", "lng"))
    )
    zone_assignments = materialize(
        cluster_points(points, chord_km(reach_km)).toDF(PREFIX, "zone_id"), "zones"
    )
    customers_by_zip = mart.members(CUSTOMER, CUSTOMER.zip).groupBy(
        F.col(CUSTOMER.zip).alias(PREFIX)
    )
    zone_sizes = (
        zone_assignments.join(customers_by_zip.count(), PREFIX, "left")
        .groupBy("zone_id")
        .agg(
            F.count("*").alias("zone_prefixes"),
            sum_or_zero("count").alias("zone_customers"),
        )
    )
    return lookup_join(zone_assignments, zone_sizes, "zone_id").select(
        PREFIX, *zone_sizes.columns
    )


def get_demand_sites(mart: Mart) -> DataFrame:
    """Return each geolocated destination zip prefix with its order count as ``weight``."""
    demand = (
        mart.of_known_party(mart.facts, CUSTOMER, CUSTOMER.zip)
        .groupBy(F.col(CUSTOMER.zip).alias(PREFIX))
        .agg(F.count("*").alias("weight"))
    )
    return demand.join(centroids(mart.geolocation), PREFIX).drop("points")


def place_depots(
    sites: DataFrame, num_depots: int = 8, max_iterations: int = 20
) -> DataFrame:
    """Place depots using weighted k-means, initialized at the highest-weight sites.

    Runs Lloyd's algorithm on lat/lng degrees, since MLlib's KMeans does not accept initial
    centroids. Each iteration is one aggregation returning a row per depot. Sums are exact, so
    convergence can be detected by equality.
    """
    sites = materialize(sites, "sites")
    top_sites = (
        sites.orderBy(F.desc("weight"), PREFIX).select("lat", "lng").take(num_depots)
    )
    positions = {
        depot_id: tuple(site) for depot_id, site in enumerate(top_sites, start=1)
    }
    clusters = {}
    for _ in range(max_iterations if positions else 0):
        clusters = {
            row.depot: row
            for row in _compute_depot_centroids(sites, positions).collect()
        }
        new_positions = positions | {
            depot_id: (row.lat, row.lng) for depot_id, row in clusters.items()
        }
        if new_positions == positions:
            break
        positions = new_positions
    rows = [
        clusters.get(depot_id, (depot_id, *position, 0, 0))
        for depot_id, position in positions.items()
    ]
    schema = "depot int, lat double, lng double, sites bigint, order_count bigint"
    return literal_table(sites.sparkSession, rows, schema)


def _compute_depot_centroids(
    sites: DataFrame, positions: dict[int, tuple[float, float]]
) -> DataFrame:
    """Group sites by nearest depot and compute the weighted centroid, site count and total weight."""
    nearest_depot = nearest_centre(["lat", "lng"], positions.values())
    centroid_exprs = [
        F.expr(
            f"double(sum(CAST({axis} AS decimal(10,7)) * weight)) / sum(weight) AS {axis}"
        )
        for axis in ("lat", "lng")
    ]
    return sites.groupBy(nearest_depot.alias("depot")).agg(
        *centroid_exprs,
        F.count("*").alias("sites"),
        F.sum("weight").alias("order_count"),
    )
