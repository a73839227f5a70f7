"""Geography jobs that run on a directory of Parquet staging tables."""

from pyspark.sql import DataFrame, SparkSession

from parcelstar.geography import city_names, network, zips
from parcelstar.plans.mart import open_mart
from parcelstar.sources.tables import ParquetFolder


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust centroid for each zip prefix."""
    return zips.centroids(ParquetFolder(spark, data_dir)["stg_geolocation"])


def zip_place_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prefixes with conflicting locations, where the zip lookup keeps only the first row."""
    return zips.find_place_conflicts(ParquetFolder(spark, data_dir)["stg_geolocation"])


def unmapped_zip_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a fallback location for each unmapped customer or seller zip prefix."""
    return zips.nearest_mapped_prefixes(open_mart(spark, data_dir))


def address_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and sellers whose dimension location differs from their source address."""
    return zips.address_mismatches(open_mart(spark, data_dir))


def city_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize city names across the customer, seller and geolocation feeds."""
    return city_names.standardize_spellings(
        city_names.extract_city_mentions(ParquetFolder(spark, data_dir))
    )


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zip prefixes into zones with a 5 km linkage distance and count their customers."""
    return network.delivery_zones(open_mart(spark, data_dir))


def depot_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose eight depot locations by clustering order destinations."""
    return network.place_depots(network.get_demand_sites(open_mart(spark, data_dir)))
