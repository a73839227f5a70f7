"""Repair of unknown foreign keys in the fact table caused by late-arriving dimension members."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.dates import utc_now
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.ordered import add_row_number
from parcelstar.operators.shaping import conform_to_schema
from parcelstar.plans import dimensions, star
from parcelstar.schemas import DIM_DATE, FACT, PARTIES, UNKNOWN_KEY, Party
from parcelstar.session import run_concurrently
from parcelstar.sources.tables import TableProvider, materialized
from parcelstar.sources.warehouse import Load, Release, Warehouse


def publish_dimensions(warehouse: Warehouse, staging: TableProvider) -> Release:
    """Publish dimensions for incremental fact loads: a full load first, then only new members."""
    if warehouse.current().was_written(DIM_DATE.name):
        return repair_unknown_keys(warehouse, staging)
    return star.publish_dimensions(warehouse, staging)


def repair_unknown_keys(warehouse: Warehouse, staging: TableProvider) -> Release:
    """Insert staged parties missing from the dimensions and resolve unknown foreign keys to them.

    Existing dimension rows and all other fact values are unchanged, and only repaired fact rows
    are written. The repair is idempotent.
    """
    load = warehouse.begin()
    geo_map = dimensions.materialize_geo_map(staging)
    run_concurrently(
        warehouse.spark,
        lambda party: _insert_new_members(load, party, staging, geo_map),
        PARTIES,
    )
    write_repaired_keys(load)
    return load.publish()


def write_repaired_keys(load: Load) -> None:
    """Update fact rows whose unknown foreign keys now resolve against the load's dimensions."""
    if not load.was_written(FACT.name):
        return
    has_unknown_key = reduce(
        operator.or_, (F.col(p.key) == UNKNOWN_KEY for p in PARTIES)
    )
    upsert_key = load.upsert_key(FACT.name) or [FACT.primary_key]
    with materialized(
        load[FACT.name].where(has_unknown_key), "waiting-orders"
    ) as unresolved:
        load.upsert(FACT.name, _resolve_unknown_keys(unresolved, load), upsert_key)


def _resolve_unknown_keys(unresolved: DataFrame, release: Release) -> DataFrame:
    fact_rows = unresolved
    for party in PARTIES:
        orphans = unresolved.where(F.col(party.key) == UNKNOWN_KEY)
        members = dimensions.current_rows(
            release.rows_to_join(party.dimension, orphans, party.id)
        )
        key_lookup = members.selectExpr(
            party.id,
            f"{UNKNOWN_KEY}L AS {party.key}",
            f"{party.key} AS new_{party.key}",
        )
        fact_rows = lookup_join(fact_rows, key_lookup, [party.id, party.key])
    repaired = fact_rows.dropna(
        how="all", subset=[f"new_{p.key}" for p in PARTIES]
    ).withColumns({p.key: F.coalesce(f"new_{p.key}", p.key) for p in PARTIES})
    return repaired.select(*unresolved.columns)


def _insert_new_members(
    load: Load, party: Party, staging: TableProvider, geo_map: DataFrame
) -> None:
    """Append staged members that are missing from the dimension.

    Surrogate keys continue from the current maximum, because staging may have been reloaded.
    """
    existing = load[party.dimension]
    staged = staging[party.staging].where(F.isnotnull(party.id))
    latest = dimensions.get_latest_party_rows(party, staged)
    # Both sides are already deduplicated and partitioned by the join key.
    missing = latest.join(existing.select(party.id).distinct(), party.id, "left_anti")
    numbered = add_row_number(missing, "number", [party.id])
    max_key = existing.agg(F.greatest(F.max(party.key), F.lit(0))).scalar()
    new_members = dimensions.as_current_members(
        dimensions.with_place(numbered, party, geo_map), party, utc_now()
    ).withColumn(party.key, max_key + F.col("number"))
    load.append(party.dimension, conform_to_schema(new_members, party.table))
