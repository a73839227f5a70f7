"""Nightly job that merges incremental CSV extracts into the stored star schema.

After each delivery, the star schema matches a full refresh over all rows received so far, with
orders deduplicated to their latest row. Unlike a full refresh, surrogate keys stay stable and
unaffected rows are not rewritten.
"""

import posixpath
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.dates import utc_now
from parcelstar.incremental.fact import LEDGER, write_run
from parcelstar.incremental.repair import write_repaired_keys
from parcelstar.incremental.runs import (
    MergeError,
    Run,
    split_existing_and_new,
    upsert_with_key_check,
)
from parcelstar.operators.joins import semi_join, anti_join
from parcelstar.operators.shaping import conform_to_schema, union_all
from parcelstar.operators.sieve import KeySieve
from parcelstar.plans import dimensions, star
from parcelstar.plans.dimensions import DEFAULT_CALENDAR, DateRange
from parcelstar.plans.staging import (
    FAILED,
    LOADED,
    default_manifest,
    get_high_water_mark,
    write_staging,
)
from parcelstar.schemas import (
    DIM_DATE,
    FEEDS,
    PARTIES,
    STAGING_TABLES,
    STAR_TABLES,
    Party,
)
from parcelstar.session import run_concurrently
from parcelstar.sources.tables import TableProvider, literal_table, materialized
from parcelstar.sources.warehouse import Load, Release, Warehouse

DELIVERIES = "deliveries"
GEO_MAP = "geo_map"


def load_delivery(
    spark: SparkSession,
    folder: str,
    warehouse_root: str,
    strict: bool = False,
    multiline: bool = False,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> Release:
    """Atomically append a folder's ``<feed>.csv`` files to staging and merge into the star schema.

    Unmatched orders and items are buffered between calls, and late-arriving customers, sellers and
    zip prefixes correct earlier rows. A feed without a file is treated as having no new rows. If
    an extract fails or none is found, ``MergeError`` is raised and nothing changes. Reloading a
    folder with the same name and records is a no-op. ``calendar`` only applies to the first
    delivery.
    """
    warehouse = Warehouse(spark, warehouse_root)
    load = warehouse.begin()
    if star.MAINTAINED_BY_DELIVERIES not in load.marks:
        _bootstrap_star(load, calendar)
    batch = _stage_extracts(load, folder, strict, multiline)
    name = posixpath.basename(folder.rstrip("/"))
    checksum = _checksum(batch)
    if _is_already_merged(load, name, checksum):
        return warehouse.current()

    run_number = load.marks[DELIVERIES] = load.marks.get(DELIVERIES, 0) + 1
    load_time = utc_now()
    new_locations = _extend_geo_map(load, batch["stg_geolocation"])
    run_concurrently(
        spark,
        lambda p: _merge_party_dimension(load, p, batch, new_locations, load_time),
        PARTIES,
    )
    write_repaired_keys(load)
    write_run(load, batch, Run(run_number))
    ddl = "number int, name string, checksum string, loaded_at timestamp_ntz"
    load.append(
        DELIVERIES, literal_table(spark, [(run_number, name, checksum, load_time)], ddl)
    )
    return load.publish()


def _bootstrap_star(load: Load, calendar: DateRange) -> None:
    """Initialize an empty star schema, or rebuild it from the rows staged by a full refresh."""
    load.drop(LEDGER)
    load.drop(GEO_MAP)
    load.declare(*STAGING_TABLES, *STAR_TABLES)
    if any(load.was_written(table.name) for table in STAGING_TABLES):
        star.write_dimensions(load, load, calendar, load.get("state_regions"))
        _extend_geo_map(load, load["stg_geolocation"])
        write_run(load, load, Run(0))
    elif any(load.was_written(table.name) for table in STAR_TABLES):
        raise MergeError(
            "The warehouse has a star, but not the staged rows that it was built from"
        )
    else:
        load.replace(
            DIM_DATE.name, dimensions.build_calendar(load.warehouse.spark, calendar)
        )
    load.marks[star.MAINTAINED_BY_DELIVERIES] = True


def _stage_extracts(
    load: Load, folder: str, strict: bool, multiline: bool
) -> dict[str, DataFrame]:
    """Append the extracts to staging and return each staging table's new rows."""
    high_water_marks = {
        feed.table.name: get_high_water_mark(load, feed) for feed in FEEDS.values()
    }
    outcomes = write_staging(
        load, default_manifest(folder), strict, multiline, append=True
    )
    statuses = {outcome.status for outcome in outcomes}
    if FAILED in statuses or LOADED not in statuses:
        raise MergeError(" ".join(str(o) for o in outcomes if o.status != LOADED))
    return {
        name: load[name].where(F.col("src_seq") > seq)
        for name, seq in high_water_marks.items()
    }


def _checksum(batch: TableProvider) -> str:
    feed_dfs = (batch[feed.table.name].select(*feed.columns) for feed in FEEDS.values())
    hashes = union_all(
        df.selectExpr("xxhash64(to_json(struct(*))) AS hash") for df in feed_dfs
    )
    return str(hashes.agg(F.sum(F.col("hash").cast("decimal(38,0)"))).first()[0])


def _is_already_merged(load: Load, name: str, checksum: str) -> bool:
    is_same_delivery = (F.col("name") == name) & (F.col("checksum") == checksum)
    return DELIVERIES in load and not load[DELIVERIES].where(is_same_delivery).isEmpty()


def _extend_geo_map(load: Load, geolocation: DataFrame) -> DataFrame:
    """Append new zip prefixes to the geo map and return the appended rows.

    The map is append-only because a prefix's first row permanently determines its location.
    """
    locations = dimensions.build_geo_map(geolocation)
    if GEO_MAP in load:
        locations = anti_join(locations, load[GEO_MAP], "zip_code_prefix")
    return load.append(GEO_MAP, locations)


def _merge_party_dimension(
    load: Load,
    party: Party,
    batch: TableProvider,
    new_locations: DataFrame,
    load_time: datetime,
) -> None:
    """Upsert the batch's members and any existing members whose zip prefix is newly mapped."""
    latest = dimensions.get_latest_party_rows(party, batch[party.staging])
    members = dimensions.as_current_members(latest, party, load_time).drop("src_seq")
    with materialized(members, "arrived") as incoming:
        merged = incoming
        if load.was_written(party.dimension):
            updates, inserts = split_existing_and_new(
                incoming, load, party.dimension, party.id
            )
            existing = load[party.dimension]
            candidates, _ = KeySieve.of(incoming, party.id).split(existing)
            update_ids = updates.selectExpr(f"{party.id} AS sent_id")
            matched = candidates.join(
                update_ids, F.expr(f"{party.id} <=> sent_id")
            ).drop("sent_id")
            new_prefixes = new_locations.selectExpr(f"zip_code_prefix AS {party.zip}")
            newly_mapped = semi_join(existing, new_prefixes, party.zip)
            affected = matched.unionByName(newly_mapped).select(*incoming.columns)
            merged = _apply_scd1_updates(affected, updates, party).unionByName(inserts)
        enriched = dimensions.with_place(merged, party, load[GEO_MAP])
        if "state_regions" in load:
            enriched = dimensions.with_regions(enriched, party, load["state_regions"])
        upsert_with_key_check(
            load, party.table, conform_to_schema(enriched, party.table), party.id
        )


def _apply_scd1_updates(
    existing: DataFrame, updates: DataFrame, party: Party
) -> DataFrame:
    """Overwrite member attributes with updates, preserving the surrogate key and start date."""
    combined = existing.selectExpr("*", "0 AS turn").unionByName(
        updates.selectExpr("*", "1 AS turn")
    )
    preserved_cols = (party.key, "effective_start_date")
    return combined.groupBy(party.id).agg(
        *(F.min_by(c, "turn").alias(c) for c in preserved_cols),
        *(
            F.max_by(c, "turn").alias(c)
            for c in updates.drop(party.id, *preserved_cols).columns
        ),
    )
