"""Incremental merges into a party dimension: SCD Type 1 (overwrite) and Type 2 (history)."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.dates import timestamp_literal, utc_now
from parcelstar.incremental.runs import Run, upsert_with_key_check, union_with_existing
from parcelstar.operators.dedup import keep_last
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.ordered import Ordered, as_of_join
from parcelstar.operators.shaping import conform_to_schema
from parcelstar.plans.dimensions import (
    as_current_members,
    current_rows,
    get_latest_party_rows,
    select_party_columns,
    with_place,
)
from parcelstar.schemas import UNKNOWN_CITY, UNKNOWN_STATE, Party
from parcelstar.sources.tables import materialize
from parcelstar.sources.warehouse import Load, Warehouse

_START = "effective_start_date"
_END = "effective_end_date"

# Earlier than any parseable timestamp.
_MIN_EFFECTIVE_DATE = datetime(1677, 1, 1)


def upsert_members(
    warehouse: Warehouse, party: Party, staged: DataFrame, geo_map: DataFrame, run: Run
) -> bool:
    """Upsert a run's members (SCD Type 1). Return False if the run was already applied.

    Attributes come from the row with the highest ``src_seq`` so far. Surrogate keys and start
    dates are preserved, so existing fact rows stay valid. Rows also include ``src_seq``,
    ``first_run`` and ``last_run``.
    """

    def write(load: Load) -> None:
        latest = get_latest_party_rows(
            party, run.rows_of(staged).where(F.isnotnull(party.id))
        )
        incoming = as_current_members(latest, party, utc_now()).withColumns(
            {"first_run": F.lit(run.number), "last_run": F.lit(run.number)}
        )
        combined = union_with_existing(
            materialize(incoming, "arrived"), load, party.dimension, party.id
        )
        preserved_cols = (party.key, _START, "first_run")
        update_cols = [
            c
            for c in combined.columns
            if c not in (party.id, *preserved_cols, "last_run")
        ]
        merged = combined.groupBy(party.id).agg(
            *(F.min_by(c, "first_run").alias(c) for c in preserved_cols),
            *(F.max_by(c, "src_seq").alias(c) for c in update_cols),
            F.max("last_run").alias("last_run"),
        )
        enriched = with_place(merged, party, geo_map)
        dim_rows = conform_to_schema(
            enriched, party.table, "src_seq", "first_run", "last_run"
        )
        upsert_with_key_check(load, party.table, dim_rows, party.id)

    return warehouse.apply_once(f"upsert_{party.dimension}", run.number, write)


def extend_history(
    warehouse: Warehouse, party: Party, staged: DataFrame, geo_map: DataFrame, run: Run
) -> bool:
    """Merge a run's changes as SCD Type 2 versions. Return False if the run was already applied.

    A version is effective from the load time of its change until that of the next change. Expired
    and new versions are published atomically, so a member always has exactly one current row.
    Each version also includes the ``src_seq`` of its source row.
    """

    def write(load: Load) -> None:
        incoming = materialize(_build_snapshots(party, run.rows_of(staged)), "arrived")
        snapshots = current_rows(
            union_with_existing(incoming, load, party.dimension, party.id)
        )
        versions = (
            _detect_changes(snapshots, party)
            .with_next(_END, F.col(_START), [party.id])
            .rows
        )
        enriched = with_place(
            versions.withColumn("is_current", F.isnull(_END)), party, geo_map
        )
        upsert_with_key_check(
            load,
            party.table,
            conform_to_schema(enriched, party.table, "src_seq"),
            party.id,
            party.key,
        )

    return warehouse.apply_once(f"history_{party.dimension}", run.number, write)


def backfill_missing_locations(
    warehouse: Warehouse, party: Party, geo_map: DataFrame
) -> None:
    """Backfill unknown locations for dimension rows whose zip prefix has since been mapped."""
    load = warehouse.begin()
    if not load.was_written(party.dimension):
        return
    existing = load[party.dimension]
    is_unknown = (F.col(party.city) == UNKNOWN_CITY) & (
        F.col(party.state) == UNKNOWN_STATE
    )
    unresolved = existing.where(is_unknown).drop(party.city, party.state)
    resolved = (
        with_place(unresolved, party, geo_map)
        .where(~is_unknown)
        .select(*existing.columns)
    )
    if not resolved.isEmpty():
        load.upsert(
            party.dimension, resolved, load.upsert_key(party.dimension) or [party.key]
        )
        load.publish()


def with_address_as_of(
    events: DataFrame,
    time_col: str,
    party: Party,
    staged: DataFrame,
    geo_map: DataFrame,
) -> DataFrame:
    """Add the party's address as of ``time_col``, plus ``version_start`` and ``moved_since``.

    Parties are loaded after their first order, so the first version also covers all earlier times.
    All added columns are null if the timestamp is null or the party is unknown.
    """
    versions = materialize(
        _detect_changes(_build_snapshots(party, staged), party).rows, "versions"
    )
    latest_zips = versions.groupBy(party.id).agg(
        F.max_by(party.zip, _START).alias("latest_zip")
    )
    backdated_start = F.least(F.col(_START), timestamp_literal(_MIN_EFFECTIVE_DATE))
    addresses = with_place(
        lookup_join(versions, latest_zips, party.id), party, geo_map
    ).select(
        party.id,
        F.when(F.isnull("_before"), backdated_start)
        .otherwise(F.col(_START))
        .alias("valid_from"),
        F.col(_START).alias("version_start"),
        party.zip,
        party.city,
        party.state,
        (F.col(party.zip) != F.col("latest_zip")).alias("moved_since"),
    )
    return as_of_join(events, addresses, party.id, time_col, "valid_from").drop(
        "valid_from"
    )


def _build_snapshots(party: Party, staged: DataFrame) -> DataFrame:
    """Return the latest row per member and load, as a version effective from the load time."""
    party_rows = select_party_columns(
        party, staged.where(F.isnotnull(party.id)), "load_timestamp"
    )
    snapshots = keep_last(party_rows, [party.id, "load_timestamp"])
    return as_current_members(snapshots, party, F.col("load_timestamp")).drop(
        "load_timestamp"
    )


def _detect_changes(snapshots: DataFrame, party: Party) -> Ordered:
    """Keep snapshots whose tracked values differ from the member's previous ones (``_before``)."""
    tracked_values = F.struct(*party.other_ids, party.zip)
    return (
        Ordered.by(snapshots, party.id, _START)
        .with_previous("_before", tracked_values, within=[party.id])
        .where(~tracked_values.eqNullSafe(F.col("_before")))
    )
