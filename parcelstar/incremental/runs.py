"""Incremental runs: consecutive load-time windows, each merged into the warehouse exactly once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.dates import timestamp_literal
from parcelstar.operators.shaping import require_columns, union_all
from parcelstar.operators.sieve import KeySieve
from parcelstar.plans.staging import filter_by_load_time
from parcelstar.schemas import Table
from parcelstar.sources.warehouse import Load, Release, Warehouse

# Default boundaries at which a backfill splits the staged history into runs.
DEFAULT_CUTOFFS = (datetime(2018, 1, 1), datetime(2019, 1, 1))


class MergeError(RuntimeError):
    """Raised when a merge is rejected because it would corrupt or omit data."""


@dataclass(frozen=True)
class Run:
    """A load-time window ``[start, end)``; ``None`` leaves that side unbounded."""

    number: int
    start: datetime | None = None
    end: datetime | None = None

    def rows_of(self, staged: DataFrame) -> DataFrame:
        return filter_by_load_time(staged, self.start, self.end)


def build_runs(cutoffs: Sequence[datetime]) -> list[Run]:
    """Split an unbounded time range at the cutoffs into contiguous runs numbered from 1."""
    windows = pairwise([None, *sorted(cutoffs), None])
    return [
        Run(number, start, end) for number, (start, end) in enumerate(windows, start=1)
    ]


def process_pending_runs(
    warehouse: Warehouse,
    job: str,
    staged_dfs: Sequence[DataFrame],
    apply_run: Callable[[Run], object],
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> None:
    """Split the job's unprocessed staged rows into runs at the cutoffs and apply each run.

    The last run ends just after the latest load timestamp, and the next call resumes from there.
    Runs are checkpointed before they are applied, so ``apply_run`` receives the same runs after an
    interruption. Late-arriving rows that fall within a checkpointed run, and rows with a null load
    timestamp, raise ``MergeError`` rather than being silently skipped.
    """
    checkpoint_key = f"runs_of_{job}"
    checkpoint = warehouse.current().marks.get(
        checkpoint_key, {"first": 1, "edges": [None], "rows": 0}
    )
    bounds = [bound and datetime.fromisoformat(bound) for bound in checkpoint["edges"]]
    covered_expr = F.count_if(
        F.col("load_timestamp") < timestamp_literal(bounds[-1] or datetime.min)
    )
    load_times = union_all(df.select("load_timestamp") for df in staged_dfs)
    count_exprs = F.count("*"), F.count("load_timestamp"), covered_expr
    max_time, row_count, non_null_count, covered_count = load_times.agg(
        F.max("load_timestamp"), *count_exprs
    ).first()
    if non_null_count < row_count:
        raise MergeError(
            f"{job} has {row_count - non_null_count} rows without a load time"
        )
    if covered_count > checkpoint["rows"]:
        raise MergeError(
            f"{job} is complete up to {bounds[-1]}, but earlier rows have been added"
        )

    end = max_time + timedelta(microseconds=1) if max_time else datetime.min
    run_ends = sorted({end, *(cutoff for cutoff in cutoffs if cutoff < end)})
    bounds += [bound for bound in run_ends if bounds[-1] is None or bound > bounds[-1]]
    runs = [
        Run(number, *span)
        for number, span in enumerate(pairwise(bounds), checkpoint["first"])
    ]

    def save_checkpoint(
        first_run: int, pending_bounds: Sequence[datetime | None]
    ) -> None:
        load = warehouse.begin()
        iso_bounds = [bound and bound.isoformat() for bound in pending_bounds]
        load.marks[checkpoint_key] = {
            "first": first_run,
            "edges": iso_bounds,
            "rows": checkpoint["rows"] + row_count - covered_count,
        }
        load.publish()

    if runs:
        save_checkpoint(runs[0].number, bounds)
        for run in runs:
            apply_run(run)
        save_checkpoint(runs[-1].number + 1, bounds[-1:])


def split_existing_and_new(
    incoming: DataFrame, release: Release, table_name: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split incoming rows into those whose key may already exist and those definitely new."""
    if not release.was_written(table_name):
        return incoming.limit(0), incoming
    existing = KeySieve.of(incoming, key).candidates(release.all_versions(table_name))
    return KeySieve.of(existing, key).split(incoming)


def union_with_existing(
    incoming: DataFrame, release: Release, table_name: str, key: str
) -> DataFrame:
    """Union the incoming rows with any existing rows that have the same keys.

    The existing table is filtered before any shuffle. A table written by a full load lacks the
    columns required for merging and is rejected.
    """
    if not release.was_written(table_name):
        return incoming
    existing = release.rows_matching(table_name, incoming, key)
    require_columns(existing, incoming.columns, table_name)
    return incoming.unionByName(existing.select(*incoming.columns))


def upsert_with_key_check(
    load: Load,
    table: Table,
    df: DataFrame,
    natural_key: str,
    upsert_key: str | None = None,
) -> None:
    """Upsert on ``upsert_key``, which defaults to ``natural_key``.

    Raise ``MergeError`` if an existing surrogate key would be reassigned to another natural key.
    """
    key = table.primary_key
    existing = load.all_versions(table.name) if load.was_written(table.name) else None
    upserted = load.upsert(table.name, df, [upsert_key or natural_key])
    if existing is None:
        return
    old_keys = KeySieve.of(upserted, key).candidates(existing.select(key, natural_key))
    new_keys = KeySieve.of(old_keys, key).candidates(
        upserted.selectExpr(key, f"{natural_key} AS claimant")
    )
    matched = old_keys.join(new_keys, key)
    if conflict := matched.where(f"NOT {natural_key} <=> claimant").first():
        raise MergeError(
            f"{key} {conflict[key]} belongs to {conflict[natural_key]} and cannot go to {conflict.claimant}:"
            " src_seq must not repeat between loads"
        )
