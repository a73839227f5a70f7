"""Bringing a stream job up to date from stored history."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from parcelstar.incremental.runs import DEFAULT_CUTOFFS, Run, process_pending_runs
from parcelstar.sources import files
from parcelstar.sources.tables import write_parquet
from parcelstar.sources.warehouse import Release, Warehouse


def run_available_now(job: DataStreamWriter) -> None:
    """Start a job from its saved progress, process all that has arrived, and stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def backfill(
    job: Callable[..., DataStreamWriter],
    histories: Sequence[DataFrame],
    warehouse: Warehouse,
    cutoffs: Sequence[datetime] = DEFAULT_CUTOFFS,
) -> Release:
    """Feed staged tables to ``job(*streams, warehouse)`` in the order in which they were loaded.

    Each window between cutoffs is copied to a landing folder in the warehouse and drained as one
    batch. The job is stopped after every window and resumes from its saved progress. A backfill
    can be run again, after an interruption or to take up the rows loaded since.
    """
    landings = [
        f"{warehouse.root}/landing/{job.__name__}-{n}" for n in range(len(histories))
    ]
    streams = [
        warehouse.spark.readStream.schema(rows.schema).parquet(f"{landing}/run-*")
        for landing, rows in zip(landings, histories)
    ]
    writer = job(*streams, warehouse)

    def feed(run: Run) -> None:
        for landing, rows in zip(landings, histories):
            _write_landing_batch(run.rows_of(rows), f"{landing}/run-{run.number}")
        run_available_now(writer)

    process_pending_runs(warehouse, job.__name__, histories, feed, cutoffs)
    return warehouse.current()


def _write_landing_batch(rows: DataFrame, folder: str) -> None:
    if not files.exists(rows.sparkSession, folder):
        with files.appearing_at_once(rows.sparkSession, folder) as pending:
            write_parquet(rows, pending)
