"""Nightly refresh: stage CSV extracts, load dimensions and facts, then run data quality checks."""

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from parcelstar.plans import star
from parcelstar.plans.dimensions import DEFAULT_CALENDAR, DateRange
from parcelstar.plans.staging import (
    FAILED,
    ExtractOutcome,
    default_manifest,
    write_staging,
)
from parcelstar.quality.history import validate
from parcelstar.quality.runner import Report
from parcelstar.schemas import DIM_DATE, FACT
from parcelstar.sources import files
from parcelstar.sources.warehouse import Load, Release, Warehouse

STAGES = ("staging", "dimensions", "fact")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshOptions:
    """Validation, parsing and partitioning options for a refresh.

    With ``enforce``, a malformed line fails its extract and a constraint violation aborts the run.
    Otherwise, invalid rows are stored for the data quality checks to report. ``allow_unknown``
    exempts -1 keys from enforcement, and ``quarantine`` writes invalid fact rows to a quarantine
    table instead of failing. ``multiline`` allows quoted fields to span lines, and ``by_month``
    partitions the fact table by purchase month.
    """

    enforce: bool = True
    allow_unknown: bool = False
    quarantine: bool = False
    calendar: DateRange = DEFAULT_CALENDAR
    multiline: bool = False
    by_month: bool = False


@dataclass(frozen=True)
class RefreshResult:
    """The published release, extract outcomes and data quality report from a refresh."""

    release: Release
    extracts: list[ExtractOutcome]
    report: Report

    @property
    def exit_code(self) -> int:
        """1 if a check failed or could not run. The tables stay published either way."""
        return self.report.exit_code


class Refresh:
    """Refreshes a warehouse from a manifest that maps feed names to extract paths.

    Each stage publishes its tables on completion. An interrupted run resumes from its first
    incomplete stage, provided that the extracts, the options and the warehouse are unchanged.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        manifest: Mapping[str, str],
        options: RefreshOptions = RefreshOptions(),
    ):
        self._warehouse = warehouse
        self._manifest = manifest
        self._options = options
        self._inputs = f"{_fingerprint_extracts(warehouse.spark, manifest)} {options}"

    def run(self) -> RefreshResult:
        """Run the pending stages and quality checks, and append the report to the check history."""
        for stage in self.outstanding_stages():
            self.run_stage(stage)
        release = self._warehouse.current()
        return RefreshResult(
            release, extract_outcomes(release), validate(self._warehouse, release)
        )

    def outstanding_stages(self) -> tuple[str, ...]:
        """Return an interrupted run's remaining stages, or all stages if no run can be resumed."""
        release = self._warehouse.current()
        for completed_count, stage in enumerate(STAGES[:-1], start=1):
            if release.marks.get("refresh") == self._progress(stage, release.number):
                return STAGES[completed_count:]
        return STAGES

    def run_stage(self, stage: str) -> Release:
        """Run one stage against the current warehouse state and publish the result."""
        is_in_sequence = stage in (STAGES[0], self.outstanding_stages()[0])
        stage_handlers = {
            "staging": self._staging,
            "dimensions": self._dimensions,
            "fact": self._fact,
        }
        start_time = time.monotonic()
        load = self._warehouse.begin()
        stage_handlers[stage](load)
        # Don't checkpoint if an extract failed: the cluster may be at fault, so a restart must retry.
        if is_in_sequence and all(o.status != FAILED for o in extract_outcomes(load)):
            load.marks["refresh"] = self._progress(stage, load.number)
        release = load.publish()
        log.info("Published %s in %.1f s", stage, time.monotonic() - start_time)
        return release

    def _staging(self, load: Load) -> None:
        options = self._options
        outcomes = write_staging(
            load, self._manifest, options.enforce, options.multiline
        )
        load.marks["extracts"] = [vars(outcome) for outcome in outcomes]

    def _dimensions(self, load: Load) -> None:
        star.write_dimensions(
            load, load, self._options.calendar, load.get("state_regions")
        )
        if self._options.enforce:
            star.enforce(load, [DIM_DATE, *star.PARTY_DIMENSIONS])

    def _fact(self, load: Load) -> None:
        if self._options.quarantine:
            star.write_fact_with_quarantine(load, load, self._options.by_month)
            return
        star.write_fact(load, load, self._options.by_month)
        if self._options.enforce:
            star.enforce(load, [FACT], self._options.allow_unknown)

    def _progress(self, stage: str, release_number: int) -> dict:
        return {"inputs": self._inputs, "finished": stage, "release": release_number}


def refresh_warehouse(
    spark: SparkSession,
    extracts_folder: str,
    warehouse_root: str,
    options: RefreshOptions = RefreshOptions(),
) -> RefreshResult:
    """Refresh the warehouse from the five ``<feed>.csv`` files in ``extracts_folder``."""
    warehouse = Warehouse(spark, warehouse_root)
    return Refresh(warehouse, default_manifest(extracts_folder), options).run()


def extract_outcomes(release: Release) -> list[ExtractOutcome]:
    """Return the outcome of each extract from the most recent staging run of a refresh."""
    return [ExtractOutcome(**outcome) for outcome in release.marks.get("extracts", [])]


def _fingerprint_extracts(spark: SparkSession, manifest: Mapping[str, str]) -> str:
    """Fingerprint extract files by path, size and modification time, without reading contents."""
    paths = [path for path in manifest.values() if files.exists(spark, path)]
    digest = None
    if paths:
        files_df = spark.read.format("binaryFile").load(paths)
        digest = files_df.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
    return f"{sorted(manifest.items())} {digest}"
