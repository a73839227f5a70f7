"""Load CSV extracts into the staging tables, keeping all source columns as strings.

An extract either overwrites its table or is appended to it. A missing or invalid extract leaves its
table unchanged and does not affect other feeds. Each feed's ``src_seq`` increases monotonically
across extracts, so later rows always have higher values and keys derived from it are never reused.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from parcelstar.functions.dates import timestamp_literal, utc_now
from parcelstar.operators.shaping import alias_columns
from parcelstar.schemas import FEEDS, STAGING_TABLES, Feed
from parcelstar.session import describe_failure, run_concurrently
from parcelstar.sources import csv, files
from parcelstar.sources.tables import TableProvider, literal_table, materialize
from parcelstar.sources.warehouse import Load, Release, Warehouse

LOADED = "loaded"
MISSING = "missing"
FAILED = "failed"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractOutcome:
    """The result of loading one feed's extract."""

    feed: str
    status: str
    rows_loaded: int | None = None
    detail: str = ""

    def __str__(self) -> str:
        rows_suffix = (
            "" if self.rows_loaded is None else f" with {self.rows_loaded} rows"
        )
        return f"Extract {self.feed}: {self.status}{rows_suffix}. {self.detail}".strip()


class _ExtractRejectedError(Exception):
    """Raised when an extract fails validation and must not overwrite its table."""


def default_manifest(folder: str) -> dict[str, str]:
    """Map each feed name to its default extract path, ``<folder>/<feed>.csv``."""
    return {name: f"{folder}/{name}.csv" for name in FEEDS}


def write_staging(
    load: Load,
    manifest: Mapping[str, str],
    strict: bool = True,
    multiline: bool = False,
    append: bool = False,
) -> list[ExtractOutcome]:
    """Stage the extracts in ``manifest``, which maps feed names to paths.

    A missing or invalid header or an unreadable file always fails an extract. With ``strict``, so
    does any invalid line; otherwise, unparseable lines are skipped and values exceeding the column
    width are kept. With ``multiline``, quoted fields may span lines. Malformed quoting then always
    fails the extract, since subsequent records may have been parsed as part of the quoted field.
    """
    load.declare(*STAGING_TABLES)
    load_time = utc_now()

    def stage_feed(name: str) -> ExtractOutcome:
        feed, path = FEEDS[name], manifest[name]
        try:
            outcome = _stage_extract(
                load, feed, path, load_time, strict, multiline, append
            )
        except (_ExtractRejectedError, PySparkException, Py4JJavaError) as error:
            outcome = ExtractOutcome(name, FAILED, detail=describe_failure(error))
        log.log(
            logging.INFO if outcome.status == LOADED else logging.WARNING, "%s", outcome
        )
        return outcome

    with csv.fixed_splits(load.warehouse.spark):
        return run_concurrently(load.warehouse.spark, stage_feed, manifest)


def stage_drops(warehouse: Warehouse, folder: str) -> DataFrame:
    """Stage a backlog of file drops in strict mode and return a report per drop and feed.

    The result is equivalent to loading the drops sequentially, but all files are validated in one
    job and only each feed's latest valid extract is written, since it would overwrite the others.
    """
    spark = warehouse.spark
    load = warehouse.begin()
    load.declare(*STAGING_TABLES)
    drops = csv.DropFolder(spark, folder)
    parsed_lines = drops.parsed_lines()
    extracts = literal_table(spark, drops.extracts, "drop_id bigint, feed string")
    report = materialize(
        _build_drop_report(extracts, parsed_lines, load), "drop-report"
    )
    valid_extracts = report.where(F.col("status") == LOADED)
    latest_by_feed = dict(
        valid_extracts.groupBy("feed")
        .agg(F.max(F.struct("drop_id", "lines")))
        .collect()
    )
    load_time = utc_now()

    def stage_feed(name: str) -> None:
        feed, (drop_id, line_count) = FEEDS[name], latest_by_feed[name]
        lines = parsed_lines.where(
            (F.col("feed") == name) & (F.col("drop_id") == drop_id)
        )
        seq_offset = get_high_water_mark(load, feed)
        staging_df = _build_staging_rows(
            csv.extract_feed_columns(lines, feed), feed, seq_offset, load_time
        )
        load.replace(feed.table.name, staging_df)
        load.marks[_high_water_mark_key(feed)] = seq_offset + line_count

    run_concurrently(spark, stage_feed, latest_by_feed)
    load.publish()
    return report.drop("lines")


def get_high_water_mark(release: Release, feed: Feed) -> int:
    """Return the feed's highest ``src_seq`` so far, even if that row has since been overwritten."""
    if _high_water_mark_key(feed) in release.marks:
        return release.marks[_high_water_mark_key(feed)]
    if not release.was_written(feed.table.name):
        return 0
    return release[feed.table.name].agg(F.max("src_seq")).first()[0] or 0


def filter_by_load_time(
    df: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return staged rows with ``load_timestamp`` in ``[start, end)``; ``None`` means unbounded."""
    if start:
        df = df.where(F.col("load_timestamp") >= timestamp_literal(start))
    if end:
        df = df.where(F.col("load_timestamp") < timestamp_literal(end))
    return df


class StagingAsOf:
    """A point-in-time view of staging before ``cutoff``. Only tables for ``feeds`` are filtered."""

    def __init__(
        self,
        staging: TableProvider,
        cutoff: datetime,
        feeds: Iterable[Feed] = FEEDS.values(),
    ):
        self._staging = staging
        self._cutoff = cutoff
        self._held_back = {feed.table.name for feed in feeds}

    def __getitem__(self, name: str) -> DataFrame:
        end = self._cutoff if name in self._held_back else None
        return filter_by_load_time(self._staging[name], None, end)


def _stage_extract(
    load: Load,
    feed: Feed,
    path: str,
    load_time: datetime,
    strict: bool,
    multiline: bool,
    append: bool,
) -> ExtractOutcome:
    spark = load.warehouse.spark
    if not files.exists(spark, path):
        return ExtractOutcome(feed.name, MISSING, detail=f"Nothing at {path}")

    # Collect validation metrics during the write to avoid an extra scan of the extract.
    observation = Observation()
    lines = csv.read_extract(spark, path, feed, multiline)
    lines = lines.observe(
        observation, *alias_columns(_extract_validation_aggregates(strict, multiline))
    )
    seq_offset = get_high_water_mark(load, feed)
    write = load.append if append else load.replace
    with load.attempt(feed.table.name):
        write(feed.table.name, _build_staging_rows(lines, feed, seq_offset, load_time))
        metrics = observation.get
        detail = (
            "Bad lines: {bad_lines}, first {first}".format(**metrics)
            if metrics["first"]
            else ""
        )
        if not metrics["good"]:
            raise _ExtractRejectedError(detail or f"No header in {path}")
    load.marks[_high_water_mark_key(feed)] = seq_offset + metrics["lines"]
    return ExtractOutcome(feed.name, LOADED, metrics["records"], detail)


def _high_water_mark_key(feed: Feed) -> str:
    return f"last_position_of_{feed.name}"


def _extract_validation_aggregates(
    strict: bool = True, multiline: bool = False
) -> dict[str, Column]:
    """Build validation aggregates over an extract's parsed lines; ``good`` means it is valid."""
    fault = F.col("fault")
    is_fatal = (
        fault.isin(csv.BAD_HEADER, csv.BAD_QUOTING)
        if multiline
        else fault == csv.BAD_HEADER
    )
    error_count = F.count(fault) if strict else F.count_if(is_fatal)
    error_message = F.format_string("%s in line %d of %s", fault, "line_no", "file")
    return {
        "good": (F.count_if("is_header") > 0) & (error_count == 0),
        "records": F.count_if("is_record"),
        "lines": F.max("src_seq"),
        "bad_lines": F.count(fault),
        "first": F.min_by(error_message, F.when(fault.isNotNull(), F.col("src_seq"))),
    }


def _build_staging_rows(
    lines: DataFrame, feed: Feed, seq_offset: int, load_time: datetime
) -> DataFrame:
    src_seq = (F.col("src_seq") + seq_offset).alias("src_seq")
    load_timestamp = timestamp_literal(load_time).alias("load_timestamp")
    return lines.where("is_record").select(src_seq, *feed.columns, load_timestamp)


def _build_drop_report(
    extracts: DataFrame, parsed_lines: DataFrame, base_release: Release
) -> DataFrame:
    extract_keys = ["drop_id", "feed"]
    drops = extracts.select("drop_id").distinct()
    metrics = parsed_lines.groupBy(*extract_keys).agg(
        *alias_columns(_extract_validation_aggregates())
    )
    status = (
        F.when(F.isnull("sent"), MISSING).when(F.col("good"), LOADED).otherwise(FAILED)
    )
    feed_window = Window.partitionBy("feed").orderBy("drop_id")
    last_loaded_count = F.last("rows_loaded", ignorenulls=True).over(feed_window)
    existing_counts = [
        F.when(F.col("feed") == name, base_release[feed.table.name].count())
        for name, feed in FEEDS.items()
        if base_release.was_written(feed.table.name)
    ]
    return (
        drops.withColumn("feed", F.explode(F.lit(list(FEEDS))))
        .join(extracts.withColumn("sent", F.lit(True)), extract_keys, "left")
        .join(metrics, extract_keys, "left")
        .withColumn("status", status)
        .selectExpr(
            *extract_keys, "status", "IF(good, records, NULL) AS rows_loaded", "lines"
        )
        .withColumn(
            "rows_in_table", F.coalesce(last_loaded_count, *existing_counts, F.lit(0))
        )
    )
