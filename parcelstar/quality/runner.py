"""Run a suite of checks and aggregate the results into an overall status."""

import logging
import time
from collections import Counter
from dataclasses import astuple, dataclass, replace
from decimal import ROUND_UP, Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.quality import checks
from parcelstar.quality.checks import (
    ERROR,
    FAIL,
    INFO,
    PASS,
    WARNING,
    Check,
    NumberedCheck,
    Suite,
)
from parcelstar.quality.reconcile import compare_metrics
from parcelstar.session import describe_failure, run_concurrently
from parcelstar.sources.tables import TableProvider, literal_table

SAMPLE_SIZE = 5

log = logging.getLogger(__name__)


class Metric(NamedTuple):
    """A value evaluated by a check, with an optional comparison value."""

    metric: str
    value: Decimal
    compared_value: Decimal | None = None

    def comparison(self) -> str:
        value = self.value.normalize()
        compared_value = self.compared_value.normalize()
        return f"{self.metric} {value:f} against {compared_value:f}"


class _CheckOutcome(NamedTuple):
    status: str
    observed: int | None
    message: str
    figures: tuple[Metric, ...] = ()


@dataclass(frozen=True)
class Result:
    """The result of a single check.

    ``observed`` is the count, or the difference between two compared values, rounded away from 0.
    If multiple metrics were compared, it is the number of mismatches. ``samples`` holds the first
    rows, as JSON, of a check that failed, warned or reports rows. Checks that share a scan each
    report the full duration of that scan.
    """

    position: int
    check_name: str
    kind: str
    description: str
    status: str
    observed: int | None
    message: str
    duration_seconds: float
    samples: tuple[str, ...] = ()
    figures: tuple[Metric, ...] = ()


@dataclass(frozen=True)
class Report:
    """The results of a suite, ordered by check position."""

    results: tuple[Result, ...]

    @property
    def overall_status(self) -> str:
        """The last FAIL or ERROR status; otherwise WARNING if any check warned, else PASS."""
        statuses = [result.status for result in self.results]
        failures = [status for status in statuses if status in (FAIL, ERROR)]
        if failures:
            return failures[-1]
        return WARNING if WARNING in statuses else PASS

    @property
    def exit_code(self) -> int:
        return int(self.overall_status in (FAIL, ERROR))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        return literal_table(
            spark,
            map(astuple, self.results),
            "position int, check_name string, kind string, description string, status string,"
            " observed bigint, message string, duration_seconds double, samples array<string>,"
            " figures array<struct<metric string, value decimal(28,6),"
            " compared_value decimal(28,6)>>",
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row with the overall status, check counts by status and the exit code."""
        status_counts = Counter(result.status for result in self.results)
        counts = [
            status_counts[status] for status in (PASS, FAIL, WARNING, ERROR, INFO)
        ]
        return literal_table(
            spark,
            [(self.overall_status, len(self.results), *counts, self.exit_code)],
            "overall_status string, total_checks int, passed int, failed int, warnings int,"
            " errors int, infos int, exit_code int",
        )


def run_checks(
    spark: SparkSession,
    suite: Suite,
    tables: TableProvider,
    sample_size: int = SAMPLE_SIZE,
) -> Report:
    """Run all checks concurrently. A check that cannot run reports ERROR and the rest continue."""
    group_results = run_concurrently(
        spark, lambda group: _run_check_group(group, tables), suite.scans()
    )
    results = sorted(
        (result for group in group_results for result in group),
        key=lambda r: r.position,
    )
    if sample_size:
        checks_by_position = dict(suite)
        results = run_concurrently(
            spark,
            lambda r: _with_samples(
                r, checks_by_position[r.position], tables, sample_size
            ),
            results,
        )
    return Report(tuple(results))


def row_to_json() -> Column:
    """Serialize the row to JSON, including null fields."""
    return F.to_json(F.struct("*"), {"ignoreNullFields": "false"})


def _run_check_group(group: list[NumberedCheck], tables: TableProvider) -> list[Result]:
    start_time = time.monotonic()
    try:
        outcomes = _evaluate_checks([check for _, check in group], tables)
    except Exception as error:
        # Checks are user code and may raise anything. Rerun them individually to isolate the error.
        if len(group) > 1:
            return [
                result
                for entry in group
                for result in _run_check_group([entry], tables)
            ]
        log.warning(
            "Check %s could not run: %s", group[0][1].name, describe_failure(error)
        )
        outcomes = [
            _CheckOutcome(ERROR, None, f"Could not run: {describe_failure(error)}")
        ]
    duration = time.monotonic() - start_time
    return [
        Result(
            position,
            check.name,
            check.kind,
            check.description,
            *outcome_fields,
            duration,
            (),
            metrics,
        )
        for (position, check), (*outcome_fields, metrics) in zip(group, outcomes)
    ]


def _evaluate_checks(group: list[Check], tables: TableProvider) -> list[_CheckOutcome]:
    first_check = group[0]
    if first_check.kind in checks.COUNTING_KINDS:
        return list(map(_evaluate_count, group, _compute_counts(group, tables)))
    if first_check.kind == checks.COMPARE_COUNT:
        count_df = checks.count_source(first_check.rows, tables, first_check.where)
        return [
            _evaluate_comparison(
                count_df, checks.count_source(first_check.against, tables), Decimal(0)
            )
        ]
    if first_check.kind == checks.COMPARE_AGGREGATES:
        comparison_dfs = first_check.selected(tables), checks.resolve(
            first_check.against, tables
        )
        return [_evaluate_comparison(*comparison_dfs, first_check.tolerance)]
    return [
        _CheckOutcome(
            ERROR, None, f"There is no kind of check called {first_check.kind!r}"
        )
    ]


def _compute_counts(group: list[Check], tables: TableProvider) -> list[Decimal]:
    first_check = group[0]
    if len(group) > 1 or first_check.kind in checks.FINDING_KINDS:
        count_exprs = [F.count_if(F.expr(check.where)) for check in group]
        return list(
            map(
                Decimal,
                checks.resolve(first_check.rows, tables).agg(*count_exprs).first(),
            )
        )
    count_df = checks.count_source(first_check.rows, tables, first_check.where)
    count_rows = count_df.selectExpr("CAST(coalesce(count, 0) AS decimal(28,6))").head(
        2
    )
    if len(count_rows) != 1:
        raise ValueError(
            f"A count is one row; to expect no rows, use {checks.EXPECT_EMPTY}"
        )
    return list(count_rows[0])


def _evaluate_count(check: Check, count: Decimal) -> _CheckOutcome:
    status = checks.COUNTING_KINDS[check.kind][count != 0]
    observed = _round_up_to_int(count)
    return _CheckOutcome(
        status, observed, f"Rows found: {observed}", (Metric("count", count),)
    )


def _evaluate_comparison(
    actual_df: DataFrame, expected_df: DataFrame, tolerance: Decimal
) -> _CheckOutcome:
    comparisons = sorted(compare_metrics(actual_df, expected_df, tolerance).collect())
    if not comparisons or any(
        row.status == ERROR and not row.malformed for row in comparisons
    ):
        raise ValueError(
            "Each side of a comparison must be exactly one row of finite numbers"
        )
    metrics = tuple(
        Metric(row.metric, row.dwh_value, row.staging_value) for row in comparisons
    )
    if parse_errors := [
        f"{row.malformed} behind {row.metric}" for row in comparisons if row.malformed
    ]:
        return _CheckOutcome(
            ERROR, None, f"Malformed source values: {', '.join(parse_errors)}", metrics
        )
    mismatches = [
        metric for metric, row in zip(metrics, comparisons) if row.status == FAIL
    ]
    first, *others = metrics
    observed = (
        len(mismatches)
        if others
        else _round_up_to_int(first.value - first.compared_value)
    )
    message = "; ".join(metric.comparison() for metric in mismatches or metrics)
    return _CheckOutcome(FAIL if mismatches else PASS, observed, message, metrics)


def _round_up_to_int(number: Decimal) -> int:
    return int(number.to_integral_value(ROUND_UP))


def _with_samples(
    result: Result, check: Check, tables: TableProvider, sample_size: int
) -> Result:
    has_violations = check.kind in checks.COUNTING_KINDS and result.status in (
        FAIL,
        WARNING,
    )
    if not has_violations and not (
        check.kind == checks.REPORT_ROWS and result.observed
    ):
        return result
    try:
        df = check.selected(tables)
        if check.kind not in checks.FINDING_KINDS and checks.is_count_query(
            check.rows, df
        ):
            return result
        sample_df = df.orderBy(
            *(F.asc_nulls_last(f"`{name}`") for name in df.columns)
        ).limit(sample_size)
        sample_rows = sample_df.select(row_to_json(), F.expr(check.subject)).collect()
        return replace(result, samples=tuple(row_json for row_json, _ in sample_rows))
    except Exception as error:
        return replace(
            result, message=f"{result.message} (no samples: {describe_failure(error)})"
        )
