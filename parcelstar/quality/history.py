"""Warehouse validation with a persistent history of check results and findings.

The history is append-only and has its own releases, separate from the warehouse's, so validation
never conflicts with a load.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.dates import timestamp_literal, utc_now
from parcelstar.operators.joins import lookup_join, anti_join
from parcelstar.operators.shaping import union_all
from parcelstar.quality.checks import FINDING_KINDS, Suite
from parcelstar.quality.runner import Report, row_to_json, run_checks
from parcelstar.quality.suite import STAR_SUITE
from parcelstar.session import run_concurrently
from parcelstar.sources.tables import TableProvider, literal_table
from parcelstar.sources.warehouse import Warehouse

RESULTS_TABLE = "validation_results"
FINDINGS_TABLE = "validation_findings"

_FINDING_SCHEMA = "position int, check_name string, subject string, found_row string"


def get_validation_history(warehouse: Warehouse) -> Warehouse:
    """Return the store that holds the warehouse's ``RESULTS_TABLE`` and ``FINDINGS_TABLE``."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/validation")


def validate(
    warehouse: Warehouse, tables: TableProvider | None = None, suite: Suite = STAR_SUITE
) -> Report:
    """Run the suite on ``tables`` (default: current tables) and append the run to the history.

    The report's ``exit_code`` is intended for the scheduler.
    """
    spark = warehouse.spark
    tables = warehouse.current() if tables is None else tables
    report = run_checks(spark, suite, tables)
    results = report.to_frame(spark).withColumn(
        "checked_at", timestamp_literal(utc_now())
    )
    findings = union_all(
        [
            literal_table(spark, [], _FINDING_SCHEMA),
            *_build_findings(report, suite, tables),
        ]
    )

    load = get_validation_history(warehouse).begin()
    run_no = load.marks["runs"] = load.marks.get("runs", 0) + 1
    new_rows = {RESULTS_TABLE: results.coalesce(1), FINDINGS_TABLE: findings}
    run_no_col = F.lit(run_no).alias("run_no")
    run_concurrently(
        spark,
        lambda name: load.append(name, new_rows[name].select(run_no_col, "*")),
        new_rows,
    )
    load.publish()
    return report


def findings_by_subject(history: TableProvider) -> DataFrame:
    """Return the ``found_rows`` count and an ``is_new`` flag per run, check and subject.

    A subject is new unless the same check reported it in the previous run. A check with no findings
    appears once, with a null subject.
    """
    subject_counts = (
        history[FINDINGS_TABLE]
        .groupBy("run_no", "position", "check_name", "subject")
        .count()
    )
    run_window = Window.partitionBy("check_name", "subject").orderBy("run_no")
    in_previous_run = F.lag("run_no").over(run_window).eqNullSafe(F.col("run_no") - 1)
    findings = subject_counts.withColumn("is_new", ~in_previous_run).withColumnRenamed(
        "count", "found_rows"
    )

    join_keys = ["run_no", "position", "check_name"]
    results = history[RESULTS_TABLE].select(*join_keys, "status", "observed")
    checks_without_findings = anti_join(results, subject_counts, join_keys).selectExpr(
        "*", "string(NULL) AS subject", "0L AS found_rows", "false AS is_new"
    )
    return checks_without_findings.unionByName(
        lookup_join(findings, results, join_keys, "inner")
    )


def _build_findings(
    report: Report, suite: Suite, tables: TableProvider
) -> list[DataFrame]:
    """Build findings for checks with samples. The others have no rows, or failed to render them."""
    sampled_positions = {result.position for result in report.results if result.samples}
    return [
        check.selected(tables).select(
            F.lit(position).alias("position"),
            F.lit(check.name).alias("check_name"),
            F.expr(check.subject).cast("string").alias("subject"),
            row_to_json().alias("found_row"),
        )
        for position, check in suite
        if check.kind in FINDING_KINDS and position in sampled_positions
    ]
