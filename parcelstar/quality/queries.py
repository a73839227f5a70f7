"""Data quality check and audit jobs that run on a directory of Parquet tables.

Some jobs validate the staging tables and the star schema built from them. Others validate a legacy
star schema, migrated from a system that enforced no constraints and stored in ``legacy_`` tables.
"""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.operators.ordered import add_row_number
from parcelstar.plans import dimensions
from parcelstar.plans.queries import EARLIER_STAR_CUTOFF
from parcelstar.plans.staging import StagingAsOf
from parcelstar.plans.star import publish_star
from parcelstar.quality import audits, checks, constraints, history, reconcile, suite
from parcelstar.quality.checks import Check, Suite
from parcelstar.quality.runner import SAMPLE_SIZE, run_checks
from parcelstar.quality.suite import STAR_SUITE
from parcelstar.schemas import FEEDS, STAGING_TABLES, STAR_TABLES
from parcelstar.sources.tables import ParquetFolder, TableProvider, materialize
from parcelstar.sources.warehouse import Warehouse

LEGACY_NAMES = {
    "dim_date": "legacy_calendar",
    "dim_customer": "legacy_customers",
    "dim_seller": "legacy_sellers",
    "fact_order_delivery": "legacy_fact",
}
LEGACY_STAR = tuple(
    table.renamed(LEGACY_NAMES, {"quarter": "quarter_number", "year": "year_number"})
    for table in STAR_TABLES
)

# Example user-defined checks: one of each kind, on the raw feeds. Two are intentionally invalid,
# to show how the report handles a check that cannot run.
EXAMPLE_SUITE = Suite.of(
    [
        Check(
            "orders_sent_once",
            checks.COMPARE_COUNT,
            "There are as many order rows as order ids.",
            rows="stg_orders",
            against=lambda tables: tables["stg_orders"]
            .select("order_id")
            .dropna()
            .distinct(),
        ),
        Check(
            "unknown_column",
            checks.EXPECT_ZERO,
            "Names a column that does not exist.",
            rows="stg_orders",
            where="no_such_column IS NULL",
        ),
        Check(
            "prices_come_with_freight",
            checks.COMPARE_AGGREGATES,
            "About as many lines have a price as have freight.",
            rows=checks.sql("SELECT count(price) AS lines FROM {stg_order_items}"),
            against=checks.sql(
                "SELECT count(freight_value) AS lines FROM {stg_order_items}"
            ),
            tolerance=Decimal(5),
        ),
        Check(
            "unknown_kind",
            "no_such_kind",
            "Has a kind that does not exist.",
            "stg_orders",
        ),
        Check(
            "lines_have_a_seller",
            checks.EXPECT_ZERO,
            "Every item line names a seller.",
            rows="stg_order_items",
            where="seller_id IS NULL",
        ),
        Check(
            "orders_are_approved",
            checks.EXPECT_ZERO_OR_WARNING,
            "Every order row has an approval time.",
            rows="stg_orders",
            where="order_approved_at IS NULL",
        ),
        Check(
            "deliveries_have_a_time",
            checks.EXPECT_EMPTY,
            "Every delivered order says when it was delivered.",
            rows="stg_orders",
            where="order_status = 'delivered' AND order_delivered_customer_date IS NULL",
        ),
        Check(
            "item_lines",
            checks.REPORT_COUNT,
            "The number of item lines.",
            "stg_order_items",
        ),
        Check(
            "staged_statuses",
            checks.REPORT_ROWS,
            "The statuses in the order feed.",
            rows=checks.sql("SELECT DISTINCT order_status FROM {stg_orders}"),
        ),
    ]
)

_LEGACY_TOTALS = """
SELECT sum(total_price) AS total_price, sum(total_freight_value) AS total_freight_value
FROM legacy_fact"""

# Example checks written as SQL count and sum queries. The last is intentionally invalid.
EXAMPLE_STATEMENTS = Suite.of(
    [
        Check(
            "one_row_per_order",
            checks.COMPARE_COUNT,
            "The fact has as many rows as orders.",
            rows=checks.sql("SELECT count(*) FROM legacy_fact"),
            against=checks.sql("SELECT count(DISTINCT order_id) FROM legacy_fact"),
        ),
        Check(
            "revenue_has_a_seller",
            checks.COMPARE_AGGREGATES,
            "All price and freight belongs to sellers of the dimension.",
            rows=checks.sql(_LEGACY_TOTALS),
            against=checks.sql(
                f"{_LEGACY_TOTALS} WHERE seller_key IN (SELECT seller_key FROM legacy_sellers)"
            ),
            tolerance=reconcile.MONEY_TOLERANCE,
        ),
        Check(
            "rows_have_a_key",
            checks.EXPECT_ZERO,
            "Every fact row has a key.",
            rows=checks.sql(
                "SELECT count(*) FROM legacy_fact WHERE order_delivery_key IS NULL;"
            ),
        ),
        Check(
            "zip_prefixes_have_five_digits",
            checks.EXPECT_ZERO_OR_WARNING,
            "Every customer's zip prefix has five digits in a row.",
            rows=checks.sql(
                "SELECT count(*) FROM legacy_customers"
                " WHERE coalesce(customer_zip_code_prefix, '') NOT RLIKE '[0-9]{5}'"
            ),
        ),
        Check(
            "unknown_customers",
            checks.REPORT_COUNT,
            "The fact rows whose customer is unknown.",
            rows=checks.sql("SELECT count(*) FROM legacy_fact WHERE customer_key = -1"),
        ),
        Check(
            "invalid_statement",
            checks.EXPECT_ZERO,
            "Is not valid SQL.",
            rows=checks.sql("SELECT count(* FROM legacy_fact"),
        ),
    ]
)


def validation_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the star schema and run its 28 checks.

    The full report, with descriptions, durations, samples and all findings, is appended to the
    warehouse's validation history.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = _publish_and_read_star(warehouse, ParquetFolder(spark, data_dir))
    report = history.validate(warehouse, tables).to_frame(spark)
    return report.select("position", "check_name", "status", "observed", "message")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and summarize its 28 checks as an overall status and exit code."""
    tables = _publish_and_read_star(
        Warehouse.scratch(spark), ParquetFolder(spark, data_dir)
    )
    return run_checks(spark, STAR_SUITE, tables, sample_size=0).summary(spark)


def validation_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    cutoff: datetime = EARLIER_STAR_CUTOFF,
) -> DataFrame:
    """Validate the star schema as of ``cutoff`` and on current data, and flag new findings."""
    warehouse = warehouse or Warehouse.scratch(spark)
    staging = ParquetFolder(spark, data_dir)
    for snapshot in (StagingAsOf(staging, cutoff), staging):
        history.validate(warehouse, _publish_and_read_star(warehouse, snapshot))
    return history.findings_by_subject(
        history.get_validation_history(warehouse).current()
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and reconcile order, customer and seller counts with staging."""
    tables = _publish_and_read_star(
        Warehouse.scratch(spark), ParquetFolder(spark, data_dir)
    )
    report = run_checks(
        spark, STAR_SUITE.only(suite.ROW_COUNT_CHECKS), tables, sample_size=0
    )
    return report.to_frame(spark).selectExpr(
        "position",
        "check_name",
        "bigint(get(figures, 0).value) AS dwh_count",
        "bigint(get(figures, 0).compared_value) AS staging_count",
        "status",
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and reconcile its orders' price, freight and item totals with staging."""
    tables = _publish_and_read_star(
        Warehouse.scratch(spark), ParquetFolder(spark, data_dir)
    )
    check = suite.TOTALS_CHECK
    return reconcile.compare_metrics(
        check.selected(tables), check.against(tables), check.tolerance
    )


def declared_sql_checks(
    spark: SparkSession, data_dir: str, check_suite: Suite = EXAMPLE_STATEMENTS
) -> DataFrame:
    """Run checks written as SQL statements and return every metric they evaluated."""
    report = run_checks(
        spark, check_suite, ParquetFolder(spark, data_dir), sample_size=0
    )
    return (
        report.to_frame(spark)
        .select("position", "kind", "status", F.inline_outer("figures"))
        .selectExpr(
            "position",
            "kind",
            "coalesce(metric, 'count') AS metric",
            "CAST(value AS decimal(28,2)) AS value",
            "CAST(compared_value AS decimal(28,2)) AS compared_value",
            "status",
        )
    )


def custom_check_suite(
    spark: SparkSession, data_dir: str, check_suite: Suite = EXAMPLE_SUITE
) -> DataFrame:
    """Run user-defined checks on the tables in ``data_dir``."""
    report = run_checks(
        spark, check_suite, ParquetFolder(spark, data_dir), sample_size=0
    )
    return report.to_frame(spark).select(
        "position", "kind", "status", "observed", "message"
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged orders and items excluded from the fact table because they have no join match."""
    staging = ParquetFolder(spark, data_dir)
    return audits.find_unmatched_orders_and_items(
        staging["stg_orders"], staging["stg_order_items"]
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staging column: null count, distinct count and most frequent value."""
    return audits.profile_feeds(spark, ParquetFolder(spark, data_dir), FEEDS.values())


def constraint_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values in each column that are too long for a strict load."""
    return constraints.audit_widths(ParquetFolder(spark, data_dir), STAGING_TABLES)


def constraint_amount_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose price or freight total overflows the fact table's amount columns."""
    return audits.find_overflowing_totals(
        ParquetFolder(spark, data_dir)["stg_order_items"]
    )


def date_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why date keys are null: the milestone is missing, malformed or outside the calendar."""
    orders = ParquetFolder(spark, data_dir)["stg_orders"]
    return audits.audit_date_key_coverage(orders, dimensions.build_calendar(spark))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status transitions and regressions in re-sent orders."""
    return audits.count_status_transitions(ParquetFolder(spark, data_dir)["stg_orders"])


def delivery_news_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency in days from delivery to its first report in the order feed, by month."""
    return audits.compute_delivery_reporting_latency(
        ParquetFolder(spark, data_dir)["stg_orders"]
    )


def check_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, unknown and orphaned keys in the legacy fact table."""
    return _run_legacy_count_checks(spark, data_dir, suite.KEY_INTEGRITY_CHECKS)


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legacy fact rows with no status, items, price or freight."""
    return _run_legacy_count_checks(spark, data_dir, suite.REQUIRED_VALUE_CHECKS)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy customers and sellers with multiple current rows, and duplicate orders."""
    return _get_legacy_findings(spark, data_dir, suite.DUPLICATE_CHECKS)


def check_negative_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative durations and prices in the legacy fact table."""
    return _get_legacy_findings(
        spark, data_dir, [*suite.NEGATIVE_TIME_CHECKS, suite.NEGATIVE_PRICE_CHECK]
    )


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legacy orders whose purchase, approval and carrier handover dates are out of order."""
    return _get_legacy_findings(spark, data_dir, suite.DATE_ORDER_CHECKS)


def distinct_order_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct legacy order statuses, numbered in ascending order with nulls last."""
    statuses = suite.ORDER_STATUS_CHECK.selected(
        ParquetFolder(spark, data_dir, LEGACY_NAMES)
    )
    ranked_statuses = add_row_number(
        statuses, "sort_position", [F.asc_nulls_last("order_status")]
    )
    return ranked_statuses.selectExpr(
        "int(sort_position) AS sort_position", "order_status"
    )


def failure_samples(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return the first violating legacy fact rows for each count check that fails or warns."""
    enforced_checks = [
        check
        for check in (*suite.KEY_INTEGRITY_CHECKS, *suite.REQUIRED_VALUE_CHECKS)
        if check.kind != checks.REPORT_COUNT
    ]
    violations = materialize(
        _get_legacy_findings(spark, data_dir, enforced_checks), "offenders"
    )
    violation_counts = violations.groupBy("check_name").agg(
        F.count("*").alias("offending_rows")
    )
    # Spark applies the limit within each task before the shuffle, so the window input stays small.
    sample_window = Window.partitionBy("check_name").orderBy(
        "order_delivery_key", F.asc_nulls_last("order_id")
    )
    return (
        violations.withColumn("sample_no", F.row_number().over(sample_window))
        .where(F.col("sample_no") <= sample_size)
        .join(violation_counts, "check_name")
        .select(
            "check_name",
            "sample_no",
            "order_delivery_key",
            "order_id",
            "offending_rows",
        )
    )


def constraint_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the legacy star schema."""
    return constraints.audit_not_null(ParquetFolder(spark, data_dir), LEGACY_STAR)


def constraint_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each primary and unique key in the legacy star schema."""
    return constraints.audit_unique(ParquetFolder(spark, data_dir), LEGACY_STAR)


def constraint_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the legacy fact table."""
    *parents, child = LEGACY_STAR
    return constraints.audit_foreign_keys(
        ParquetFolder(spark, data_dir), child, parents
    )


def constraint_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values in the legacy date dimension."""
    return constraints.audit_ranges(ParquetFolder(spark, data_dir), LEGACY_STAR).drop(
        "table_name"
    )


def dimension_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and inverted validity periods in the legacy dimension histories."""
    return audits.find_validity_violations(ParquetFolder(spark, data_dir, LEGACY_NAMES))


def _publish_and_read_star(
    warehouse: Warehouse, staging: TableProvider
) -> TableProvider:
    """Publish the star schema and return its stored tables along with the staging tables."""
    return {
        **publish_star(warehouse, staging),
        **{t.name: staging[t.name] for t in STAGING_TABLES},
    }


def _run_legacy_count_checks(
    spark: SparkSession, data_dir: str, selected_checks: Iterable[Check]
) -> DataFrame:
    legacy_tables = ParquetFolder(spark, data_dir, LEGACY_NAMES)
    report = run_checks(
        spark, STAR_SUITE.only(selected_checks), legacy_tables, sample_size=0
    )
    return report.to_frame(spark).select("position", "check_name", "observed", "status")


def _get_legacy_findings(
    spark: SparkSession, data_dir: str, selected_checks: Iterable[Check]
) -> DataFrame:
    return STAR_SUITE.only(selected_checks).findings(
        ParquetFolder(spark, data_dir, LEGACY_NAMES)
    )
