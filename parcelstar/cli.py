"""Command-line interface: ``python -m parcelstar <command> --warehouse <location> ...``.

The exit code is 0 on success, and 1 if a check failed or a load was rejected.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from parcelstar.geography import city_names, network, zips
from parcelstar.incremental.deliveries import load_delivery
from parcelstar.incremental.repair import repair_unknown_keys
from parcelstar.incremental.runs import MergeError
from parcelstar.jobs import discover_jobs
from parcelstar.operators.shaping import MissingColumnsError, preview
from parcelstar.plans import star
from parcelstar.plans.dimensions import DEFAULT_CALENDAR, DateRange
from parcelstar.plans.export import (
    DatabaseStar,
    export_star,
    register_in_catalog,
    verify_export,
)
from parcelstar.plans.mart import Mart, StoredMart
from parcelstar.plans.refresh import STAGES, Refresh, RefreshOptions
from parcelstar.plans.staging import default_manifest
from parcelstar.quality.checks import checks_from_json
from parcelstar.quality.history import get_validation_history, validate
from parcelstar.quality.runner import Report
from parcelstar.quality.suite import STAR_SUITE
from parcelstar.reports import buyers, delivery, lanes, products, sellers
from parcelstar.schemas import FEEDS
from parcelstar.session import build_session
from parcelstar.sources.jdbc import SETTINGS_PREFIX, Database
from parcelstar.sources.tables import NoSuchTableError
from parcelstar.sources.warehouse import ConcurrentLoadError, Warehouse

REPORTS: dict[str, Callable[[Mart], DataFrame]] = {
    "calendar-rollup": delivery.calendar_rollup,
    "stage-times": delivery.stage_times_by_weekday,
    "estimate-errors": delivery.estimate_error_histogram,
    "order-funnel": delivery.order_funnel,
    "open-backlog": delivery.open_backlog,
    "destinations": lanes.by_destination,
    "lanes": lanes.lane_performance,
    "shipping-outliers": lanes.shipping_outliers,
    "shipping-percentiles": lanes.approximate_shipping_percentiles,
    "freight-by-distance": lanes.freight_by_distance,
    "seller-scorecard": sellers.scorecard,
    "worst-sellers": sellers.worst_per_state,
    "rolling-late-rate": sellers.rolling_late_rate,
    "limit-breaches": sellers.shipping_limit_breaches,
    "credit-gap": sellers.credit_gap,
    "revenue-concentration": sellers.revenue_concentration,
    "cohort-retention": buyers.cohort_retention,
    "repurchase": buyers.repurchase_after_delivery,
    "buyer-groups": lambda mart: buyers.identity_groups(mart.tables["stg_customers"]),
    "frequent-products": lambda mart: products.frequent_products(mart.items),
    "ordered-together": lambda mart: products.ordered_together(mart.items),
    "zip-centroids": lambda mart: zips.centroids(mart.geolocation),
    "zip-conflicts": lambda mart: zips.find_place_conflicts(mart.geolocation),
    "unmapped-zips": zips.nearest_mapped_prefixes,
    "address-mismatches": zips.address_mismatches,
    "city-names": lambda mart: city_names.standardize_spellings(
        city_names.extract_city_mentions(mart.tables)
    ),
    "zones": network.delivery_zones,
    "depots": lambda mart: network.place_depots(network.get_demand_sites(mart)),
}

Command = Callable[[Warehouse, argparse.Namespace], int]


class _UsageError(Exception):
    """Raised when a command cannot run with the given arguments or configuration."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("parcelstar").setLevel(logging.INFO)
    spark = build_session(arguments.master)
    root = arguments.warehouse
    warehouse = Warehouse(spark, root) if root else Warehouse.scratch(spark)
    try:
        return arguments.run(warehouse, arguments)
    except (star.ConstraintError, MergeError) as load_error:
        print(f"Load refused. {load_error}", file=sys.stderr)
    except (
        NoSuchTableError,
        MissingColumnsError,
        ConcurrentLoadError,
        _UsageError,
    ) as error:
        print(*error.args, file=sys.stderr)
    return 1


def _cmd_init(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Create the staging and star tables, empty."""
    print("\n".join(star.create_tables(warehouse)))
    return 0


def _cmd_refresh(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Load CSV extracts, rebuild the star and check it; resumes a run that stopped."""
    manifest = default_manifest(arguments.extracts) if arguments.extracts else {}
    manifest |= {name: path for name in FEEDS if (path := getattr(arguments, name))}
    options = RefreshOptions(
        enforce=not arguments.no_enforce,
        allow_unknown=arguments.allow_unknown,
        quarantine=arguments.quarantine,
        calendar=_get_calendar_range(arguments),
        multiline=arguments.multiline,
        by_month=arguments.by_month,
    )
    refresh = Refresh(warehouse, manifest, options)
    if arguments.stage:
        refresh.run_stage(arguments.stage)
        return 0
    return _print_report(refresh.run().report)


def _cmd_merge(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Merge a delivery of new CSV rows into staging and the star, keeping all keys."""
    options = arguments.strict, arguments.multiline, _get_calendar_range(arguments)
    load_delivery(warehouse.spark, arguments.delivery, warehouse.root, *options)
    return 0


def _cmd_validate(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Run the 28 checks, and any of your own, on the stored tables, and keep the report."""
    custom_checks = (
        checks_from_json(arguments.checks.read_text()) if arguments.checks else []
    )
    release = warehouse.current()
    tables = (
        DatabaseStar(_get_database(warehouse), release)
        if arguments.database
        else release
    )
    return _print_report(
        validate(warehouse, tables, STAR_SUITE.extended(custom_checks))
    )


def _cmd_repair(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Add newly staged customers and sellers, and fix the fact's unknown keys."""
    repair_unknown_keys(warehouse, warehouse.current())
    return 0


def _cmd_preview(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Show the first rows of a stored table."""
    history = get_validation_history(warehouse).current()
    df = (history if arguments.table in history else warehouse.current())[
        arguments.table
    ]
    columns = arguments.columns or df.columns
    preview_df = preview(df, columns, arguments.order_by or columns[:1], arguments.rows)
    preview_df.show(arguments.rows, truncate=False)
    return 0


def _cmd_sql(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Run a Spark SQL query on the stored tables and the validation history."""
    warehouse.current().create_views()
    get_validation_history(warehouse).current().create_views()
    return _output_rows(warehouse.spark.sql(arguments.query), arguments)


def _cmd_report(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Compute a report from the stored star."""
    mart = StoredMart(warehouse.spark, warehouse.current())
    return _output_rows(REPORTS[arguments.name](mart), arguments)


def _cmd_job(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Run any job on a folder of Parquet tables. Jobs that publish do so into the warehouse."""
    job = discover_jobs()[arguments.name]
    job_params = inspect.signature(job).parameters
    options = {"warehouse": warehouse} if "warehouse" in job_params else {}
    if arguments.cutoffs is not None:
        if "cutoffs" not in job_params:
            raise _UsageError(f"{arguments.name} takes no cutoffs.")
        options["cutoffs"] = arguments.cutoffs
    return _output_rows(job(warehouse.spark, arguments.tables, **options), arguments)


def _cmd_register(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Point the views of the catalog's staging and dwh databases at the current tables."""
    register_in_catalog(warehouse)
    return 0


def _cmd_export(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """Replace the star in the database named by the session's settings, and verify it."""
    database = _get_database(warehouse)
    release = warehouse.current()
    export_star(release, database)
    results = verify_export(release, database).collect()
    for result in results:
        print(
            f"{result.table_name}: {result.row_count} rows, {result.differing_rows} differing"
        )
    return int(any(result.differing_rows for result in results))


def _cmd_unused(warehouse: Warehouse, arguments: argparse.Namespace) -> int:
    """List the folders that recent releases no longer need. Nothing is deleted."""
    for path in warehouse.unused_folders(arguments.keep):
        print(path)
    return 0


def _get_database(warehouse: Warehouse) -> Database:
    database = Database.from_settings(warehouse.spark)
    if database is None:
        raise _UsageError(f"No database is configured: set {SETTINGS_PREFIX}url.")
    return database


def _get_calendar_range(arguments: argparse.Namespace) -> DateRange:
    return DateRange(*arguments.calendar) if arguments.calendar else DEFAULT_CALENDAR


def _print_report(report: Report) -> int:
    for result in report.results:
        print(
            f"{result.position:3} {result.status:8}{result.check_name:32}{result.message}"
        )
        print(f"{'':12}{result.description} ({result.duration_seconds:.1f} s)")
        for sample in result.samples:
            print(f"{'':14}{sample}")
    print(f"Overall: {report.overall_status}")
    return report.exit_code


def _output_rows(df: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "parcelstar", description="An order-delivery warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Command) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--warehouse", required=handler is not _cmd_job, help="its folder or URL"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    def add_output_options(add_arg: Callable[..., argparse.Action]) -> None:
        add_arg("--output", help="a new folder for the whole result as Parquet")
        add_arg(
            "--rows",
            type=int,
            default=20,
            help="rows to print when there is no --output",
        )

    def add_load_options(add_arg: Callable[..., argparse.Action]) -> None:
        add_arg("--multiline", action="store_true", help="let quoted fields span lines")
        add_arg(
            "--calendar", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST")
        )

    add_command("init", _cmd_init)

    add_arg = add_command("refresh", _cmd_refresh)
    add_arg("--extracts", help="a folder with one <feed>.csv per feed")
    for name in FEEDS:
        add_arg(
            f"--{name.replace('_', '-')}", metavar="PATH", help=f"the {name} extract"
        )
    add_arg("--stage", choices=STAGES, help="run only this stage, and no checks")
    add_arg(
        "--no-enforce",
        action="store_true",
        help="store faulty rows instead of refusing them",
    )
    add_arg(
        "--allow-unknown", action="store_true", help="accept orders of unknown parties"
    )
    add_arg("--quarantine", action="store_true", help="set faulty fact rows aside")
    add_arg(
        "--by-month",
        action="store_true",
        help="partition the fact by month of purchase",
    )
    add_load_options(add_arg)

    add_arg = add_command("merge", _cmd_merge)
    add_arg("delivery", help="a folder with one <feed>.csv for each feed that has news")
    add_arg(
        "--strict", action="store_true", help="refuse the delivery if any line is bad"
    )
    add_load_options(add_arg)

    add_arg = add_command("validate", _cmd_validate)
    add_arg("--checks", type=Path, help="a JSON file of further checks")
    add_arg(
        "--database",
        action="store_true",
        help="check the star in the configured database",
    )

    add_command("repair", _cmd_repair)

    add_arg = add_command("preview", _cmd_preview)
    add_arg("table")
    add_arg("--columns", nargs="+")
    add_arg("--order-by", nargs="+")
    add_arg("--rows", type=int, default=10)

    add_arg = add_command("sql", _cmd_sql)
    add_arg("query")
    add_output_options(add_arg)

    add_arg = add_command("report", _cmd_report)
    add_arg("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))
    add_output_options(add_arg)

    add_arg = add_command("job", _cmd_job)
    add_arg(
        "name", choices=discover_jobs(), metavar="name", help=", ".join(discover_jobs())
    )
    add_arg(
        "--tables", required=True, help="a folder with one <table>.parquet per table"
    )
    add_arg(
        "--cutoffs",
        nargs="*",
        type=datetime.fromisoformat,
        help="where a backfill's runs meet",
    )
    add_output_options(add_arg)

    add_command("register", _cmd_register)
    add_command("export", _cmd_export)
    add_command("unused", _cmd_unused)(
        "--keep", type=int, default=2, help="releases to keep readable"
    )
    return parser
