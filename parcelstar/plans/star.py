"""Write and publish the star schema, with optional constraint enforcement.

The ``write_`` functions add tables to a load that the caller publishes, so they can be composed.
The fact table's foreign keys are valid only for the dimensions they were looked up in, so writing
the dimensions truncates the fact table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.dates import utc_now
from parcelstar.functions.measures import sum_or_zero
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.shaping import conform_to_schema, union_all
from parcelstar.plans import dimensions
from parcelstar.plans.dimensions import DEFAULT_CALENDAR, DateRange
from parcelstar.plans.fact import build_fact
from parcelstar.quality import constraints
from parcelstar.quality.constraints import Violations
from parcelstar.schemas import (
    DIM_DATE,
    FACT,
    PARTIES,
    STAGING_TABLES,
    STAR_TABLES,
    UNKNOWN_KEY,
    Party,
    Table,
)
from parcelstar.session import run_concurrently
from parcelstar.sources.tables import TableProvider, literal_table, materialize
from parcelstar.sources.warehouse import Load, Release, Warehouse

PARTY_DIMENSIONS = tuple(party.table for party in PARTIES)
QUARANTINE_TABLE = "fact_order_delivery_quarantine"
PURCHASE_MONTH = "purchase_month"
# Marks a star schema that is maintained by merging incremental deliveries. A full load clears it.
MAINTAINED_BY_DELIVERIES = "kept_by_deliveries"


class ConstraintError(RuntimeError):
    """Raised when a load is rejected. ``violations`` counts rows by table and constraint kind."""

    def __init__(self, violations: Violations):
        messages = [
            f"{table}: {row_count} rows break {kind}"
            for table, counts_by_kind in violations.items()
            for kind, row_count in counts_by_kind.items()
            if row_count
        ]
        super().__init__("; ".join(messages))
        self.violations = violations


def create_tables(warehouse: Warehouse) -> Release:
    """Declare the five staging and four star schema tables, leaving existing ones unchanged."""
    load = warehouse.begin()
    load.declare(*STAGING_TABLES, *STAR_TABLES)
    return load.publish()


def write_dimensions(
    load: Load,
    staging: TableProvider,
    calendar: DateRange = DEFAULT_CALENDAR,
    state_regions: DataFrame | None = None,
) -> None:
    """Overwrite the date, customer and seller dimensions and truncate the fact table.

    The customer and seller dimensions share one zip code lookup.
    """
    spark = load.warehouse.spark
    load_time = utc_now()
    geo_map = dimensions.materialize_geo_map(staging)
    tables = {DIM_DATE.name: dimensions.build_calendar(spark, calendar)}
    for party in PARTIES:
        dim_df = dimensions.build_party_dimension(
            party, staging[party.staging], geo_map, load_time
        )
        if state_regions is not None:
            dim_df = conform_to_schema(
                dimensions.with_regions(dim_df, party, state_regions), party.table
            )
        tables[party.dimension] = dim_df
    load.replace_all(tables)
    load.clear(FACT)
    load.drop(QUARANTINE_TABLE)
    load.marks.pop(MAINTAINED_BY_DELIVERIES, None)


def write_fact(load: Load, staging: TableProvider, by_month: bool = False) -> None:
    """Overwrite the fact table, looking up its keys in the dimensions of the same load.

    ``by_month`` adds ``purchase_month`` (YYYYMM) and partitions the table by it. This costs an
    extra shuffle but enables partition pruning for queries that filter by month.
    """
    _store_fact(load, build_fact(staging, load, utc_now()), by_month)


def write_fact_with_quarantine(
    load: Load, staging: TableProvider, by_month: bool = False
) -> None:
    """Overwrite the fact table with valid rows and the quarantine table with constraint violations.

    Quarantined rows keep all columns, plus the first applicable ``reason``. For duplicate orders,
    only the latest row is a candidate; earlier rows are quarantined as ``superseded``.
    """
    candidates = materialize(build_fact(staging, load, utc_now()), "fact-candidates")
    duplicates = (
        candidates.groupBy("order_id")
        .agg(F.max("src_seq").alias("last_seq"), F.count("*").alias("sendings"))
        .where("sendings > 1")
    )
    conditions = {
        "superseded": F.expr("src_seq < last_seq"),
        **constraints.build_violation_conditions(FACT),
    }
    reason = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    labelled_df = lookup_join(
        candidates, materialize(duplicates, "repeated-orders"), "order_id"
    ).select(*FACT.columns, reason.alias("reason"))
    _store_fact(load, labelled_df.where("reason IS NULL").drop("reason"), by_month)
    load.replace(QUARANTINE_TABLE, labelled_df.where("reason IS NOT NULL"))


def enforce(load: Load, tables: Sequence[Table], allow_unknown: bool = False) -> None:
    """Raise ``ConstraintError`` unless the load's ``tables`` meet their constraints."""
    violations = constraints.count_violations(
        load.warehouse.spark, load, tables, allow_unknown
    )
    if not constraints.has_no_violations(violations):
        raise ConstraintError(violations)


def publish_dimensions(warehouse: Warehouse, staging: TableProvider) -> Release:
    """Atomically publish new dimensions and an empty fact table."""
    load = warehouse.begin()
    write_dimensions(load, staging)
    return load.publish()


def publish_star(warehouse: Warehouse, staging: TableProvider) -> Release:
    """Atomically publish new dimensions and their fact table, without enforcing constraints."""
    load = warehouse.begin()
    write_dimensions(load, staging)
    write_fact(load, staging)
    return load.publish()


def publish_star_enforced(
    warehouse: Warehouse, staging: TableProvider, allow_unknown: bool = False
) -> DataFrame:
    """Publish a new star schema with constraints enforced and report on the three validated tables.

    The dimensions are published atomically, and the fact table only along with them. If the
    dimensions pass but the fact table is rejected, it is left empty. ``allow_unknown`` permits
    unknown-member keys (-1).
    """
    spark = warehouse.spark
    load = warehouse.begin()
    write_dimensions(load, staging)
    write_fact(load, staging)
    violations = constraints.count_violations(
        spark, load, [*PARTY_DIMENSIONS, FACT], allow_unknown
    )

    dimensions_pass = constraints.has_no_violations(
        {t.name: violations[t.name] for t in PARTY_DIMENSIONS}
    )
    fact_passes = constraints.has_no_violations(violations)
    if not fact_passes:
        load.clear(FACT)
    release = load.publish() if dimensions_pass else warehouse.current()

    row_counts = run_concurrently(
        spark, lambda name: release[name].count() if name in release else 0, violations
    )
    report_rows = [
        (
            name,
            kind,
            violation_count,
            fact_passes if name == FACT.name else dimensions_pass,
            row_count,
        )
        for (name, counts_by_kind), row_count in zip(violations.items(), row_counts)
        for kind, violation_count in counts_by_kind.items()
    ]
    return literal_table(
        spark,
        report_rows,
        "table_name string, constraint_kind string, violating_rows bigint, published boolean,"
        " stored_rows bigint",
    )


def join_party_dimension(
    rows: DataFrame, star: TableProvider, party: Party, *columns: str
) -> DataFrame:
    """Join ``columns`` from the party's dimension on its surrogate key; key -1 yields nulls."""
    return lookup_join(
        rows, star[party.dimension].select(party.key, *columns), party.key
    )


def denormalize_fact(star: TableProvider) -> DataFrame:
    """Join the purchase date and party ids, cities and states to the fact; key -1 yields nulls."""
    calendar = star[DIM_DATE.name]
    purchase_dates = calendar.selectExpr(
        "date_key AS purchase_date_key", "full_date AS purchase_date"
    )
    df = star[FACT.name].join(F.broadcast(purchase_dates), "purchase_date_key", "left")
    for party in PARTIES:
        df = join_party_dimension(
            df.drop(party.id), star, party, party.id, party.city, party.state
        )
    return df


def with_matched_ids(fact: DataFrame) -> DataFrame:
    """Set each party's natural id to null where the fact row has no matching dimension row."""
    return fact.withColumns(
        {
            party.id: F.when(F.col(party.key) != UNKNOWN_KEY, F.col(party.id))
            for party in PARTIES
        }
    )


def compute_control_totals(
    tables: TableProvider, table_names: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` per table, plus ``late_orders`` and ``total_price`` for the fact."""

    def compute_table_totals(name: str) -> DataFrame:
        is_fact = name == FACT.name
        late_orders = F.count_if("is_late_delivery_flag") if is_fact else F.lit(None)
        total_price = sum_or_zero("total_price") if is_fact else F.lit(None)
        return tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            late_orders.cast("bigint").alias("late_orders"),
            total_price.cast("decimal(20,2)").alias("total_price"),
        )

    return union_all(compute_table_totals(name) for name in table_names)


def _store_fact(load: Load, fact: DataFrame, by_month: bool) -> None:
    """Write the fact sorted by purchase date so date filters can skip data using Parquet stats."""
    partition_cols = [PURCHASE_MONTH] if by_month else []
    if by_month:
        month = F.expr("int(purchase_date_key DIV 100)")
        fact = fact.withColumn(PURCHASE_MONTH, month).hint("rebalance", PURCHASE_MONTH)
    load.replace(
        FACT.name,
        fact.sortWithinPartitions(*partition_cols, "purchase_date_key"),
        partition_cols,
    )
    load.marks.pop(MAINTAINED_BY_DELIVERIES, None)
