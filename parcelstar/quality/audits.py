"""Descriptive data audits that have no pass/fail status."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.functions.measures import days_between, sum_or_zero, to_cents
from parcelstar.functions.parsing import lenient_amount
from parcelstar.functions.text import normalize_status
from parcelstar.operators.dedup import keep_first
from parcelstar.operators.joins import anti_join
from parcelstar.operators.ordered import Ordered
from parcelstar.operators.quantiles import compute_percentiles
from parcelstar.operators.shaping import unpivot_groups, union_all
from parcelstar.plans import fact
from parcelstar.schemas import MILESTONES, PARTIES, Feed
from parcelstar.sources.tables import TableProvider, literal_table


def profile_feeds(
    spark: SparkSession, staging: TableProvider, feeds: Iterable[Feed]
) -> DataFrame:
    """Compute the null count, exact distinct count and mode of each staged source column.

    Columns are identified by integer index rather than by name to reduce shuffle size.
    """
    columns: list[tuple[int, str, str]] = []
    unpivoted_dfs = []
    for feed in feeds:
        offset = len(columns)
        columns += [
            (offset + i, feed.table.name, name) for i, name in enumerate(feed.columns)
        ]
        values = staging[feed.table.name].select(F.posexplode(F.array(*feed.columns)))
        unpivoted_dfs.append(
            values.selectExpr(f"pos + {offset} AS column_no", "col AS value")
        )

    frequencies = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("rows"))
    )
    sort_key = F.struct((-F.col("rows")).alias("minus_rows"), "value")
    profiles = frequencies.groupBy("column_no").agg(
        F.sum("rows").alias("row_count"),
        sum_or_zero(F.when(F.isnull("value"), F.col("rows"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(F.when(F.isnotnull("value"), sort_key)).alias("top"),
    )
    column_lookup = literal_table(
        spark, columns, "column_no int, table_name string, column_name string"
    )
    return (
        column_lookup.join(profiles, "column_no", "left")
        .withColumns(
            {"top_value": F.col("top.value"), "top_count": -F.col("top.minus_rows")}
        )
        .drop("column_no", "top")
        .fillna(0)
    )


def find_unmatched_orders_and_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return rows excluded from the fact table: orders without items and items without an order."""
    unmatched_orders = anti_join(orders, items, "order_id").select(
        F.lit("order").alias("side"), "src_seq", "order_id", "order_status"
    )
    unmatched_items = anti_join(items, orders, "order_id").select(
        F.lit("item").alias("side"),
        "src_seq",
        "order_id",
        lenient_amount(F.col("price")).alias("price"),
    )
    return unmatched_orders.unionByName(unmatched_items, allowMissingColumns=True)


def audit_date_key_coverage(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count order rows with a date key for each milestone, and break down the rest by reason."""
    keyed_orders = fact.with_date_keys(fact.with_milestone_timestamps(orders), calendar)
    coverage_counts = {
        m.key: {
            "keyed": F.count(m.key),
            "outside_calendar": F.count(m.time) - F.count(m.key),
            "malformed": F.count(m.source) - F.count(m.time),
            "missing": F.count("*") - F.count(m.source),
        }
        for m in MILESTONES
    }
    return keyed_orders.agg(unpivot_groups("key_column", coverage_counts))


def find_overflowing_totals(items: DataFrame) -> DataFrame:
    """Return exact order totals that overflow the fact's decimal type and are stored as null."""
    totals = {
        name: {"exact_total": F.col(name)}
        for name in ("total_price", "total_freight_value")
    }
    return (
        fact.aggregate_order_items(items)
        .select("order_id", unpivot_groups("column_name", totals))
        .where(to_cents(F.col("exact_total")).isNull())
    )


def count_status_transitions(orders: DataFrame) -> DataFrame:
    """Count status transitions between consecutive versions of each order.

    Loads keep the latest version. ``setbacks`` counts transitions where this loses data because the
    newer version has fewer milestones.
    """
    milestone_count = sum(F.isnotnull(m.time).cast("int") for m in MILESTONES)
    state = F.struct(
        normalize_status("order_status").alias("status"),
        milestone_count.alias("reached"),
    )
    order_versions = fact.parse_orders(orders).select(
        "order_id", "src_seq", state.alias("state")
    )
    return (
        Ordered.by(order_versions.where("order_id IS NOT NULL"), "order_id", "src_seq")
        .with_previous("before", F.col("state"), within=["order_id"])
        .rows.where("before IS NOT NULL")
        .groupBy(
            F.expr("before.status AS from_status"), F.expr("state.status AS to_status")
        )
        .agg(
            F.count("*").alias("resends"),
            F.expr("count_if(state.reached < before.reached) AS setbacks"),
        )
    )


def compute_delivery_reporting_latency(orders: DataFrame) -> DataFrame:
    """Compute percentiles of the days from a delivery to its first ingestion, per delivery month.

    This shows how long late-arriving data keeps changing a month's metrics, and helps tune the time
    limits of the streaming jobs.
    """
    first_reports = keep_first(
        fact.with_milestone_timestamps(orders)
        .select(
            "order_id",
            "delivered_at",
            F.struct("load_timestamp", "src_seq").alias("news"),
        )
        .dropna(),
        ["order_id"],
        "news",
    )
    latencies = first_reports.select(
        F.trunc(F.to_date("delivered_at"), "month").alias("delivery_month"),
        days_between("delivered_at", "news.load_timestamp").alias("days"),
    )
    percentiles = {"p50_days": 50, "p99_days": 99, "longest_days": 100}
    return compute_percentiles(
        latencies, ["delivery_month"], "days", percentiles, block_width=365
    ).selectExpr("delivery_month", "value_count AS deliveries", *percentiles)


def find_validity_violations(star: TableProvider) -> DataFrame:
    """Find SCD Type 2 versions with a reversed validity range, or an overlap or gap to the next."""
    start_col = "effective_start_date"
    end_col = "effective_end_date"
    versions = union_all(
        star[party.dimension].selectExpr(
            f"'{party.name}' AS party",
            f"{party.id} AS natural_id",
            f"{party.key} AS surrogate_key",
            start_col,
            end_col,
        )
        for party in PARTIES
    )
    versions = versions.where(
        f"natural_id IS NOT NULL AND {start_col} IS NOT NULL"
    ).distinct()
    member_keys = ["natural_id", "party"]
    violation_type = (
        F.when(F.col(end_col) < F.col(start_col), "reversed")
        .when(F.isnull("next_start"), None)
        .when(F.isnull(end_col) | (F.col(end_col) > F.col("next_start")), "overlap")
        .when(F.col(end_col) < F.col("next_start"), "gap")
    )
    return (
        Ordered.by(
            versions,
            *member_keys,
            start_col,
            "surrogate_key",
            F.asc_nulls_last(end_col),
        )
        .with_next("next_start", F.col(start_col), within=member_keys)
        .rows.withColumn("fault", violation_type)
        .where("fault IS NOT NULL")
    )
