"""Reports on buyers: the people who hold customer accounts, identified by ``customer_unique_id``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.functions.measures import sum_or_zero
from parcelstar.operators.components import connected_components
from parcelstar.operators.joins import lookup_join
from parcelstar.operators.shaping import unpivot_groups
from parcelstar.plans.mart import Mart
from parcelstar.schemas import CUSTOMER
from parcelstar.sources.tables import materialize

BUYER_ID_COLUMN = "customer_unique_id"

# 2^14 registers make a sketch of at most 16 KB with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14


def cohort_retention(mart: Mart) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    # Aggregating first limits each buyer's window partition to one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy(BUYER_ID_COLUMN))
    activity_df = (
        _get_buyer_purchases(mart)
        .groupBy(BUYER_ID_COLUMN, F.trunc("purchase_date", "month").alias("month"))
        .agg(F.count("*").alias("orders"))
        .withColumn("cohort_month", cohort_month)
    )
    months_since = F.expr(
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return (
        activity_df.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_buyers"), F.sum("orders").alias("order_count"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_buyers"),
            "active_buyers",
            "order_count",
            (F.col("active_buyers") / cohort_size).alias("retention"),
        )
    )


def repurchase_after_delivery(mart: Mart, within_days: int = 180) -> DataFrame:
    """Compute the repurchase rate and mean days to repurchase after late and on-time deliveries.

    Purchases and deliveries are aggregated per buyer and day, so the date range bounds the size of
    each window partition. An order dated after its own delivery does not count as its own
    repurchase, so the next two purchase dates are looked up for each delivery.
    """
    purchase_day = F.unix_date("purchase_date")
    delivery_day = F.unix_date("delivery_date")
    own_purchase_day = F.when(
        (purchase_day - delivery_day).between(1, within_days), purchase_day
    )
    is_late = F.col("is_late_delivery_flag")
    events = {
        "purchase": {
            "day": purchase_day,
            "late": F.lit(None),
            "own_purchase": F.lit(None),
        },
        "delivery": {
            "day": delivery_day,
            "late": is_late,
            "own_purchase": own_purchase_day,
        },
    }
    daily_events_df = (
        _with_buyer_id(mart.facts, mart)
        .select(BUYER_ID_COLUMN, unpivot_groups("event", events))
        .where("day IS NOT NULL")
        .groupBy(BUYER_ID_COLUMN, "event", "day", "late", "own_purchase")
        .agg(F.count("*").alias("orders"))
    )
    is_purchase = F.col("event") == "purchase"
    lookahead_window = (
        Window.partitionBy(BUYER_ID_COLUMN)
        .orderBy(F.desc("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    is_self_match = F.expr("next.day = own_purchase AND next.orders = 1")
    days_to_next = F.when(is_self_match, F.col("next.then")).otherwise(
        F.col("next.day")
    ) - F.col("day")
    repurchase_count = sum_or_zero(F.when(F.isnotnull("wait"), F.col("orders")))
    return (
        daily_events_df.withColumn(
            "then", F.min(F.when(is_purchase, F.col("day"))).over(lookahead_window)
        )
        .withColumn(
            "next",
            F.min(F.when(is_purchase, F.struct("day", "orders", "then"))).over(
                lookahead_window
            ),
        )
        .where(~is_purchase)
        .withColumn("wait", F.when(days_to_next <= within_days, days_to_next))
        .groupBy(
            F.year(F.date_from_unix_date("day")).alias("delivery_year"),
            F.col("late").alias("is_late_delivery_flag"),
        )
        .agg(
            F.sum("orders").alias("deliveries"),
            repurchase_count.alias("followed"),
            (repurchase_count / F.sum("orders")).alias("repurchase_rate"),
            F.try_divide(F.expr("sum(wait * orders)"), repurchase_count).alias(
                "avg_days_to_next"
            ),
        )
    )


def monthly_buyer_sketches(mart: Mart) -> DataFrame:
    """Return order counts and HyperLogLog buyer sketches by customer state and purchase month."""
    return (
        _get_buyer_purchases(mart, CUSTOMER.state)
        .groupBy(CUSTOMER.state, F.trunc("purchase_date", "month").alias("month"))
        .agg(
            F.count("*").alias("order_count"),
            # Hash the ID first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64(BUYER_ID_COLUMN), HLL_LG_CONFIG_K).alias(
                "sketch"
            ),
        )
    )


def distinct_buyers(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct buyers per state by month, year and overall."""
    month = F.date_format("month", "yyyy-MM")
    year = F.date_format("month", "yyyy")
    return (
        sketches_df.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy(CUSTOMER.state, "period")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def identity_groups(customers_df: DataFrame) -> DataFrame:
    """Resolve identities by grouping accounts connected through any of their staged buyer IDs.

    Only accounts with multiple buyer IDs create edges, so connected components runs on just
    those IDs, a graph far smaller than the table.
    """
    account_buyers_df = materialize(
        customers_df.where("customer_id IS NOT NULL")
        .select("customer_id", BUYER_ID_COLUMN)
        .distinct(),
        "links",
    )
    accounts_df = materialize(
        account_buyers_df.groupBy("customer_id").agg(
            F.min(BUYER_ID_COLUMN).alias("node"), F.count(BUYER_ID_COLUMN).alias("ids")
        ),
        "accounts",
    )
    edges_df = lookup_join(
        account_buyers_df, accounts_df.where("ids > 1"), "customer_id", "inner"
    )
    components_df = connected_components(
        edges_df.selectExpr("node AS a", f"{BUYER_ID_COLUMN} AS b")
    )

    account_components_df = lookup_join(
        accounts_df.where("ids > 0"), components_df, "node"
    ).select("customer_id", F.coalesce("component", "node").alias("component"))
    extra_id_counts_df = components_df.groupBy("component").agg(
        F.count("*").alias("further_ids")
    )
    groups_df = (
        account_components_df.groupBy("component")
        .agg(F.min("customer_id").alias("group_id"), F.count("*").alias("accounts"))
        .join(extra_id_counts_df, "component", "left")
    )
    resolved_df = lookup_join(
        account_components_df, groups_df, "component", "inner"
    ).selectExpr(
        "customer_id",
        "group_id",
        "accounts",
        "1 + zeroifnull(further_ids) AS buyer_ids",
    )
    missing_buyer_id_df = accounts_df.where("ids = 0").selectExpr(
        "customer_id", "customer_id AS group_id", "1L AS accounts", "0L AS buyer_ids"
    )
    return resolved_df.unionByName(missing_buyer_id_df)


def _with_buyer_id(facts_df: DataFrame, mart: Mart, *columns: str) -> DataFrame:
    return mart.of_known_party(facts_df, CUSTOMER, BUYER_ID_COLUMN, *columns).where(
        F.isnotnull(BUYER_ID_COLUMN)
    )


def _get_buyer_purchases(mart: Mart, *columns: str) -> DataFrame:
    return _with_buyer_id(mart.facts.where("purchase_date IS NOT NULL"), mart, *columns)
