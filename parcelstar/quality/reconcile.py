"""Metric reconciliation between the warehouse and its source data."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.measures import sum_or_zero, within_tolerance
from parcelstar.functions.parsing import parse_number
from parcelstar.operators.shaping import unpivot_groups, alias_columns
from parcelstar.quality.checks import ERROR, FAIL, PASS

MONEY_TOLERANCE = Decimal("0.01")

_METRIC_TYPE = "decimal(28,6)"

# Maps each fact table total to the staging column it sums.
_AMOUNT_COLUMNS = {"total_price": "price", "total_freight_value": "freight_value"}


def compare_metrics(
    dwh: DataFrame, staging: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Compare each column of the single-row ``dwh`` with the same-named column in ``staging``.

    Nulls are treated as 0. The status is ERROR if either side is not exactly one row of finite
    numbers, or if ``staging`` has a ``<metric>_malformed`` count above 0, meaning that some of the
    metric's source values could not be parsed.
    """

    def build_metric_columns(metric: str, alias: str) -> dict[str, Column]:
        raw_value = F.col(f"`{metric}`")
        value = raw_value.cast(_METRIC_TYPE)
        return {alias: value, "not_finite": raw_value.isNotNull() & value.isNull()}

    def get_malformed_count(metric: str) -> Column:
        name = f"{metric}_malformed"
        return (F.col(name) if name in staging.columns else F.lit(0)).cast("bigint")

    metrics = dwh.columns
    dwh_metrics = dwh.select(
        unpivot_groups(
            "metric", {m: build_metric_columns(m, "dwh_value") for m in metrics}
        )
    )
    staging_metrics = staging.select(
        unpivot_groups(
            "metric",
            {
                m: build_metric_columns(m, "staging_value")
                | {"malformed": get_malformed_count(m)}
                for m in metrics
            },
        )
    )
    value_columns = ("dwh_value", "staging_value", "malformed")
    dwh_value = F.col("dwh_value")
    staging_value = F.col("staging_value")
    status = (
        F.when(
            F.expr("malformed > 0 OR not_finite OR rows <> 2 OR staging_rows <> 1"),
            ERROR,
        )
        .when(within_tolerance(dwh_value, staging_value, tolerance), PASS)
        .otherwise(FAIL)
    )
    return (
        dwh_metrics.unionByName(staging_metrics, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            *(F.zeroifnull(F.max(c)).alias(c) for c in value_columns),
            F.bool_or("not_finite").alias("not_finite"),
            F.count("*").alias("rows"),
            F.count("malformed").alias("staging_rows"),
        )
        .select(
            "metric",
            dwh_value,
            staging_value,
            F.abs(dwh_value - staging_value).cast(_METRIC_TYPE).alias("difference"),
            "malformed",
            status.alias("status"),
        )
    )


def compute_fact_totals(fact: DataFrame) -> DataFrame:
    """Sum price, freight and item count across the fact table."""
    return fact.agg(
        *(sum_or_zero(name).alias(name) for name in (*_AMOUNT_COLUMNS, "item_count"))
    )


def compute_staging_totals(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Sum staged price, freight and item count for the fact table's orders, with strict parsing."""
    amounts = {
        total_col: parse_number(F.col(source_col))
        for total_col, source_col in _AMOUNT_COLUMNS.items()
    }
    aggregates = {"item_count": F.count("*")}
    for total_col, source_col in _AMOUNT_COLUMNS.items():
        aggregates |= {
            total_col: F.sum(total_col),
            f"{total_col}_malformed": F.count(source_col) - F.count(total_col),
        }
    return (
        items.withColumns(amounts)
        .groupBy("order_id")
        .agg(*alias_columns(aggregates))
        .join(fact.select("order_id").distinct(), "order_id")
        .agg(*(sum_or_zero(name).alias(name) for name in aggregates))
    )
