"""Attribute delivery delays to sellers and destinations.

Delivery days are modelled as the overall mean plus a seller effect and a destination effect, fitted
by ridge regression. Given the destination effects, each seller's effect is a mean with shrinkage.
Substituting it leaves a linear system in the destination effects, which the conjugate gradient
method solves in a few iterations. Both sets of effects stay in DataFrames; only aggregates are
collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import lookup_join
from parcelstar.plans.mart import Mart
from parcelstar.schemas import CUSTOMER, SELLER
from parcelstar.sources.tables import CheckpointChain, materialize

# The solver has converged when refitting any single effect would change it by at most this much.
TOLERANCE_DAYS = 1e-10
MAX_ITERATIONS = 500


def delivery_cells(mart: Mart) -> DataFrame:
    """Aggregate ``orders`` and total delivery ``days`` by known ``seller`` and ``destination``."""
    delivered_df = mart.of_known_party(
        mart.facts.where("delivery_time_days IS NOT NULL"), SELLER
    )
    return (
        mart.of_known_party(delivered_df, CUSTOMER, CUSTOMER.zip)
        .groupBy(
            F.col("seller_id").alias("seller"), F.col(CUSTOMER.zip).alias("destination")
        )
        .agg(F.count("*").alias("orders"), F.sum("delivery_time_days").alias("days"))
    )


def attribute_delays(cells: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return mean delivery days per seller and destination, raw and adjusted for the other factor."""
    cells = materialize(cells, "delivery-cells")
    global_mean = cells.agg(F.sum("days") / F.sum("orders")).first()[0] or 0.0
    cells = cells.withColumn("excess", F.col("days") - global_mean * F.col("orders"))

    initial_sellers = _fit_effects(cells, "seller", penalty)
    initial_residuals = _fit_effects(
        _subtract_effects(cells, initial_sellers, "seller"), "destination", penalty
    )
    destinations = _solve_conjugate_gradient(cells, initial_residuals, penalty)
    sellers = _fit_effects(
        _subtract_effects(cells, destinations, "destination"), "seller", penalty
    )

    def build_report(effects: DataFrame, factor: str) -> DataFrame:
        return effects.select(
            F.lit(factor).alias("factor"),
            F.col(factor).alias("member"),
            F.col("orders").alias("order_count"),
            (F.col("days") / F.col("orders")).alias("raw_days"),
            (global_mean + F.col("effect")).alias("adjusted_days"),
        )

    return build_report(sellers, "seller").unionByName(
        build_report(destinations, "destination")
    )


def _fit_effects(cells: DataFrame, factor: str, penalty: float) -> DataFrame:
    """Fit a ridge-penalised ``effect`` on the excess days for each level of ``factor``."""
    return cells.groupBy(factor).agg(
        F.sum("orders").alias("orders"),
        F.sum("days").alias("days"),
        (F.sum("excess") / (F.sum("orders") + penalty)).alias("effect"),
    )


def _subtract_effects(cells: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    """Subtract one factor's fitted contribution from the excess days."""
    joined_df = lookup_join(cells, effects.select(factor, "effect"), factor, "inner")
    return joined_df.withColumn("excess", F.expr("excess - orders * effect")).drop(
        "effect"
    )


def _solve_conjugate_gradient(
    cells: DataFrame, initial_residuals: DataFrame, penalty: float
) -> DataFrame:
    """Solve for the destination effects by conjugate gradient, preconditioned by ``weight``.

    ``residual`` is how much a destination's effect would change if it were refitted alone.
    ``image`` is the matrix-vector product: the drop in residual per unit step along ``direction``.
    """
    state = initial_residuals.selectExpr(
        "destination",
        "orders",
        "days",
        f"orders + {penalty}D AS weight",
        "0D AS effect",
        "effect AS residual",
        "effect AS direction",
    )
    zeroed_cells = cells.withColumn("excess", F.lit(0.0))
    checkpoints = CheckpointChain("effects")
    state = checkpoints.store(state)
    for _ in range(MAX_ITERATIONS):
        direction_excess = _subtract_effects(
            zeroed_cells, state.withColumn("effect", F.col("direction")), "destination"
        )
        seller_excess = _subtract_effects(
            zeroed_cells, _fit_effects(direction_excess, "seller", penalty), "seller"
        )
        coupling = _fit_effects(seller_excess, "destination", penalty).selectExpr(
            "destination", "effect AS echo"
        )
        state = state.join(coupling, "destination").withColumn(
            "image", F.expr("direction - echo")
        )
        state = checkpoints.store(state.drop("echo"))
        max_residual, residual_norm_sq, curvature, cross_term, image_norm_sq = (
            state.selectExpr(
                "max(abs(residual))",
                "sum(weight * residual * residual)",
                "sum(weight * direction * image)",
                "sum(weight * residual * image)",
                "sum(weight * image * image)",
            ).first()
        )
        if max_residual is None or max_residual <= TOLERANCE_DAYS:
            return state
        alpha = residual_norm_sq / curvature
        beta = (
            residual_norm_sq - 2 * alpha * cross_term + alpha**2 * image_norm_sq
        ) / residual_norm_sq
        residual = F.col("residual") - alpha * F.col("image")
        state = state.withColumns(
            {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual + beta * F.col("direction"),
            }
        )
    raise RuntimeError(f"The effects did not settle in {MAX_ITERATIONS} iterations")
