"""Product reports: frequent products and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.operators.joins import lookup_join, semi_join
from parcelstar.sources.tables import materialize

# Target number of products per salted join key when generating an order's product pairs.
CHUNK_PRODUCTS = 256


def frequent_products(items: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return products on at least ``1 / inverse_support`` of line items, with estimated counts.

    Each task keeps a fixed-size frequent-items sketch, so no line items are shuffled. The sketch
    never undercounts, and is sized to overcount by less than a quarter of the threshold.
    """
    sketch = F.expr(
        f"approx_top_k(product_id, {2 * inverse_support}, {12 * inverse_support})"
    )
    return (
        items.where("product_id IS NOT NULL")
        .agg(sketch.alias("top"), F.count("*").alias("total_lines"))
        .select(F.inline("top"), "total_lines")
        .where(F.col("count") * inverse_support >= F.col("total_lines"))
        .selectExpr("item AS product_id", "count AS estimated_lines", "total_lines")
    )


def ordered_together(items: DataFrame) -> DataFrame:
    """Return every product pair that co-occurs in at least two orders, with its lift.

    Pair generation is quadratic in order size, and most pairs occur only once. A pair that occurs
    twice must occur in an order that is not the largest order of either product. Each product is
    therefore excluded from its largest order before the self-join, which prunes very large orders.
    This misses at most one co-occurrence per pair, which a later lookup recovers, so the result
    is exact.
    """
    lines = items.select("order_id", "product_id").dropna().distinct()
    basket_sizes = lines.groupBy("order_id").agg(F.count("*").alias("size"))
    baskets = materialize(
        lookup_join(lines, basket_sizes, "order_id", "inner"), "baskets"
    )
    products = materialize(
        baskets.groupBy("product_id").agg(
            F.count("*").alias("orders"),
            F.max(F.struct("size", "order_id")).alias("largest"),
        ),
        "products",
    )
    candidates = lookup_join(
        baskets.where("size > 1"), products.where("orders > 1"), "product_id", "inner"
    )
    pairs = _count_pairs(candidates.where("order_id <> largest.order_id"))
    for side in "ab":
        side_stats = products.toDF(
            f"product_{side}", f"orders_{side}", f"largest_{side}"
        )
        pairs = lookup_join(pairs, side_stats, f"product_{side}", "inner")

    # Only the smaller of the two products' largest orders can contain both products.
    probes = pairs.withColumns(
        {
            "order_id": F.expr("least(largest_a, largest_b).order_id"),
            "product_id": F.expr("IF(largest_a < largest_b, product_b, product_a)"),
        }
    )
    largest_baskets = semi_join(
        baskets, products.select("largest.order_id"), "order_id"
    )
    total_orders = (
        baskets.groupBy("size")
        .count()
        .selectExpr("double(sum(count div size))")
        .scalar()
    )
    lift = F.col("orders_both") * total_orders / F.col("orders_a") / F.col("orders_b")
    return (
        lookup_join(
            probes,
            largest_baskets.withColumn("hidden", F.lit(1)),
            ["order_id", "product_id"],
        )
        .withColumn("orders_both", F.col("seen") + F.zeroifnull("hidden"))
        .where("orders_both > 1")
        .select("product_a", "product_b", "orders_both", "orders_a", "orders_b")
        .withColumn("lift", lift)
    )


def _count_pairs(lines: DataFrame) -> DataFrame:
    """Count orders per product pair as ``seen``. Salting spreads large orders across tasks."""
    num_chunks = F.ceil(F.col("size") / CHUNK_PRODUCTS)
    replicated = lines.select(
        "order_id",
        F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("chunk"),
        F.col("product_id").alias("product_a"),
    )
    salted = lines.select(
        "order_id",
        F.pmod(F.xxhash64("product_id"), num_chunks).alias("chunk"),
        F.col("product_id").alias("product_b"),
    )
    return (
        replicated.join(salted.hint("merge"), ["order_id", "chunk"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("seen"))
    )
