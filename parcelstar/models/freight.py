"""Freight cost model for order line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.measures import null_if_negative
from parcelstar.functions.parsing import parse_number
from parcelstar.geography.zips import with_distance
from parcelstar.models.delivery import DISTANCE_TERMS
from parcelstar.models.linear import EffectsRegression
from parcelstar.operators.joins import lookup_join
from parcelstar.plans.mart import Mart

# The source feeds have no product weights. The per-product effect is a proxy for weight, and price
# is the proxy for unseen products.
FREIGHT_MODEL = EffectsRegression(
    "freight",
    target="actual_freight",
    terms=(*DISTANCE_TERMS, "price IS NULL", "log1p(abs(price))"),
    groups={"product_id": 1},
)


def line_features(mart: Mart) -> DataFrame:
    """Return distance, price and ``actual_freight`` (null if invalid) for line items of dated orders."""
    items_df = mart.items.select(
        "src_seq",
        "order_id",
        "product_id",
        "seller_id",
        parse_number(F.col("price")).alias("price"),
        null_if_negative(parse_number(F.col("freight_value"))).alias("actual_freight"),
    )
    orders_df = mart.orders.where("purchased_at IS NOT NULL")
    return with_distance(
        lookup_join(items_df, orders_df.drop("src_seq"), "order_id", "inner"), mart
    ).select(
        "src_seq",
        "product_id",
        "price",
        "distance_km",
        "purchased_at",
        "actual_freight",
    )
