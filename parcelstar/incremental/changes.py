"""Change data feed between refreshes, so consumers need not reread the whole fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.functions.dates import date_key
from parcelstar.operators.shaping import alias_columns
from parcelstar.plans.mart import Mart


def changed_orders(old: Mart, new: Mart) -> DataFrame:
    """Return orders that are new or whose status, delivery date, item count or price changed.

    Surrogate keys and load timestamps change with every refresh and are not compared.
    """
    tracked_cols = {
        "status": F.col("order_status"),
        "delivered_date_key": date_key("delivery_date"),
        "item_count": F.col("item_count"),
        "total_price": F.col("total_price"),
    }
    tracked_values = F.struct(*alias_columns(tracked_cols))
    before = old.facts.select("order_id", tracked_values.alias("old"))
    after = new.facts.select("order_id", tracked_values.alias("new"))
    return (
        after.join(before, "order_id", "left")
        .where("NOT old <=> new")
        .selectExpr(
            "order_id",
            "IF(old IS NULL, 'insert', 'update') AS change_kind",
            *(
                f"{side}.{c} AS {side}_{c}"
                for c in tracked_cols
                for side in ("old", "new")
            ),
        )
    )
