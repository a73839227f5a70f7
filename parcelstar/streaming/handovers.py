"""Join the item and order streams to detect missed carrier handover deadlines.

A stream-stream join would hold all lines of an order in one state partition, where adaptive query
execution cannot split them, and would access its state row by row. Instead, recent rows of both
streams are buffered in a Parquet table, to which each micro-batch is joined with a regular batch
join. Rows are evicted once both streams have advanced past their join window. Each stream must
arrive in ``load_timestamp`` order.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from parcelstar.functions.dates import timestamp_literal
from parcelstar.functions.parsing import lenient_timestamp
from parcelstar.operators.joins import lookup_join, semi_join
from parcelstar.sources.tables import materialized
from parcelstar.sources.warehouse import Load, Warehouse
from parcelstar.streaming.sink import build_warehouse_writer

BREACHES_TABLE = "handover_breaches"
RECENT_EVENTS_TABLE = "handover_recent"

# Orders with at most this many lines, or handovers, use an all-pairs comparison.
SMALL_ROW_COUNT = 16
# Lines per salt bucket, which limits how many lines a handover is joined to in one task.
LINES_PER_SALT = 1000

_INITIAL_WATERMARK = datetime.min.isoformat()


def report_breaches(
    items: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    within: timedelta = timedelta(days=60),
) -> DataStreamWriter:
    """Append each item line whose order went to the carrier after the line's shipping limit.

    A line and an order row match if they were loaded at most ``within`` apart, in either direction.
    """

    def to_events(df: DataFrame, time_column: str, is_item: bool) -> DataFrame:
        return df.select(
            F.lit(is_item).alias("is_item"),
            "src_seq",
            "order_id",
            (F.col("seller_id") if is_item else F.lit(None).cast("string")).alias(
                "seller_id"
            ),
            lenient_timestamp(F.col(time_column)).alias("at"),
            "load_timestamp",
        ).where("order_id IS NOT NULL AND at IS NOT NULL")

    def write_batch(load: Load, batch: DataFrame) -> None:
        buffered_events = load.get(RECENT_EVENTS_TABLE)
        new_events = load.append(RECENT_EVENTS_TABLE, batch)
        events = new_events.withColumn("is_new", F.lit(True))
        if buffered_events is not None:
            events = events.unionByName(
                buffered_events.withColumn("is_new", F.lit(False))
            )
        with materialized(
            _explode_time_join_keys(events, new_events), "handovers"
        ) as candidates:
            load.append(BREACHES_TABLE, _find_breaches(candidates, within))
        _evict_expired_rows(load, new_events, within)

    event_stream = to_events(items, "shipping_limit_date", is_item=True).unionByName(
        to_events(orders, "order_delivered_carrier_date", is_item=False)
    )
    return build_warehouse_writer(event_stream, warehouse, BREACHES_TABLE, write_batch)


def _explode_time_join_keys(events: DataFrame, new_events: DataFrame) -> DataFrame:
    """Explode the events that may be part of a new breach into one row per join key ``point``.

    This turns the time inequality into an equi-join. Between a shipping limit and a later handover,
    exactly one time offset has the most trailing zero bits. For each power of two, a line is keyed
    by the next boundary after its limit, and a handover by the last one at or before its time. The
    pairs that share a key are therefore exactly those in breach, and each pair matches once.
    """
    order_bounds = (
        semi_join(events, new_events, "order_id")
        .groupBy("order_id")
        .agg(
            F.expr("min(at) FILTER (WHERE is_item) AS first_limit"),
            F.expr("max(at) FILTER (WHERE NOT is_item) AS last_handover"),
            F.expr("least(count_if(is_item), count_if(NOT is_item)) AS fewer"),
        )
        .where("first_limit < last_handover")
    )

    def offset_micros(time_column: str) -> Column:
        return F.timestamp_diff("MICROSECOND", "first_limit", time_column)

    boundaries = F.expr("""transform(
            filter(sequence(0, bits - 1), bit -> bit_get(tick, bit) = IF(is_item, 0, 1)),
            bit -> shiftleft(shiftright(tick, bit) | 1, bit))""")
    join_keys = F.when(F.col("fewer") > SMALL_ROW_COUNT, boundaries).otherwise(
        F.array(F.lit(0))
    )
    return (
        lookup_join(events, order_bounds, "order_id", "inner")
        .where("IF(is_item, at < last_handover, at > first_limit)")
        .withColumns(
            {
                "tick": offset_micros("at"),
                "bits": F.length(F.bin(offset_micros("last_handover"))),
            }
        )
        .select(*events.columns, F.explode(join_keys).alias("point"))
    )


def _find_breaches(candidates: DataFrame, within: timedelta) -> DataFrame:
    """Join handovers to line groups per load day, then to individual lines with a salted join."""
    group_keys = ["order_id", "point", "load_day", "is_new_line"]
    lines = candidates.where("is_item").selectExpr(
        "*", "to_date(load_timestamp) AS load_day", "is_new AS is_new_line"
    )
    line_groups = lines.groupBy(*group_keys).agg(
        F.min("load_timestamp").alias("first_load"),
        F.max("load_timestamp").alias("last_load"),
        F.ceil(F.count("*") / LINES_PER_SALT).alias("salts"),
    )
    handovers = candidates.where("NOT is_item").withColumnsRenamed(
        {"src_seq": "order_seq", "at": "carrier_at", "load_timestamp": "order_loaded"}
    )

    def in_window(start_column: str, end_column: str) -> Column:
        loaded_at = F.col("order_loaded")
        return (F.col(start_column) - loaded_at <= F.lit(within)) & (
            loaded_at - F.col(end_column) <= F.lit(within)
        )

    salted_handovers = (
        lookup_join(handovers, line_groups, ["order_id", "point"], "inner")
        .where(F.expr("is_new OR is_new_line") & in_window("first_load", "last_load"))
        .select(*group_keys, "order_seq", "carrier_at", "order_loaded", "salts")
        .withColumn("salt", F.expr("explode(sequence(0, salts - 1))"))
    )
    salt = F.pmod(F.xxhash64("src_seq"), F.col("salts"))
    salted_lines = lookup_join(lines, line_groups, group_keys, "inner").withColumn(
        "salt", salt
    )
    return (
        lookup_join(salted_handovers, salted_lines, [*group_keys, "salt"], "inner")
        .where(
            F.expr("carrier_at > at") & in_window("load_timestamp", "load_timestamp")
        )
        .withColumnsRenamed({"src_seq": "item_seq", "at": "shipping_limit"})
        .select(
            "item_seq",
            "order_seq",
            "order_id",
            "seller_id",
            "shipping_limit",
            "carrier_at",
        )
    )


def _evict_expired_rows(load: Load, new_events: DataFrame, within: timedelta) -> None:
    """Update each stream's watermark and evict old rows whenever both advance by ``within``."""
    max_load_times = new_events.selectExpr(
        "max(load_timestamp) FILTER (WHERE is_item)",
        "max(load_timestamp) FILTER (WHERE NOT is_item)",
    ).first()
    batch_watermarks = [
        ts.isoformat() if ts else _INITIAL_WATERMARK for ts in max_load_times
    ]
    state = {
        "streams": batch_watermarks,
        "trimmed": _INITIAL_WATERMARK,
    } | load.marks.get(RECENT_EVENTS_TABLE, {})
    state["streams"] = list(map(max, state["streams"], batch_watermarks))
    min_watermark = datetime.fromisoformat(min(state["streams"]))
    if min_watermark - datetime.fromisoformat(state["trimmed"]) > within:
        in_window = F.col("load_timestamp") >= timestamp_literal(min_watermark - within)
        load.replace(RECENT_EVENTS_TABLE, load[RECENT_EVENTS_TABLE].where(in_window))
        state["trimmed"] = min_watermark.isoformat()
    load.marks[RECENT_EVENTS_TABLE] = state
