"""Helpers for building small test tables. All values are synthetic."""

import csv
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from parcelstar.schemas import FEEDS
from parcelstar.session import build_session
from parcelstar.sources.tables import literal_table

SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # This zone has DST transitions at midnight, which exposes time-zone-dependent logic.
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    # Test tables are tiny, so run time is dominated by plan compilation, not execution.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.driver.memory": "6g",
}

# A valid default for every source column. Tests override only the values they care about.
VALID_DEFAULTS = {
    "order_id": "o1",
    "customer_id": "c1",
    "order_status": "delivered",
    "order_purchase_timestamp": "2018-05-07 09:00:00",
    "order_approved_at": "2018-05-07 10:30:00",
    "order_delivered_carrier_date": "2018-05-09 10:30:00",
    "order_delivered_customer_date": "2018-05-14 16:30:00",
    "order_estimated_delivery_date": "2018-05-20 00:00:00",
    "order_item_id": "1",
    "product_id": "p1",
    "seller_id": "s1",
    "shipping_limit_date": "2018-05-10 00:00:00",
    "price": "10.00",
    "freight_value": "2.50",
    "customer_unique_id": "b1",
    "customer_zip_code_prefix": "01001",
    "customer_city": "alder",
    "customer_state": "AA",
    "seller_zip_code_prefix": "01001",
    "seller_city": "alder",
    "seller_state": "AA",
    "geolocation_zip_code_prefix": "01001",
    "geolocation_lat": "-20.0",
    "geolocation_lng": "-40.0",
    "geolocation_city": "Alder",
    "geolocation_state": "aa",
    "load_timestamp": datetime(2018, 5, 15, 3),
}


def start_session() -> SparkSession:
    session = build_session("local[*]", SPARK_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


def make_staging_table(spark: SparkSession, feed: str, *rows: dict) -> DataFrame:
    """Build a staging table with one row per dict. ``src_seq`` defaults to the row number."""
    table = FEEDS[feed].table
    records = [
        VALID_DEFAULTS | {"src_seq": seq} | row for seq, row in enumerate(rows, start=1)
    ]
    return literal_table(
        spark, ([row[c] for c in table.columns] for row in records), table.ddl
    )


def staging(spark: SparkSession, **rows: Sequence[dict]) -> dict[str, DataFrame]:
    """Build all five staging tables. Omitted feeds default to one valid row."""
    return {
        f"stg_{feed}": make_staging_table(spark, feed, *rows.get(feed, [{}]))
        for feed in FEEDS
    }


def write_extracts(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all five CSV extracts. Omitted feeds default to one valid row."""
    folder.mkdir(exist_ok=True)
    for name, feed in FEEDS.items():
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, feed.columns, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(VALID_DEFAULTS | row for row in rows.get(name, [{}]))
    return str(folder)


def write_parquet(folder: Path, tables: dict[str, DataFrame]) -> str:
    """Append each DataFrame to its Parquet table in ``folder``."""
    for name, df in tables.items():
        pq.write_to_dataset(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats"
    return dict(pairs)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
