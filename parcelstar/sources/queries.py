"""Jobs that inspect source data stored in a folder of Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelstar.operators.shaping import preview
from parcelstar.sources.csv import parse_lines, with_header_line
from parcelstar.sources.tables import ParquetFolder


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived CSV lines that would fail a strict staging load, each with its reason."""
    file_key = ["drop_id", "feed"]
    lines = with_header_line(ParquetFolder(spark, data_dir)["extract_lines"], file_key)
    return (
        parse_lines(lines, file_key)
        .where("fault IS NOT NULL")
        .selectExpr("drop_id", "feed", "line_no", "fault AS reason", "line_text")
    )


def table_preview(
    spark: SparkSession,
    data_dir: str,
    table: str = "stg_orders",
    columns: Sequence[str] = (
        "src_seq",
        "order_id",
        "order_status",
        "order_purchase_timestamp",
    ),
    order_by: Sequence[str] = ("order_id", "src_seq"),
    count: int = 10,
) -> DataFrame:
    """Return the first rows of a table in the given order; by default, ten staged orders by ID."""
    return preview(ParquetFolder(spark, data_dir)[table], columns, order_by, count)
