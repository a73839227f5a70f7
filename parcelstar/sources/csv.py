"""A strict reader for CSV extracts with a header row.

Spark's CSV source maps columns by position, assumes one header for all files and silently repairs
malformed quoting. Loads need the opposite, so files are read as lines and parsed with column
expressions. Any number of files is handled in one job, and large files are split across tasks.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import compress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstar.functions.text import null_if_token
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.ordered import add_row_number, row_index_in_partition
from parcelstar.schemas import FEEDS, Feed
from parcelstar.session import run_concurrently
from parcelstar.sources import files
from parcelstar.sources.tables import materialize

BAD_HEADER = "bad_header"
BAD_QUOTING = "bad_quoting"
EXTRA_FIELDS = "surplus_fields"
TOO_WIDE = "too_wide"

# Broadcast threshold for per-file or per-split metadata rows, which are a few hundred bytes each.
MAX_BROADCAST_ROWS = 50_000

# Running quote counts are computed in blocks of this many lines, each within a single task.
_BLOCK_LINES = 100_000

# Unless this is set, Spark sizes file splits by the number of cores available at scan time.
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DROP_PATH_PATTERN = re.compile(r"/drop_id=(-?\d+)/feed=([^/]*)\Z")


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Keep file splits identical across scans in the block, even if the executor count changes.

    Extracts that are read and fully consumed inside the block then need no materialization.
    """
    if _is_min_partitions_set(spark):
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_KEY)


def read_extract(
    spark: SparkSession, path: str, feed: Feed, multiline: bool = False
) -> DataFrame:
    """Parse an extract (one CSV file, or several in name order) into the feed's columns by header.

    With ``multiline`` a quoted field may span lines, which costs two shuffles of the text.
    """
    text = spark.read.text(path, lineSep="\n").select(
        "value", F.lit(feed.name).alias("feed")
    )
    lines = (
        _merge_multiline_records(add_line_numbers(text))
        if multiline
        else add_line_numbers(text)
    )
    return extract_feed_columns(parse_lines(lines, ["file"]), feed)


class DropFolder:
    """A landing folder of numbered drops, partitioned as ``drop_id=<n>/feed=<name>/<files>``.

    ``extracts`` lists every ``(drop_id, feed)`` pair, including empty extracts and unknown feeds.
    """

    def __init__(self, spark: SparkSession, path: str):
        matches = map(
            _DROP_PATH_PATTERN.search,
            files.glob_paths(spark, f"{path}/drop_id=*/feed=*"),
        )
        self.extracts = sorted(
            {(int(match[1]), match[2]) for match in matches if match}
        )
        text = spark.read.text(path, lineSep="\n")
        if "feed" not in text.columns:
            text = text.selectExpr("value", "NULL AS drop_id", "NULL AS feed")
        text = text.selectExpr(
            "value", "bigint(drop_id) AS drop_id", "string(feed) AS feed"
        )
        self._text = text.where(F.col("feed").isin(*FEEDS))

    def parsed_lines(self) -> DataFrame:
        """Parse all extracts of known feeds, skipping any extract with an unreadable file.

        All extracts are read in one job. Only if that fails is each checked for readability.
        """
        try:
            lines = add_line_numbers(self._text)
        except (PySparkException, Py4JJavaError) as error:
            if not _is_file_read_error(error):
                raise
            names = [f"{drop_id}/{feed}" for drop_id, feed in self.extracts]
            readable = run_concurrently(
                self._text.sparkSession, self._is_readable, names
            )
            lines = add_line_numbers(
                self._text.where(self._name().isin(*compress(names, readable)))
            )
        return parse_lines(lines, ["file"])

    def _is_readable(self, name: str) -> bool:
        try:
            self._text.where(self._name() == name).count()
        except (PySparkException, Py4JJavaError) as error:
            if not _is_file_read_error(error):
                raise
            return False
        return True

    @staticmethod
    def _name() -> Column:
        return F.concat_ws("/", "drop_id", "feed")


def add_line_numbers(text: DataFrame) -> DataFrame:
    """Add ``file``, ``line_no``, ``header_line`` and ``src_seq`` to the lines of a text scan.

    All columns except ``value`` form the extract key; ``src_seq`` runs across an extract's files.
    Numbers are derived from per-split line counts to avoid a sort. Outside ``fixed_splits``, file
    splits and their assignment to tasks can change between scans, so the lines are read once and
    materialized. A line outside its split's counted row range fails the job.
    """
    extract_key = [name for name in text.columns if name != "value"]
    lines = text.select(
        *extract_key,
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        row_index_in_partition().alias("row"),
        F.col("value").alias("line_text"),
        _is_header_candidate("value").alias("filled"),
    )
    if not _is_min_partitions_set(text.sparkSession):
        lines = materialize(lines, "lines")

    def offset_within(*keys: str) -> Column:
        running_total = F.sum("lines").over(
            Window.partitionBy(*keys).orderBy("file", "split")
        )
        return running_total - F.col("lines") - F.col("first_row") + 1

    file_window = Window.partitionBy(*extract_key, "file")
    offsets = (
        lines.groupBy(*extract_key, "file", "split")
        .agg(
            F.min("row").alias("first_row"),
            F.min(F.when(F.col("filled"), F.col("row"))).alias("first_filled"),
            F.count("*").alias("lines"),
        )
        .withColumn("in_extract", offset_within(*extract_key))
        .withColumn("in_file", offset_within(*extract_key, "file"))
        .withColumn(
            "header_line", F.min(F.expr("first_filled + in_file")).over(file_window)
        )
        .select(
            "file",
            "split",
            "first_row",
            "lines",
            "in_file",
            "in_extract",
            "header_line",
        )
    )
    split_error = F.raise_error(
        F.concat("file", F.lit(" changed or was cut anew while it was read"))
    )
    in_range = F.expr("row >= first_row AND row < first_row + lines")
    row_index = F.when(in_range, F.col("row")).otherwise(split_error)
    joined = lines.join(
        broadcast_if_small(offsets, MAX_BROADCAST_ROWS), ["file", "split"], "left"
    )
    return joined.select(
        *extract_key,
        "file",
        (row_index + F.zeroifnull("in_file")).alias("line_no"),
        F.when(in_range, F.col("header_line"))
        .otherwise(split_error)
        .alias("header_line"),
        (row_index + F.zeroifnull("in_extract")).alias("src_seq"),
        "line_text",
    )


def with_header_line(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Add ``header_line``, the number of each file's first non-empty line, to numbered lines."""
    non_empty = lines.where(_is_header_candidate("line_text"))
    headers = non_empty.groupBy(*file_key).agg(F.min("line_no").alias("header_line"))
    return lookup_join(
        lines, broadcast_if_small(headers, MAX_BROADCAST_ROWS), file_key, "inner"
    )


def parse_lines(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Parse and validate lines that have ``feed``, ``line_no``, ``header_line`` and ``line_text``.

    Adds the file's ``header`` names, the line's ``fields``, its first validation error (``fault``),
    ``is_header`` and ``is_record``. A line whose only error is a value exceeding its column width
    is still a record. Empty lines, unknown feeds and lines under an invalid header are dropped.
    """
    non_empty = lines.withColumn("_text", _strip_trailing_cr("line_text")).where(
        F.col("feed").isin(*FEEDS) & (F.col("_text") != "")
    )
    headers = broadcast_if_small(
        _parse_headers(non_empty, file_key), MAX_BROADCAST_ROWS
    )
    valid_field_count = F.array_size("fields") <= F.array_size("header")
    exceeds_width = F.zip_with(
        "fields",
        "_widths",
        lambda field, width: (F.octet_length(field) > width)
        & (F.length(null_if_token(field)) > width),
    )
    validation_error = (
        F.when(F.isnull("header"), BAD_HEADER)
        .when(F.col("is_header"), None)
        .when(F.isnull("fields"), BAD_QUOTING)
        .when(~valid_field_count, EXTRA_FIELDS)
        .when(F.array_contains(exceeds_width, True), TOO_WIDE)
    )
    return (
        lookup_join(non_empty, headers, file_key, "inner")
        .where(
            "line_no = header_line OR (line_no > header_line AND header IS NOT NULL)"
        )
        .withColumn("is_header", F.expr("line_no = header_line"))
        .withColumn("fields", _split_fields(F.col("_text")))
        .withColumns(
            {
                "fault": validation_error,
                "is_record": ~F.col("is_header") & valid_field_count.eqNullSafe(True),
                "fields": F.transform("fields", null_if_token),
            }
        )
        .drop("_text", "header_line", "_widths")
    )


def extract_feed_columns(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Replace the text of parsed lines with the feed's source columns, looked up by header name."""
    columns = {name: _get_field_by_name(name) for name in feed.columns}
    return parsed.withColumns(columns).drop("line_text", "header", "fields")


def cells(parsed: DataFrame, extract_key: Sequence[str]) -> DataFrame:
    """Unpivot to one row per record and source column, so that all feeds share one schema."""
    records = parsed.where("is_record").select(
        *extract_key, "src_seq", "header", "fields"
    )
    return (
        add_row_number(records, "record_no", ["src_seq"], within=extract_key)
        .withColumn("column_name", F.explode(F.map_keys(_declared_widths())))
        .withColumn("value", _get_field_by_name(F.col("column_name")))
        .select(*extract_key, "record_no", "column_name", "value")
    )


def _is_min_partitions_set(spark: SparkSession) -> bool:
    return spark.conf.get(_MIN_PARTITIONS_KEY, None) is not None


def _is_file_read_error(error: Exception) -> bool:
    return "FAILED_READ_FILE" in str(error)


def _strip_trailing_cr(column: str) -> Column:
    return F.expr(
        rf"IF(endswith({column}, '\r'), trim(TRAILING '\r' FROM {column}), {column})"
    )


def _is_header_candidate(column: str) -> Column:
    return ~_strip_trailing_cr(column).isin("", _BYTE_ORDER_MARK)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record, keeping the ``line_no`` and ``src_seq`` of its first line.

    Lines with an odd number of quotes alternately open and close a field, so their running count
    groups lines into records. A final unpaired one stays unmerged and is flagged as bad quoting.
    """
    n_quotes = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit('"'))
    )
    flagged = lines.withColumns(
        {"odd": n_quotes % 2, "block": F.expr(f"line_no DIV {_BLOCK_LINES}")}
    )
    file_window = Window.partitionBy("file")
    block_counts = (
        flagged.groupBy("file", "block")
        .agg(F.sum("odd").alias("odd"))
        .withColumn(
            "before", F.sum("odd").over(file_window.orderBy("block")) - F.col("odd")
        )
        .withColumn("total", F.sum("odd").over(file_window))
        .drop("odd")
    )
    block_window = Window.partitionBy("file", "block").orderBy("line_no")
    is_multiline = F.expr("IF(turns % 2 = 1, turns < total, odd = 1)")
    record_id = F.when(is_multiline, F.expr("-((turns + 1) DIV 2)")).otherwise(
        F.col("line_no")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    records = (
        flagged.join(
            broadcast_if_small(block_counts, MAX_BROADCAST_ROWS), ["file", "block"]
        )
        .withColumn("turns", F.col("before") + F.sum("odd").over(block_window))
        .withColumn("record", record_id)
        .groupBy("feed", "file", "header_line", "record")
        .agg(
            F.min("line_no").alias("line_no"),
            F.min("src_seq").alias("src_seq"),
            F.array_join(sorted_lines, "\n").alias("line_text"),
        )
    )
    return materialize(records.drop("record"), "records")


def _parse_headers(non_empty: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Return each file's header names and declared widths, or nulls if the header is invalid."""
    widths = F.transform(
        "header", lambda name: F.try_element_at(_declared_widths(), name)
    )
    is_valid = (F.size(F.array_compact("_widths")) == F.size("header")) & (
        F.size(F.array_distinct("header")) == F.size("header")
    )
    return (
        non_empty.where("line_no = header_line")
        .withColumn(
            "header",
            _split_fields(F.regexp_replace("_text", rf"\A{_BYTE_ORDER_MARK}", "")),
        )
        .withColumn("_widths", widths)
        .select(
            *file_key,
            F.when(is_valid, F.col("header")).alias("header"),
            F.when(is_valid, F.col("_widths")).alias("_widths"),
        )
    )


def _get_field_by_name(name: Column | str) -> Column:
    """Return a parsed line's value for a header name, or null if missing, empty or a null token."""
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def _declared_widths() -> Column:
    """Return a map of source column to declared width for the row's ``feed``."""
    widths_json = json.dumps({feed.name: feed.widths for feed in FEEDS.values()})
    return F.from_json(F.lit(widths_json), "map<string, map<string, int>>")[
        F.col("feed")
    ]


def _split_fields(text: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_VALID_QUOTING_PATTERN), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
