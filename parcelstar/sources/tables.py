"""Table lookup by name. Jobs take a ``TableProvider``: a folder, a warehouse release or a dict."""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelstar.sources import files

# Matches candidate table names in SQL. Literals and comments match first so they are skipped.
_SQL_NAMES = re.compile(
    r"""
    \br'[^']*' | \br"[^"]*" | '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | --[^\n]* | /\*.*?\*/
    | (?P<end>;) | \{(?P<braced>\w+)\} | (?:(?:dwh|staging)\.)?(?P<bare>\w+|`\w+`) | `[^`]*`
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)


class NoSuchTableError(KeyError):
    """Raised when a folder or release does not contain the requested table."""


class TableProvider(Protocol):
    """Provides DataFrames by table name and raises ``KeyError`` for unknown tables."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


class ParquetFolder:
    """A folder that stores each table as ``<name>.parquet``, either a file or a folder of files.

    ``stored_as`` maps table names to file names for tables stored under a different name.
    """

    def __init__(
        self, spark: SparkSession, path: str, stored_as: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._path = path
        self._stored_as = stored_as or {}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            table_path = f"{self._path}/{self._stored_as.get(name, name)}.parquet"
            if not files.exists(self._spark, table_path):
                raise NoSuchTableError(f"No table {name} in {self._path}")
            self._opened[name] = self._spark.read.parquet(table_path)
        return self._opened[name]


def query_tables(query: str, tables: TableProvider) -> DataFrame:
    """Run a Spark SQL query on ``tables`` without leaking temp views or overwriting the caller's.

    Reference a table as ``stg_orders``, ``{stg_orders}``, or with a ``staging.`` or ``dwh.`` prefix.
    """
    referenced_tables: dict[str, DataFrame] = {}

    def resolve_table_name(match: re.Match) -> str:
        name = (match["braced"] or match["bare"] or "").strip("`").lower()
        if not name:
            return "" if match["end"] else match[0]
        try:
            referenced_tables[name] = tables[name]
        except KeyError:
            if match["braced"]:
                raise
            return match[0]
        return match["bare"] or name

    query = _SQL_NAMES.sub(resolve_table_name, query)
    if not referenced_tables:
        return SparkSession.active().sql(f"({query}\n)")
    spark = next(iter(referenced_tables.values())).sparkSession
    with ExitStack() as stack:
        ctes = []
        for name, rows in referenced_tables.items():
            view = f"{name}_{uuid.uuid4().hex}"
            rows.createTempView(view)
            stack.callback(spark.catalog.dropTempView, view)
            ctes.append(f"`{name}` AS (SELECT * FROM {view})")
        return spark.sql(f"WITH {', '.join(ctes)} ({query}\n)")


def write_parquet(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet folder with zstd. The default, Snappy, barely shrinks IDs and digits."""
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once, write the result to the shared folder and read it back.

    Unlike a cache, the copy survives executor loss and gives the planner accurate size statistics.
    It is deleted on application exit.
    """
    return _materialize_to_parquet(
        rows, files.create_scratch_folder(rows.sparkSession, label)
    )


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the block exits. Prefer this in long-running jobs."""
    with files.temporary_folder(rows.sparkSession, label) as folder:
        yield _materialize_to_parquet(rows, folder)


class CheckpointChain:
    """Rolling checkpoints for a sequence of steps that each depend only on the previous one."""

    def __init__(self, label: str):
        self._label = label
        self._latest: files.ScratchFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint."""
        folder = files.ScratchFolder(rows.sparkSession, self._label)
        checkpoint = _materialize_to_parquet(rows, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpoint


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame of results or settings that can be read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    write_parquet(rows, f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
