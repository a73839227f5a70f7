"""Publish tables to a relational database for reporting tools, and read them back over JDBC."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from parcelstar.session import is_local_mode
from parcelstar.sources import files

SETTINGS_PREFIX = "spark.parcelstar.jdbc."

# Default options for Spark's JDBC source; configured options override them.
DEFAULT_OPTIONS = {"numPartitions": "8", "batchsize": "10000", "fetchsize": "10000"}

UPLOAD_ATTEMPTS = 3

# A temporary database can skip disk syncs, and Derby's default page cache is only a few MB.
EMBEDDED_PROPERTIES = {
    "derby.system.durability": "test",
    "derby.storage.pageCacheSize": "8000",
}

log = logging.getLogger(__name__)


class Database:
    """A database client configured with Spark JDBC options (``url``, ``user`` and so on).

    ``numPartitions`` limits the number of concurrent connections that read or write a table.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self._options = DEFAULT_OPTIONS | dict(options)

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build a client from ``spark.parcelstar.jdbc.<option>``; return ``None`` without a URL."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(spark, options) if "url" in options else None

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty in-process Derby database for trial runs. Requires local mode."""
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SETTINGS_PREFIX}url to a database that executors can reach."
            )
        folder = urlparse(files.create_scratch_folder(spark, "database")).path
        properties = EMBEDDED_PROPERTIES | {
            "derby.stream.error.file": f"{folder}/derby.log"
        }
        for name, value in properties.items():
            spark._jvm.System.getProperties().putIfAbsent(name, value)
        return cls(spark, {"url": f"jdbc:derby:{folder}/star;create=true"})

    def read(
        self, table: str, columns: Sequence[str] = ("*",), split_by: str | None = None
    ) -> DataFrame:
        """Read a table's columns, range-partitioned on the integer column ``split_by`` if given."""
        reader = self._reader().option("dbtable", table)
        if split_by:
            low, high = self._one_row(
                f'SELECT MIN("{split_by}") AS lowest, MAX("{split_by}") AS highest FROM {table}'
            )
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by, lowerBound=low, upperBound=high
                )
        return reader.load().select(*columns)

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Atomically replace the contents of all ``tables``, which must list parent tables first.

        Executors commit each partition separately, so they write to staging tables. One transaction
        then copies the rows to the targets, which are never dropped and keep their grants and views.
        """
        staging_tables: dict[str, str] = {}
        created_tables: list[str] = []
        try:
            for name, df in tables.items():
                staging_tables[name] = self._upload(name, df, created_tables)
            for name, df in tables.items():
                self._write(df.limit(0), name, "ignore")
            with self._transaction() as statement:
                for name in reversed(list(tables)):
                    statement.executeUpdate(f"DELETE FROM {name}")
                for name, df in tables.items():
                    columns = ", ".join(f'"{column}"' for column in df.columns)
                    statement.executeUpdate(
                        f"INSERT INTO {name} ({columns}) SELECT {columns} FROM {staging_tables[name]}"
                    )
        finally:
            for staging_table in created_tables:
                self._drop(staging_table)

    def _upload(self, name: str, df: DataFrame, created_tables: list[str]) -> str:
        """Load a new staging table and verify its row count.

        The check catches duplicates written by a task that is retried after it has committed.
        """
        expected = df.count()
        for _ in range(UPLOAD_ATTEMPTS):
            staging_table = f"{name}_load_{uuid.uuid4().hex[:8]}"
            created_tables.append(staging_table)
            self._write(df, staging_table, "errorifexists")
            if (
                self._one_row(f"SELECT COUNT(*) AS row_total FROM {staging_table}")[0]
                == expected
            ):
                return staging_table
        raise RuntimeError(
            f"{name} did not arrive with {expected} rows in {UPLOAD_ATTEMPTS} tries"
        )

    def _drop(self, staging_table: str) -> None:
        try:
            with self._transaction() as statement:
                statement.executeUpdate(f"DROP TABLE {staging_table}")
        except Py4JJavaError as error:
            log.warning(
                "Side table %s was not dropped: %s", staging_table, error.java_exception
            )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.format("jdbc").options(**self._options, dbtable=table).mode(
            mode
        ).save()

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            **self._options, preferTimestampNTZ=True
        )

    def _one_row(self, query: str) -> tuple:
        return tuple(self._reader().option("query", query).load().first())

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        with closing(connection):
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
