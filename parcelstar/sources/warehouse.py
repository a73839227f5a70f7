"""Parquet tables with atomic multi-table commits.

Overwriting Parquet in place exposes half-written tables and loses the old contents on failure.
Here every write goes to a new folder, and a small numbered release manifest lists the folders of
each table. Readers use the latest release, so a load is visible only once its manifest exists::

    <root>/releases/0000000007.json
    <root>/tables/dim_seller/0000000007-<token>/part-*.parquet

Nothing is ever overwritten or deleted. A warehouse supports one writer at a time; a load fails on
publish if a concurrent load has published first.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.operators.dedup import keep_last
from parcelstar.operators.joins import semi_join
from parcelstar.operators.shaping import union_all
from parcelstar.operators.sieve import KeySieve
from parcelstar.schemas import Table
from parcelstar.session import run_concurrently
from parcelstar.sources import files
from parcelstar.sources.tables import NoSuchTableError, write_parquet

# A table's newest folders are merged before the folder count exceeds this limit.
MAX_FOLDERS = 16
# An upserted table is compacted once its deltas reach this fraction of the base size in bytes.
MAX_CHANGED_SHARE = 0.25
# Up to this size, deduplicating all rows is cheaper than pre-filtering them by key.
MAX_UNSIFTED_BYTES = 2 << 20


class ConcurrentLoadError(RuntimeError):
    """Another load published after this one began."""


@dataclass(frozen=True)
class _StoredTable:
    """Table metadata. Folders are oldest first; with a ``key``, later rows replace earlier ones."""

    ddl: str
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()


class Release(Mapping[str, DataFrame]):
    """A snapshot of the tables published by one load, unaffected by later loads.

    ``marks`` holds metadata published along with the tables, such as the last batch applied.
    """

    def __init__(
        self,
        warehouse: "Warehouse",
        number: int,
        tables: dict[str, _StoredTable],
        marks: dict,
    ):
        self.warehouse = warehouse
        self.number = number
        self.marks = dict(marks)
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise NoSuchTableError(f"No table {name} in {self.warehouse.root}")
        stored = self._tables[name]
        if not stored.key or len(stored.folders) < 2:
            return self._scan(stored, stored.folders)
        key = stored.key
        base = self._scan(stored, stored.folders[:1])
        deltas = self._scan(stored, stored.folders[1:])
        if self._is_small(name, 1):
            return _exclude_changed_keys(base, deltas, key).unionByName(
                self._merged(stored, 1)
            )
        # Rows whose key is stored only once need no deduplication, so they skip the shuffle.
        candidates = KeySieve.of(deltas, *key).candidates(base).unionByName(deltas)
        duplicate_filter = KeySieve.of_repeated(candidates, *key)
        base_dups, base_unique = duplicate_filter.split(base)
        delta_dups, delta_unique = duplicate_filter.split(self._layers(stored, 1))
        latest = (
            _latest(delta_dups, key)
            if len(stored.folders) > 2
            else delta_dups.drop("_layer")
        )
        return union_all(
            [
                base_unique,
                _exclude_changed_keys(base_dups, delta_dups, key),
                latest,
                delta_unique.drop("_layer"),
            ]
        )

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def was_written(self, name: str) -> bool:
        """Return whether the table exists and was written to since it was declared or cleared."""
        return name in self._tables and bool(self._tables[name].folders)

    def upsert_key(self, name: str) -> Sequence[str]:
        """Return the last upsert's key; empty if the table was replaced or appended to since."""
        return self._tables[name].key

    def rows_matching(self, name: str, batch: DataFrame, on: str) -> DataFrame:
        """Return the rows whose join key ``on`` occurs in ``batch``.

        Every folder is filtered first, so only matching rows are deduplicated. This requires that
        upserts never change a row's value of ``on``.
        """
        stored = self._tables.get(name)
        key_filter = KeySieve.of(batch, on)
        if stored is None or not stored.key or len(stored.folders) < 2:
            return semi_join(key_filter.candidates(self[name]), batch, on)
        return _latest(
            semi_join(key_filter.candidates(self._layers(stored, 0)), batch, on),
            stored.key,
        )

    def rows_to_join(self, name: str, batch: DataFrame, on: str) -> DataFrame:
        """Return ``rows_matching`` plus a few false positives, for a later join with ``batch``.

        Regardless of batch size, only rows with multiple stored versions are shuffled.
        """
        stored = self._tables.get(name)
        key_filter = KeySieve.of(batch, on)
        if stored is None or not stored.key or len(stored.folders) < 2:
            return key_filter.candidates(self[name])
        layers = key_filter.candidates(self._layers(stored, 0))
        if self._is_small(name, 0):
            return _latest(layers, stored.key)
        versions = key_filter.candidates(self.all_versions(name))
        duplicates, unique = KeySieve.of_repeated(versions, *stored.key).split(layers)
        return _latest(duplicates, stored.key).unionByName(unique.drop("_layer"))

    def all_versions(self, name: str) -> DataFrame:
        """Scan the table without deduplication, including superseded rows that are still stored."""
        return self._scan(self._tables[name], self._tables[name].folders)

    def locations(self, name: str) -> list[str]:
        """Return the table's folder paths; empty if unwritten since it was declared or cleared."""
        return [
            f"{self.warehouse.root}/{folder}" for folder in self._tables[name].folders
        ]

    def create_views(self) -> None:
        """Register every table as a temporary view for ``spark.sql``."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)

    def _is_small(self, name: str, first: int) -> bool:
        """Return whether the folders from index ``first`` on are too small to pre-filter."""
        sizes = (
            files.size(self.warehouse.spark, path)
            for path in self.locations(name)[first:]
        )
        return sum(sizes) <= MAX_UNSIFTED_BYTES

    def _merged(self, stored: _StoredTable, first: int) -> DataFrame:
        """Read the folders from index ``first`` on, keeping the latest row per key if keyed."""
        if not stored.key or len(stored.folders[first:]) < 2:
            return self._scan(stored, stored.folders[first:])
        return _latest(self._layers(stored, first), stored.key)

    def _layers(self, stored: _StoredTable, first: int) -> DataFrame:
        scans = (self._scan(stored, [folder]) for folder in stored.folders[first:])
        return union_all(
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(scans)
        )

    def _scan(self, stored: _StoredTable, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.warehouse.root}/{folder}" for folder in folders]
        reader = self.warehouse.spark.read.schema(stored.ddl)
        if stored.partition_by and paths:
            # Spark discovers partitions under only one root at a time.
            return union_all(map(reader.parquet, paths))
        return reader.parquet(*paths)


class Load(Release):
    """A transaction for the next release. It reads its own writes; ``publish`` commits them."""

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as stored.

        ``partition_by`` names the trailing columns used to partition this and later writes.
        """
        folder = self._write(name, rows, partition_by)
        self._tables[name] = _StoredTable(_schema_ddl(rows), [folder], (), partition_by)
        return self[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them concurrently."""
        run_concurrently(
            self.warehouse.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table, creating it if needed, and return them as stored."""
        return self._add(name, rows, ())

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, which must be unique by ``key``, and return them as stored.

        The base is rewritten only when the deltas reach a fraction of its size, so the amortized
        cost scales with the changes rather than the table.
        """
        return self._add(name, rows, key)

    def compact(self, name: str) -> None:
        """Rewrite a fragmented table as one folder of evenly sized files."""
        partition_by = self._tables[name].partition_by
        self.replace(name, self[name].hint("rebalance", *partition_by), partition_by)

    def declare(self, *tables: Table) -> None:
        """Create an empty table for each of ``tables`` that does not exist yet."""
        for table in tables:
            self._tables.setdefault(table.name, _StoredTable(table.ddl))

    def clear(self, table: Table) -> None:
        """Truncate the table, creating it if needed."""
        self._tables[table.name] = _StoredTable(table.ddl)

    def drop(self, name: str) -> None:
        """Drop the table from the next release, if it exists."""
        self._tables.pop(name, None)

    @contextmanager
    def attempt(self, *names: str) -> Iterator[None]:
        """Roll back writes to these existing tables if the block raises."""
        savepoint = {name: self._tables[name] for name in names}
        try:
            yield
        except BaseException:
            self._tables.update(savepoint)
            raise

    def publish(self) -> Release:
        """Atomically commit all writes and marks of this load."""
        tables = {name: asdict(stored) for name, stored in sorted(self._tables.items())}
        text = json.dumps(
            {"number": self.number, "tables": tables, "marks": self.marks}, indent=1
        )
        try:
            files.create_text_atomically(
                self.warehouse.spark, self.warehouse.release_path(self.number), text
            )
        except FileExistsError as error:
            raise ConcurrentLoadError(
                f"release {self.number} is already published"
            ) from error
        return Release(self.warehouse, self.number, self._tables, self.marks)

    def _add(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        stored = self._tables.get(name) or _StoredTable(_schema_ddl(rows))
        if stored.folders and stored.ddl != _schema_ddl(rows):
            raise ValueError(
                f"{name} has the columns ({stored.ddl}), not ({_schema_ddl(rows)})"
            )
        if len(stored.folders) > 1 and list(stored.key) != list(key):
            self.compact(name)
        elif len(stored.folders) >= (3 if key else MAX_FOLDERS):
            self._tidy(name)
        stored = self._tables.get(name, stored)
        folders = [*stored.folders, self._write(name, rows, stored.partition_by)]
        self._tables[name] = replace(
            stored, ddl=_schema_ddl(rows), folders=folders, key=list(key)
        )
        return self._scan(self._tables[name], folders[-1:])

    def _tidy(self, name: str) -> None:
        """Compact folders that are small relative to later ones, limiting write amplification."""
        stored = self._tables[name]
        sizes = [
            files.size(self.warehouse.spark, path) for path in self.locations(name)
        ]
        if stored.key and sum(sizes[1:]) >= MAX_CHANGED_SHARE * sizes[0]:
            self.compact(name)
        elif len(sizes) >= MAX_FOLDERS:
            merge_starts = (
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            )
            first = next(merge_starts, len(sizes) - 2)
            df = self._merged(stored, first).hint("rebalance", *stored.partition_by)
            merged_folder = self._write(name, df, stored.partition_by)
            self._tables[name] = replace(
                stored, folders=[*stored.folders[:first], merged_folder]
            )

    def _write(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> str:
        folder = f"tables/{name}/{self.number:010d}-{uuid.uuid4().hex[:12]}"
        write_parquet(rows, f"{self.warehouse.root}/{folder}", partition_by)
        return folder


class Warehouse:
    """Versioned tables under ``root``, which may be any location that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._last_seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared folder, kept for the application's lifetime."""
        return cls(spark, files.create_scratch_folder(spark, "warehouse"))

    def current(self) -> Release:
        """Return the latest release, or an empty release 0 before the first load.

        Releases are listed only once; later calls just probe for the next release number.
        """
        number = self._last_seen
        if not number and (
            path := files.last_match(self.spark, f"{self.root}/releases/*.json")
        ):
            number = int(PurePosixPath(path).stem)
        while files.exists(self.spark, self.release_path(number + 1)):
            number += 1
        self._last_seen = number
        return self.release(number) if number else Release(self, 0, {}, {})

    def release(self, number: int) -> Release:
        """Return the release with the given number."""
        return self._open(self.release_path(number))

    def begin(self) -> Load:
        """Start a load from the latest release."""
        base = self.current()
        return Load(self, base.number + 1, base._tables, base.marks)

    def apply_once(self, job: str, step: int, write: Callable[[Load], None]) -> bool:
        """Run ``write`` and publish the load, unless the job has already published this step.

        Steps are numbered in ascending order. The number is committed with the tables, so retrying
        an interrupted or redelivered step is idempotent.
        """
        load = self.begin()
        if job in load.marks and step <= load.marks[job]:
            return False
        write(load)
        load.marks[job] = step
        load.publish()
        return True

    def unused_folders(self, keep_releases: int = 1) -> list[str]:
        """List table folders not referenced by the latest ``keep_releases`` releases, for cleanup.

        Folders of a load that may still be running are excluded.
        """
        latest = self.current().number
        retained = map(
            self.release, range(max(latest - keep_releases, 0) + 1, latest + 1)
        )
        used = {
            f
            for release in retained
            for table in release._tables.values()
            for f in table.folders
        }
        unused = []
        for path in files.glob_paths(self.spark, f"{self.root}/tables/*/[0-9]*-*"):
            *_, table, folder = path.split("/")
            if (
                f"tables/{table}/{folder}" not in used
                and int(folder.split("-")[0]) <= latest
            ):
                unused.append(path)
        return unused

    def release_path(self, number: int) -> str:
        return f"{self.root}/releases/{number:010d}.json"

    def _open(self, path: str) -> Release:
        manifest = json.loads(files.read_text(self.spark, path))
        tables = {
            name: _StoredTable(**stored) for name, stored in manifest["tables"].items()
        }
        return Release(self, manifest["number"], tables, manifest["marks"])


def _exclude_changed_keys(
    base: DataFrame, deltas: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti-join ``base`` with ``deltas`` on ``key``, which avoids deduplicating the base."""
    join_condition = [F.col(f"base.{c}").eqNullSafe(F.col(f"changed.{c}")) for c in key]
    return base.alias("base").join(deltas.alias("changed"), join_condition, "left_anti")


def _latest(layers: DataFrame, key: Sequence[str]) -> DataFrame:
    return keep_last(layers, key, "_layer").drop("_layer")


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
