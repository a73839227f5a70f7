from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from parcelstar.plans.star import create_tables
from parcelstar.schemas import STAGING_TABLES, STAR_TABLES
from parcelstar.sources import files
from parcelstar.sources import warehouse as storage
from parcelstar.sources.tables import CheckpointChain, literal_table, materialized
from parcelstar.sources.warehouse import ConcurrentLoadError
from tests.building import rows_of


def make_key_value_df(spark, *rows):
    return literal_table(spark, rows, "key string, value int")


def publish(warehouse, **tables):
    load = warehouse.begin()
    for name, df in tables.items():
        load.replace(name, df)
    return load.publish()


def test_publish_is_atomic_and_preserves_previous_releases(spark, warehouse):
    first_release = publish(warehouse, left=make_key_value_df(spark, ("a", 1)))
    load = warehouse.begin()
    load.replace("left", make_key_value_df(spark, ("a", 2)))
    load.replace("right", make_key_value_df(spark, ("b", 2)))
    assert rows_of(load["left"]) == [("a", 2)]
    assert list(warehouse.current()) == ["left"]
    assert rows_of(warehouse.current()["left"]) == [("a", 1)]

    load.publish()
    assert [rows_of(df) for df in warehouse.current().values()] == [
        [("a", 2)],
        [("b", 2)],
    ]
    assert rows_of(warehouse.release(first_release.number)["left"]) == [("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    publish(warehouse, numbers=spark.range(2))
    failing_df = spark.range(0, 100, numPartitions=4).where(
        F.assert_true(F.col("id") < 90).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        publish(warehouse, numbers=failing_df)
    assert rows_of(warehouse.current()["numbers"]) == [(0,), (1,)]


def test_publish_fails_after_concurrent_load_commits(spark, warehouse):
    stale_load = warehouse.begin()
    stale_load.replace("numbers", spark.range(5))
    publish(warehouse, numbers=spark.range(1))
    with pytest.raises(ConcurrentLoadError):
        stale_load.publish()
    assert warehouse.current()["numbers"].count() == 1


@pytest.mark.parametrize(
    "share", [0.25, 100], ids=["into the base", "among the changes"]
)
def test_upserts_replace_by_key_across_compactions(
    spark, warehouse, monkeypatch, share
):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 4)
    monkeypatch.setattr(storage, "MAX_CHANGED_SHARE", share)
    base_keys = ["a", "b", None, *map(str, range(2000))]
    expected = {}
    for step, keys in enumerate([base_keys, ["b"], ["b", "c", None], ["a"], [], ["c"]]):
        changes = dict.fromkeys(keys, step)
        load = warehouse.begin()
        load.upsert("latest", make_key_value_df(spark, *changes.items()), ["key"])
        load.publish()
        expected |= changes
        actual = warehouse.current()["latest"].collect()
        assert dict(actual) == expected and len(actual) == len(expected)
    load = warehouse.begin()
    lookup_df = make_key_value_df(spark, ("a", 0), ("c", 0), ("c", 0), ("z", 0))
    assert rows_of(load.rows_matching("latest", lookup_df, "key")) == [
        ("a", 3),
        ("c", 5),
    ]
    load.compact("latest")
    assert rows_of(load["latest"]) == rows_of(warehouse.current()["latest"])


def test_append_limits_folder_count_without_rewriting_base_data(spark, warehouse):
    load = warehouse.begin()
    load.append("log", spark.range(100_000))
    base_locations = load.locations("log")
    for _ in range(40):
        load.append("log", spark.range(0, 10, numPartitions=1))
        assert len(load.locations("log")) <= storage.MAX_FOLDERS
    assert (
        load.locations("log")[:1] == base_locations and load["log"].count() == 100_400
    )


def test_finds_releases_from_other_writers_without_relisting(
    spark, warehouse, monkeypatch
):
    warehouse.begin().publish()
    assert warehouse.current().number == 1
    for _ in range(2):
        storage.Warehouse(spark, warehouse.root).begin().publish()
    monkeypatch.setattr(files, "last_match", spy := Mock(wraps=files.last_match))
    assert warehouse.current().number == 3
    assert not any("*" in call.args[1] for call in spy.call_args_list)


def test_checkpoint_chain_retains_only_latest_checkpoint(spark):
    checkpoints = CheckpointChain("counting")
    df = spark.range(1)
    for _ in range(3):
        df = checkpoints.store(df.selectExpr("id + 1 AS id"))
    assert rows_of(df) == [(3,)]
    assert (
        len(files.glob_paths(spark, f"{files.get_shared_folder(spark)}/counting-*"))
        == 1
    )


def test_append_requires_matching_schema(spark, warehouse):
    load = warehouse.begin()
    load.append("log", make_key_value_df(spark, ("a", 1)))
    load.append("log", make_key_value_df(spark, ("a", 1)))
    assert rows_of(load["log"]) == [("a", 1), ("a", 1)]
    with pytest.raises(ValueError, match="has the columns"):
        load.append("log", spark.range(1))


def test_apply_once_is_idempotent(spark, warehouse):
    def append_row(load):
        load.append("log", spark.range(1))

    applied = [warehouse.apply_once("job", step, append_row) for step in (0, 0, 1, 0)]
    assert applied == [True, False, True, False]
    assert warehouse.current()["log"].count() == 2


def test_unused_folders_excludes_retained_releases_and_active_loads(spark, warehouse):
    oldest_release = publish(warehouse, numbers=spark.range(1), kept=spark.range(1))
    publish(warehouse, numbers=spark.range(2))
    warehouse.begin().replace("numbers", spark.range(3))
    assert warehouse.unused_folders(keep_releases=2) == []
    (unused_folder,) = warehouse.unused_folders(keep_releases=1)
    assert (
        Path(oldest_release["numbers"].inputFiles()[0]).parent.name
        == Path(unused_folder).name
    )


def test_new_warehouse_has_empty_tables_with_declared_schemas(spark, warehouse):
    create_tables(warehouse).create_views()
    for table in (*STAGING_TABLES, *STAR_TABLES):
        assert spark.table(table.name).dtypes == [
            (f.name, f.type) for f in table.fields
        ]
        assert spark.table(table.name).isEmpty()


def test_materialized_writes_to_shared_folder_and_cleans_up(spark):
    with materialized(spark.range(3), "numbers") as materialized_df:
        part_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
        assert materialized_df.count() == 3
        assert part_file.is_relative_to(urlparse(files.get_shared_folder(spark)).path)
    assert not part_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/work/"}
    )
    assert files.get_shared_folder(session) == "hdfs:/work"
