"""Tests for the shuffle and write volume of loads, using synthetic long random ids.

Ids dominate the size of these tables, so data volume is measured in copies of one id column.
"""

import random
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path
from threading import Event, Thread

import pytest

from parcelstar.incremental.fact import merge_orders
from parcelstar.incremental.repair import repair_unknown_keys
from parcelstar.incremental.runs import Run, upsert_with_key_check
from parcelstar.plans import fact, star
from parcelstar.plans.staging import write_staging
from parcelstar.quality.suite import DUPLICATE_CHECKS
from parcelstar.schemas import FACT
from parcelstar.sources import csv, files
from parcelstar.sources import warehouse as storage
from parcelstar.streaming import facts
from tests.building import rows_of, settings, make_staging_table, staging

ROW_COUNT = 300
ID_BYTES = 2000


def make_long_id_rows(column: str, seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    return [{column: rng.randbytes(ID_BYTES // 2).hex()} for _ in range(ROW_COUNT)]


@contextmanager
def shuffling_at_most(spark, copies: float) -> Iterator[None]:
    """Disable auto-broadcast joins and assert the block shuffles at most `copies` id columns."""
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    stop_event = Event()

    def record_file_sizes() -> None:
        for path in list_shuffle_files() - existing_files:
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size

    def poll_file_sizes() -> None:
        """Poll because Spark may delete a finished job's shuffle files before the block exits."""
        while not stop_event.wait(0.05):
            record_file_sizes()

    poller = Thread(target=poll_file_sizes)
    poller.start()
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield
    finally:
        stop_event.set()
        poller.join()
    record_file_sizes()
    assert sum(file_sizes.values()) / (ROW_COUNT * ID_BYTES) <= copies


def test_stored_ids_compress_to_under_70_percent_of_raw_size(spark, warehouse):
    load = warehouse.begin()
    load.replace(
        "ids",
        make_staging_table(spark, "orders", *make_long_id_rows("order_id")).coalesce(1),
    )
    assert files.size(spark, *load.locations("ids")) < 0.7 * ROW_COUNT * ID_BYTES


def test_staging_does_not_materialize_csv_lines(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        csv, "materialize", lambda *_: pytest.fail("The lines were copied")
    )
    (tmp_path / "sellers.csv").write_text("seller_id\ns1\ns2")
    load = warehouse.begin()
    write_staging(load, {"sellers": str(tmp_path / "sellers.csv")})
    assert rows_of(load["stg_sellers"], "src_seq", "seller_id") == [
        (2, "s1"),
        (3, "s2"),
    ]
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_line_numbering_fails_when_file_splits_change(spark, tmp_path):
    (tmp_path / "lines").write_text("line\n" * 40)
    with csv.fixed_splits(spark):
        lines = csv.add_line_numbers(spark.read.text(str(tmp_path / "lines")))
        assert rows_of(lines, "line_no") == [(line_no,) for line_no in range(1, 41)]
        smaller_splits = settings(spark, {"spark.sql.files.maxPartitionBytes": "100"})
        with smaller_splits, pytest.raises(Exception, match="was cut anew"):
            rows_of(lines, "src_seq")


def test_large_upserts_shuffle_only_overlapping_keys(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_UNSIFTED_BYTES", 0, raising=False)
    load, expected, keys = warehouse.begin(), {}, {}
    with shuffling_at_most(spark, 0.5):
        for step, shared_ids in enumerate([["a", "b", None], ["a", "c"], ["c", None]]):
            ids = [
                *shared_ids,
                *(row["order_id"] for row in make_long_id_rows("order_id", step)),
            ]
            rows = [
                {"order_id": id_, "src_seq": keys.setdefault(id_, len(keys))}
                for id_ in ids
            ]
            batch = make_staging_table(spark, "orders", *rows).selectExpr(
                f"src_seq AS {FACT.primary_key}", "order_id", f"{step} AS step"
            )
            upsert_with_key_check(load, FACT, batch, "order_id")
            expected |= dict.fromkeys(ids, step)
        all_versions = load.all_versions(FACT.name)
        for df in (
            load[FACT.name],
            load.rows_to_join(FACT.name, all_versions, "order_id"),
        ):
            stored = df.select("order_id", "step").collect()
            assert dict(stored) == expected and len(stored) == len(expected)


@pytest.mark.parametrize(
    ("resent", "copies"), [(1, 2.5), (ROW_COUNT, 3.5)], ids=["even", "crowded"]
)
def test_totals_are_reshuffled_only_for_skewed_orders(spark, resent, copies):
    orders = make_long_id_rows("order_id")
    tables = staging(spark, orders=[*orders, *[{}] * resent], order_items=[*orders, {}])
    with shuffling_at_most(spark, copies):
        assert rows_of(fact.join_orders_with_totals(tables), "item_count") == [(1,)] * (
            ROW_COUNT + resent
        )


def test_duplicate_order_check_does_not_shuffle_unique_ids(spark):
    orders = make_staging_table(
        spark,
        "orders",
        *make_long_id_rows("order_id"),
        {},
        {},
        *[{"order_id": None}] * 3,
    )
    (check,) = (
        check for check in DUPLICATE_CHECKS if check.name == "duplicate_fact_orders"
    )
    with shuffling_at_most(spark, 0.5):
        assert rows_of(check.selected({FACT.name: orders})) == [(None, 3), ("o1", 2)]


def test_micro_batch_does_not_shuffle_totals_of_unrelated_orders(spark, warehouse):
    facts.prepare_fact_stream(
        staging(spark, order_items=[{}, *make_long_id_rows("order_id")]), warehouse
    )
    load = warehouse.begin()
    with shuffling_at_most(spark, 0.5):
        facts.upsert_messages(load, make_staging_table(spark, "orders", {}))
    assert rows_of(load[FACT.name], "order_id", "total_price") == [("o1", 10)]


def test_new_orders_and_their_items_are_shuffled_by_order_once(spark, warehouse):
    def make_batch(run_number):
        rows = enumerate(make_long_id_rows("order_id", run_number), run_number * 1000)
        orders = [
            {"src_seq": run_number},
            *(row | {"src_seq": src_seq} for src_seq, row in rows),
        ]
        return staging(spark, orders=orders, order_items=orders)

    star.publish_dimensions(warehouse, staging(spark))
    merge_orders(warehouse, make_batch(1), Run(1))
    # One shuffle each for the orders, the items, the customer lookup and the seller lookup.
    with shuffling_at_most(spark, 5):
        merge_orders(warehouse, make_batch(2), Run(2))
    merged = rows_of(
        warehouse.current()[FACT.name], "first_run", "last_run", "item_count"
    )
    assert merged == [*[(1, 1, 1)] * ROW_COUNT, (1, 2, 2), *[(2, 2, 1)] * ROW_COUNT]


def test_key_repair_shuffles_staged_and_stored_ids_once_each(spark, warehouse):
    existing_customers = make_long_id_rows("customer_id")
    star.publish_star(warehouse, staging(spark, customers=existing_customers))
    with shuffling_at_most(spark, 2.5):
        repaired = repair_unknown_keys(
            warehouse, staging(spark, customers=[*existing_customers, {}])
        )
    assert rows_of(star.denormalize_fact(repaired), "order_id", "customer_id") == [
        ("o1", "c1")
    ]
    assert repaired["dim_customer"].count() == ROW_COUNT + 1
