from datetime import datetime
from decimal import Decimal

import pytest

from parcelstar.incremental import fact as merging
from parcelstar.incremental import queries, sql
from parcelstar.incremental.deliveries import load_delivery
from parcelstar.incremental.dimensions import extend_history, upsert_members
from parcelstar.incremental.repair import repair_unknown_keys
from parcelstar.incremental.runs import (
    DEFAULT_CUTOFFS,
    MergeError,
    Run,
    process_pending_runs,
    build_runs,
)
from parcelstar.operators.shaping import MissingColumnsError
from parcelstar.plans import star
from parcelstar.plans.dimensions import build_calendar, build_geo_map
from parcelstar.plans.refresh import Refresh, RefreshOptions
from parcelstar.plans.staging import default_manifest, write_staging
from parcelstar.schemas import CUSTOMER, FACT, FEEDS, SELLER
from tests.building import (
    collect_as_dict,
    rows_of,
    make_staging_table,
    staging,
    write_extracts,
    write_parquet,
)
from tests.comparing import assert_matches_sql

RUNS = build_runs(DEFAULT_CUTOFFS)


def make_row_for_run(run_number: int, day: int = 1, **values) -> dict:
    return {"load_timestamp": datetime(2016 + run_number, 6, day), **values}


@pytest.fixture(scope="module")
def geo_map(spark):
    return build_geo_map(make_staging_table(spark, "geolocation", {}))


def test_merge_handles_late_arriving_orders_and_items_with_stable_keys(
    spark, warehouse, monkeypatch
):
    tables = staging(
        spark,
        orders=[
            make_row_for_run(1, order_id="quiet"),
            make_row_for_run(1, order_id="resent", order_status="shipped"),
            make_row_for_run(1, order_id="order first"),
            make_row_for_run(2, order_id="resent"),
            make_row_for_run(3, order_id="items first"),
            make_row_for_run(3, order_id="resent", order_status="outdated", src_seq=0),
        ],
        order_items=[
            make_row_for_run(1, order_id="quiet"),
            make_row_for_run(1, order_id="resent", price="0.004"),
            make_row_for_run(1, order_id="items first"),
            make_row_for_run(2, order_id="order first"),
            make_row_for_run(3, order_id="resent", price="0.004"),
        ],
    )
    star.publish_dimensions(warehouse, tables)
    assert merging.merge_orders(warehouse, tables, RUNS[0])
    initial_fact = warehouse.current()[FACT.name]
    assert rows_of(initial_fact, "order_id") == [("quiet",), ("resent",)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merging, "changed_fact_rows", lambda *_: 1 / 0)
        merging.merge_orders(warehouse, tables, RUNS[1])
    applied = [
        merging.merge_orders(warehouse, tables, RUNS[n]) for n in (1, 1, 2, 2, 0)
    ]
    assert applied == [True, False, True, False, False]

    final_fact = warehouse.current()[FACT.name]
    assert final_fact.columns == [*FACT.columns, "first_run", "last_run"]
    assert rows_of(
        final_fact, "order_id", "order_status", "total_price", "first_run", "last_run"
    ) == [
        ("items first", "delivered", 10, 3, 3),
        ("order first", "delivered", 10, 2, 2),
        ("quiet", "delivered", 10, 1, 1),
        ("resent", "delivered", Decimal("0.01"), 1, 3),
    ]
    assert rows_of(final_fact.where("order_id = 'quiet'")) == rows_of(
        initial_fact.where("order_id = 'quiet'")
    )
    keys = [
        collect_as_dict(fact, FACT.primary_key, "order_id").items()
        for fact in (initial_fact, final_fact)
    ]
    assert keys[0] <= keys[1]


def test_run_after_dimension_reload_rebuilds_entire_fact_table(spark, warehouse):
    rows = [make_row_for_run(1, order_id="o1"), make_row_for_run(2, order_id="o2")]
    tables = staging(spark, orders=rows, order_items=rows)
    for run, src_seq in zip(RUNS, (1, 50)):
        tables["stg_customers"] = make_staging_table(
            spark, "customers", {"src_seq": src_seq}
        )
        (key,) = rows_of(
            star.publish_dimensions(warehouse, tables)["dim_customer"], "customer_key"
        )
        merging.merge_orders(warehouse, tables, run)
    assert rows_of(warehouse.current()[FACT.name], "customer_key") == [key, key]


def test_seller_upsert_overwrites_attributes_and_preserves_surrogate_key(
    spark, warehouse, geo_map
):
    sellers = make_staging_table(
        spark,
        "sellers",
        make_row_for_run(1, seller_zip_code_prefix="55555", src_seq=5),
        make_row_for_run(2, src_seq=9),
        make_row_for_run(2, seller_id=None),
        make_row_for_run(3, seller_zip_code_prefix="77777", src_seq=7),
        make_row_for_run(3, seller_id="s2", src_seq=8),
    )
    upsert_members(warehouse, SELLER, sellers, geo_map, RUNS[0])
    initial_keys = collect_as_dict(
        warehouse.current()["dim_seller"], "seller_key", "seller_id"
    )
    applied = [
        upsert_members(warehouse, SELLER, sellers, geo_map, RUNS[n]) for n in (1, 2, 2)
    ]
    assert applied == [True, True, False]

    dim_seller = warehouse.current()["dim_seller"]
    assert (
        initial_keys.items()
        < collect_as_dict(dim_seller, "seller_key", "seller_id").items()
    )
    assert rows_of(dim_seller, "seller_id", "seller_city", "first_run", "last_run") == [
        ("s1", "alder", 1, 3),
        ("s2", "alder", 3, 3),
    ]


def test_scd2_history_has_stable_keys_and_one_current_row_after_each_run(
    spark, warehouse, geo_map
):
    customers = make_staging_table(
        spark,
        "customers",
        make_row_for_run(1),
        make_row_for_run(2),
        make_row_for_run(2, day=2, customer_zip_code_prefix="55555"),
        make_row_for_run(3, customer_zip_code_prefix="66666"),
        make_row_for_run(3),
    )
    keys = {}
    for run in (*RUNS, RUNS[-1]):
        extend_history(warehouse, CUSTOMER, customers, geo_map, run)
        history = warehouse.current()["dim_customer"]
        assert history.where("is_current").count() == 1
        previous_keys = keys
        keys = collect_as_dict(history, "customer_key", "effective_start_date")
        assert previous_keys.items() <= keys.items()
    assert rows_of(
        history, "effective_start_date", "effective_end_date", CUSTOMER.zip
    ) == [
        (datetime(2017, 6, 1), datetime(2018, 6, 2), "01001"),
        (datetime(2018, 6, 2), datetime(2019, 6, 1), "55555"),
        (datetime(2019, 6, 1), None, "01001"),
    ]


@pytest.mark.parametrize("merge", [upsert_members, extend_history])
def test_merge_rejects_dimension_built_by_full_load(spark, warehouse, geo_map, merge):
    tables = staging(spark)
    star.publish_dimensions(warehouse, tables)
    with pytest.raises(MissingColumnsError, match="src_seq"):
        merge(warehouse, SELLER, tables["stg_sellers"], geo_map, RUNS[1])


def test_scd2_history_is_independent_of_run_cutoffs(spark, rough_dir):
    cutoffs = [datetime(2010, 1, 1), datetime(2018, 7, 9, 12)]
    history = queries.dim_customer_history(spark, rough_dir, cutoffs=cutoffs)
    assert_matches_sql(history, sql.DIM_CUSTOMER_HISTORY, rough_dir, ["customer_key"])


def test_key_repair_updates_only_unknown_keys_and_is_idempotent(spark, warehouse):
    orders = [{"order_id": id_, "customer_id": id_} for id_ in ("c1", "late", "never")]
    tables = staging(spark, orders=orders, order_items=orders)
    before = star.publish_star(warehouse, tables)

    # After a staging reload, the late-arriving customer has the existing customer's old src_seq.
    relocated_customer = {"customer_zip_code_prefix": "55555"}
    tables["stg_customers"] = make_staging_table(
        spark, "customers", {"customer_id": "late"}, relocated_customer
    )
    after = repair_unknown_keys(warehouse, tables)
    customer_ids = collect_as_dict(after["dim_customer"], "customer_key", "customer_id")
    foreign_keys = collect_as_dict(after[FACT.name], "order_id", "customer_key")
    assert {
        order_id: customer_ids.get(key) for order_id, key in foreign_keys.items()
    } == {
        "c1": "c1",
        "late": "late",
        "never": None,
    }
    assert set(rows_of(before["dim_customer"])) < set(rows_of(after["dim_customer"]))
    other_columns = [name for name in FACT.columns if name != "customer_key"]
    assert rows_of(after[FACT.name], *other_columns) == rows_of(
        before[FACT.name], *other_columns
    )

    after_rerun = repair_unknown_keys(warehouse, tables)
    assert all(rows_of(after_rerun[name]) == rows_of(after[name]) for name in after)


def test_two_staged_deliveries_merge_without_key_collisions(
    warehouse, tmp_path, geo_map
):
    def make_batch(*ids, zip_prefix):
        id_rows = [
            dict.fromkeys(["seller_id", "customer_id", "order_id"], id_) for id_ in ids
        ]
        values = dict.fromkeys([SELLER.zip, CUSTOMER.zip, "order_status"], zip_prefix)
        return dict.fromkeys(FEEDS, [id_row | values for id_row in id_rows])

    for run_number, rows in enumerate(
        [make_batch(*"abc", zip_prefix="1"), make_batch(*"dc", zip_prefix="2")], 1
    ):
        load = warehouse.begin()
        write_staging(
            load, default_manifest(write_extracts(tmp_path / str(run_number), **rows))
        )
        load.replace("dim_date", build_calendar(warehouse.spark))
        tables, run = load.publish(), Run(run_number)
        upsert_members(warehouse, SELLER, tables[SELLER.staging], geo_map, run)
        extend_history(warehouse, CUSTOMER, tables[CUSTOMER.staging], geo_map, run)
        merging.merge_orders(warehouse, tables, run)

    stored = warehouse.current()
    expected = {"a": "1", "b": "1", "c": "2", "d": "2"}
    assert collect_as_dict(stored["dim_seller"], SELLER.id, SELLER.zip) == expected
    assert (
        collect_as_dict(
            stored["dim_customer"].where("is_current"), CUSTOMER.id, CUSTOMER.zip
        )
        == expected
    )
    assert collect_as_dict(stored[FACT.name], "order_id", "order_status") == expected
    for table, rows in ((SELLER.table, 4), (CUSTOMER.table, 5), (FACT, 4)):
        assert len(set(rows_of(stored[table.name], table.primary_key))) == rows


@pytest.mark.parametrize("merge", [upsert_members, extend_history])
def test_surrogate_key_cannot_be_reassigned_to_another_id(
    spark, warehouse, geo_map, merge
):
    merge(warehouse, SELLER, make_staging_table(spark, "sellers", {}), geo_map, Run(1))
    with pytest.raises(MergeError, match="belongs to s1 and cannot go to s2"):
        merge(
            warehouse,
            SELLER,
            make_staging_table(spark, "sellers", {"seller_id": "s2"}),
            geo_map,
            Run(2),
        )
    assert rows_of(warehouse.current()["dim_seller"], "seller_id") == [("s1",)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.fact_incremental_upsert, FACT),
        (queries.dim_seller_upsert, SELLER.table),
    ],
    ids=["fact", "sellers"],
)
def test_incremental_load_matches_full_rebuild(spark, warehouse, tmp_path, job, table):
    def run_job(target):
        merged = job(spark, str(tmp_path), target, cutoffs=())
        return rows_of(merged.drop(table.primary_key, "first_run", "last_run"))

    write_parquet(
        tmp_path, staging(spark, geolocation=[{"geolocation_zip_code_prefix": "0"}])
    )
    assert len(run_job(warehouse)) == 1
    new_row = make_row_for_run(
        3, src_seq=2, order_id="o2", customer_id="c2", seller_id="s2"
    )
    next_batch = dict.fromkeys(FEEDS, [new_row, make_row_for_run(3, src_seq=3)]) | {
        "sellers": [new_row]
    }
    write_parquet(tmp_path, staging(spark, **next_batch))
    incremental_rows = run_job(warehouse)
    stored = rows_of(warehouse.current()[table.name])
    assert (
        incremental_rows == run_job(None) == run_job(warehouse)
        and len(incremental_rows) == 2
    )
    assert rows_of(warehouse.current()[table.name]) == stored


def test_runs_are_replayed_after_failure_and_backdated_rows_are_rejected(
    spark, warehouse
):
    def process_runs(*rows, fail_on_run=None):
        applied = []

        def apply_run(run):
            applied.append((run.number, run.rows_of(history).count()))
            if run.number == fail_on_run:
                raise ConnectionError("lost the cluster")

        history = make_staging_table(spark, "sellers", *rows)
        process_pending_runs(warehouse, "job", [history], apply_run)
        return applied

    assert process_runs() == [(1, 0)]
    with pytest.raises(ConnectionError):
        process_runs(make_row_for_run(1), make_row_for_run(2), fail_on_run=3)
    rows = [
        make_row_for_run(1),
        make_row_for_run(2),
        make_row_for_run(2, day=2),
        make_row_for_run(2, day=2),
    ]
    assert process_runs(*rows) == [(2, 1), (3, 1), (4, 2)]
    assert process_runs(*rows) == []
    with pytest.raises(MergeError, match="earlier rows"):
        process_runs(*rows, make_row_for_run(1))
    with pytest.raises(MergeError, match="without a load time"):
        process_runs(*rows, {"load_timestamp": None})


def test_deliveries_update_existing_rows_and_preserve_keys(spark, warehouse, tmp_path):
    def ingest_delivery(name, **rows):
        feed_rows = dict.fromkeys(FEEDS, ()) | rows
        return load_delivery(
            spark, write_extracts(tmp_path / name, **feed_rows), warehouse.root
        )

    # Build the initial star schema with a full refresh before loading incremental deliveries.
    orders = [
        {},
        {"order_id": "late party", "customer_id": "c2"},
        {"order_id": "late items"},
    ]
    extract_dir = write_extracts(
        tmp_path / "full", orders=orders, order_items=orders[:2], geolocation=[]
    )
    refresh = Refresh(
        warehouse, default_manifest(extract_dir), RefreshOptions(enforce=False)
    )
    *_, initial = map(refresh.run_stage, refresh.outstanding_stages())

    null_id_customer = {"customer_id": None}
    monday_rows = {
        "order_items": orders[2:],
        "customers": [{"customer_id": "c2"}, null_id_customer],
    }
    intermediate = ingest_delivery("monday", **monday_rows)
    final = ingest_delivery(
        "tuesday",
        geolocation=[{}],
        customers=[null_id_customer],
        order_items=orders[2:],
    )
    columns = ("order_id", "customer_id", "customer_city", "seller_city", "item_count")
    assert rows_of(star.denormalize_fact(final), *columns) == [
        ("late items", "c1", "alder", "alder", 2),
        ("late party", "c2", "alder", "alder", 1),
        ("o1", "c1", "alder", "alder", 1),
    ]
    for table, natural_key in ((FACT, "order_id"), (CUSTOMER.table, CUSTOMER.id)):
        snapshots = (release[table.name] for release in (initial, intermediate, final))
        keys = [
            collect_as_dict(df, natural_key, table.primary_key).items()
            for df in snapshots
        ]
        assert keys[0] < keys[1] == keys[2]
    unaffected_rows = [
        rows_of(r[FACT.name].where("order_id <> 'late items'"))
        for r in (intermediate, final)
    ]
    assert (
        unaffected_rows[0] == unaffected_rows[1]
        and final["stg_order_items"].count() == 4
    )

    assert ingest_delivery("monday", **monday_rows).number == final.number
    (tmp_path / "tuesday" / "orders.csv").write_text("no_such_column")
    with pytest.raises(MergeError, match="orders: failed"):
        load_delivery(spark, str(tmp_path / "tuesday"), warehouse.root)
    assert warehouse.current().number == final.number
