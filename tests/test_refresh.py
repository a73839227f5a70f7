import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyarrow.csv import write_csv
from pyspark.errors import PySparkException

from parcelstar import cli
from parcelstar.plans import star
from parcelstar.plans.dimensions import DateRange
from parcelstar.plans.refresh import STAGES, Refresh, RefreshOptions, refresh_warehouse
from parcelstar.plans.sql import STAR
from parcelstar.plans.staging import default_manifest
from parcelstar.quality.history import RESULTS_TABLE, get_validation_history
from parcelstar.schemas import FACT, FEEDS
from parcelstar.sources import csv
from parcelstar.sources.sql import normalize_nulls_sql
from tests.building import collect_as_dict, rows_of, write_extracts
from tests.comparing import assert_matches_sql, run_sql


def test_valid_extracts_pass_all_checks_and_rerun_adds_no_fact_rows(
    spark, warehouse, tmp_path
):
    input_dir = write_extracts(tmp_path / "in", order_items=[{}, {}])
    for _ in range(2):
        result = refresh_warehouse(spark, input_dir, warehouse.root)
        assert (result.report.overall_status, result.exit_code) == ("PASS", 0)
        assert len(result.report.results) == 28
        assert {outcome.status for outcome in result.extracts} == {"loaded"}
        assert rows_of(result.release[FACT.name], "order_id", "total_price") == [
            ("o1", 20)
        ]
    assert result.release.number == 2 * len(STAGES)
    assert get_validation_history(warehouse).current()[RESULTS_TABLE].count() == 2 * 28


def test_resumed_refresh_of_dirty_extracts_matches_reference_sql(
    warehouse, rough_dir, tmp_path
):
    for name, feed in FEEDS.items():
        exprs = ", ".join(
            f"{normalize_nulls_sql(column)} AS {column}" for column in feed.columns
        )
        table = run_sql(
            f"SELECT src_seq, {exprs} FROM stg_{name} ORDER BY src_seq", rough_dir
        )
        pq.write_table(table, tmp_path / f"stg_{name}.parquet")
        write_csv(table.drop_columns("src_seq"), tmp_path / f"{name}.csv")
    options = RefreshOptions(enforce=False, multiline=True)
    partial_refresh = Refresh(warehouse, default_manifest(str(tmp_path)), options)
    partial_refresh.run_stage("staging")
    release = refresh_warehouse(
        warehouse.spark, str(tmp_path), warehouse.root, options
    ).release

    assert release.number == len(STAGES)
    columns = "order_id, purchase_date, customer_city, seller_id, delivery_time_days, total_price"
    orders = star.denormalize_fact(release).select(columns.split(", "))
    assert_matches_sql(orders, f"{STAR} SELECT {columns} FROM fact", tmp_path)


def test_invalid_rows_fail_constraints_or_validation_checks(spark, warehouse, tmp_path):
    input_dir = write_extracts(
        tmp_path / "in", orders=[{"order_purchase_timestamp": "2021-01-01"}]
    )
    with pytest.raises(star.ConstraintError, match="1 rows break not_null"):
        refresh_warehouse(spark, input_dir, warehouse.root)
    assert warehouse.current()[FACT.name].isEmpty()

    extended_options = RefreshOptions(
        calendar=DateRange(date(2018, 1, 1), date(2021, 12, 31))
    )
    result = refresh_warehouse(spark, input_dir, warehouse.root, extended_options)
    failed_checks = [r.check_name for r in result.report.results if r.status == "FAIL"]
    assert (failed_checks, result.exit_code) == (["rule_approved_before_purchase"], 1)
    assert rows_of(warehouse.current()[FACT.name], "purchase_date_key") == [(20210101,)]


def test_crashed_refresh_resumes_unless_inputs_changed(
    warehouse, tmp_path, monkeypatch
):
    manifest = default_manifest(write_extracts(tmp_path / "in"))

    def crash_after_fact_write(load, tables, allow_unknown=False):
        if FACT in tables:
            raise ConnectionError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(star, "enforce", crash_after_fact_write)
        Refresh(warehouse, manifest).run()
    assert warehouse.current()[FACT.name].isEmpty()
    unenforced_refresh = Refresh(warehouse, manifest, RefreshOptions(enforce=False))
    assert unenforced_refresh.outstanding_stages() == STAGES
    resumed_refresh = Refresh(warehouse, manifest)
    assert resumed_refresh.outstanding_stages() == ("fact",)

    write_extracts(tmp_path / "in", orders=[{}, {"order_id": "o2"}])
    assert Refresh(warehouse, manifest).outstanding_stages() == STAGES

    result = resumed_refresh.run()
    assert (result.release.number, result.exit_code) == (len(STAGES), 0)
    assert result.release[FACT.name].count() == 1


def test_restart_reruns_staging_after_extract_failure(warehouse, tmp_path, monkeypatch):
    manifest = default_manifest(write_extracts(tmp_path / "in"))

    def raise_job_aborted(*args):
        raise PySparkException("Job aborted")

    monkeypatch.setattr(csv, "read_extract", raise_job_aborted)
    Refresh(warehouse, manifest).run_stage("staging")
    assert Refresh(warehouse, manifest).outstanding_stages() == STAGES


def test_cli_end_to_end_from_extracts_to_reports(spark, warehouse, tmp_path, capsys):
    def run(*args):
        code = cli.main([*args, "--warehouse", warehouse.root])
        captured = capsys.readouterr()
        return code, captured.out + captured.err

    input_dir = write_extracts(tmp_path / "in", orders=[{"customer_id": "c2"}])
    assert run("init")[0] == 0
    code, output = run("refresh", "--extracts", input_dir)
    assert code == 1 and "foreign_key" in output
    assert run("refresh", "--stage", "fact", "--allow-unknown")[0] == 0

    custom_check = {
        "name": "known_customers",
        "kind": "expect_zero",
        "description": "Every order has a known customer.",
        "rows": "SELECT order_id FROM {fact_order_delivery} WHERE customer_key < 0",
    }
    (tmp_path / "checks.json").write_text(json.dumps([custom_check]))
    code, output = run("validate", "--checks", str(tmp_path / "checks.json"))
    assert (
        code == 1
        and " 29 FAIL    known_customers" in output
        and '{"order_id":"o1"}' in output
    )

    late_dir = write_extracts(tmp_path / "later", customers=[{"customer_id": "c2"}, {}])
    assert (
        run(
            "refresh", "--stage", "staging", "--customers", f"{late_dir}/customers.csv"
        )[0]
        == 0
    )
    assert run("repair")[0] == 0
    assert run("validate", "--checks", str(tmp_path / "checks.json"))[0] == 0

    assert "20160101" in run("preview", "dim_date", "--rows", "1")[1]
    assert (
        "12.50"
        in run("sql", f"SELECT total_price + total_freight_value FROM {FACT.name}")[1]
    )
    assert run("report", "seller-scorecard", "--output", str(tmp_path / "out"))[0] == 0
    scorecard = spark.read.parquet(str(tmp_path / "out"))
    assert collect_as_dict(scorecard, "seller_id", "order_count") == {"s1": 1}
    assert "tables/stg_customers/" in run("unused")[1]
    assert run("export")[0] == 1
    assert run("preview", "nothing") == (1, f"No table nothing in {warehouse.root}\n")


def test_cli_merges_extracts_and_persists_all_validation_findings(
    warehouse, tmp_path, capsys
):
    orders = [{"order_id": f"o{n}", "order_status": f"on\n{n}"} for n in range(11)]
    input_dir = write_extracts(tmp_path / "in", orders=orders, order_items=orders)
    assert (
        cli.main(["merge", input_dir, "--multiline", "--warehouse", warehouse.root])
        == 0
    )
    assert cli.main(["validate", "--warehouse", warehouse.root]) == 0
    assert re.search(
        r"statuses that occur in the fact\. \(\d+\.\d s\)", capsys.readouterr().out
    )

    query = """
        SELECT description, duration_seconds > 0 AS timed, subject
        FROM validation_results JOIN validation_findings USING (run_no, check_name)"""
    cli.main(
        ["sql", query, "--output", str(tmp_path / "out"), "--warehouse", warehouse.root]
    )
    assert rows_of(warehouse.spark.read.parquet(str(tmp_path / "out"))) == sorted(
        ("The order statuses that occur in the fact.", True, o["order_status"])
        for o in orders
    )


def test_cli_runs_jobs_on_parquet_tables(warehouse, rough_dir, capsys):
    assert cli.main(["job", "constraint_range", "--tables", rough_dir]) == 0
    assert "quarter_number" in capsys.readouterr().out
    cli.main(
        ["job", "dimensions_load", "--tables", rough_dir, "--warehouse", warehouse.root]
    )
    assert not warehouse.current()["dim_seller"].isEmpty()

    assert cli.main(["job", "geo_map", "--tables", rough_dir, "--cutoffs"]) == 1
    assert (
        cli.main(["job", "dim_seller_upsert", "--tables", rough_dir, "--cutoffs"]) == 0
    )
    assert set(
        re.findall(r"\|(\d) *\|$", capsys.readouterr().out, re.MULTILINE)[-5:]
    ) == {"1"}
