import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from parcelstar.plans import dimensions
from parcelstar.plans import fact as building
from parcelstar.plans.star import publish_star
from parcelstar.quality import checks, history, queries
from parcelstar.quality.checks import Check, Suite
from parcelstar.quality.runner import Report, Result, run_checks
from parcelstar.quality.suite import STAR_SUITE
from parcelstar.schemas import FACT
from parcelstar.sources.tables import query_tables
from parcelstar.sources.warehouse import Warehouse
from tests.building import rows_of, make_staging_table, staging, write_parquet


@pytest.fixture(scope="module")
def sound(spark):
    tables = staging(spark)
    return tables | dict(publish_star(Warehouse.scratch(spark), tables))


def statuses(report: Report) -> dict[str, str]:
    return {result.check_name: result.status for result in report.results}


def test_every_check_detects_corrupted_data(spark, sound):
    fact_df = sound[FACT.name]
    corruptions = [
        {name: F.lit(None) for name in FACT.columns},
        {
            name: F.lit(-1)
            for name, dtype in fact_df.dtypes
            if "int" in dtype or "decimal" in dtype
        },
        {
            name: F.lit(99)
            for name in ("customer_key", "seller_key", "approved_date_key")
        },
        {
            "approved_date_key": F.lit(20180101),
            "delivered_carrier_date_key": F.lit(20170101),
        },
        {"order_id": F.lit("never staged")},
    ]
    corrupted_tables = sound | {
        n: sound[n].union(sound[n]) for n in ("dim_customer", "dim_seller")
    }
    for corruption in corruptions:
        corrupted_tables[FACT.name] = corrupted_tables[FACT.name].unionByName(
            fact_df.withColumns(corruption)
        )

    assert set(statuses(run_checks(spark, STAR_SUITE, sound)).values()) == {
        "PASS",
        "INFO",
    }
    for result in run_checks(spark, STAR_SUITE, corrupted_tables).results:
        expected = {7: "WARNING", 9: "WARNING", 8: "INFO", 10: "INFO", 24: "INFO"}
        assert result.status == expected.get(result.position, "FAIL"), result
        assert (
            result.observed > 0 and result.description and result.duration_seconds > 0
        )
        assert bool(result.samples) == (
            result.position > 4 and result.kind != "report_count"
        )


def test_malformed_price_causes_totals_check_error(spark, sound):
    items_df = make_staging_table(spark, "order_items", {"price": "ten"})
    report = run_checks(spark, STAR_SUITE, sound | {"stg_order_items": items_df})
    assert (report.results[3].status, report.results[3].observed) == ("ERROR", None)
    assert (report.overall_status, report.exit_code) == ("ERROR", 1)


def test_missing_table_only_affects_dependent_checks(spark, sound):
    tables = {name: df for name, df in sound.items() if name != "dim_seller"}
    status_by_check = statuses(run_checks(spark, STAR_SUITE, tables))
    assert [name for name, status in status_by_check.items() if status == "ERROR"] == [
        "count_dim_seller_vs_staging",
        "key_orphan_seller",
        "duplicate_current_sellers",
    ]


def test_runtime_error_does_not_affect_other_checks_in_shared_scan(spark):
    suite = Suite.of(
        [
            Check("large", checks.EXPECT_ZERO, "", "numbers", "id > 1"),
            Check(
                "raises",
                checks.EXPECT_ZERO,
                "",
                "numbers",
                "assert_true(id < 5) IS NULL",
            ),
            Check("unparsable", checks.EXPECT_ZERO, "", "numbers", "id >"),
            Check("all", checks.REPORT_COUNT, "", "numbers"),
        ]
    )
    assert len(suite.scans()) == 1
    report = run_checks(spark, suite, {"numbers": spark.range(20)})
    assert [(r.status, r.observed) for r in report.results] == [
        ("FAIL", 18),
        ("ERROR", None),
        ("ERROR", None),
        ("INFO", 20),
    ]
    assert [json.loads(row)["id"] for row in report.results[0].samples] == [
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("against", "status", "observed"),
    [
        ("10.01 AS a, 0 AS b", "PASS", 0),
        ("10.011 AS a, 0 AS b", "FAIL", 1),
        ("1 AS a", "ERROR", None),
    ],
)
def test_aggregates_are_compared_by_name_within_tolerance(
    spark, against, status, observed
):
    check = Check(
        "figures",
        checks.COMPARE_AGGREGATES,
        "",
        rows=checks.sql("SELECT NULL AS b, 10.00 AS a FROM {one}"),
        against=checks.sql(f"SELECT {against} FROM {{one}}"),
        tolerance=Decimal("0.01"),
    )
    (result,) = run_checks(spark, Suite.of([check]), {"one": spark.range(1)}).results
    assert (result.status, result.observed) == (status, observed)


@pytest.mark.parametrize(
    ("sequence", "overall", "exit_code"),
    [
        ("", "PASS", 0),
        ("INFO PASS", "PASS", 0),
        ("WARNING PASS", "WARNING", 0),
        ("ERROR FAIL WARNING", "FAIL", 1),
        ("FAIL ERROR INFO", "ERROR", 1),
    ],
)
def test_last_failure_or_error_determines_overall_status(sequence, overall, exit_code):
    indexed_statuses = enumerate(sequence.split())
    report = Report(
        tuple(
            Result(n, "", "", "", status, 0, "", 0.0) for n, status in indexed_statuses
        )
    )
    assert (report.overall_status, report.exit_code) == (overall, exit_code)


def test_fact_row_checks_share_one_scan():
    assert max(len(group) for group in STAR_SUITE.scans()) == 15


def test_full_report_is_published_to_validation_history(spark, warehouse, rough_dir):
    queries.validation_report(spark, rough_dir, warehouse)
    results_df = history.get_validation_history(warehouse).current()[
        history.RESULTS_TABLE
    ]
    results_by_check = {row.check_name: row for row in results_df.collect()}
    assert len(results_by_check) == 28
    assert len(results_by_check["key_null_purchase_date"].samples) == 5


def test_sql_checks_are_evaluated_on_returned_values(spark):
    count_sql = "SELECT count(*) FROM numbers"
    sum_sql = "SELECT sum(id) AS a FROM numbers"
    cases = [
        (checks.COMPARE_COUNT, count_sql, f"{count_sql} WHERE id < 3;", "FAIL", 7),
        (checks.COMPARE_COUNT, count_sql, "SELECT string(id) FROM numbers", "PASS", 0),
        (
            checks.COMPARE_COUNT,
            "SELECT count(*), 'x' FROM numbers",
            "SELECT 3, 'x'",
            "ERROR",
            None,
        ),
        (checks.EXPECT_ZERO, f"{count_sql} WHERE id > 99", "", "PASS", 0),
        (
            checks.EXPECT_ZERO,
            f"{count_sql} WHERE string(id * 5) RLIKE '^[0-9]{{2}}$'",
            "",
            "FAIL",
            8,
        ),
        (checks.EXPECT_ZERO, f"{count_sql} GROUP BY id % 2", "", "ERROR", None),
        (checks.EXPECT_EMPTY, "SELECT id FROM numbers WHERE id = 0", "", "FAIL", 1),
        (checks.REPORT_COUNT, count_sql, "", "INFO", 10),
        (checks.COMPARE_AGGREGATES, sum_sql, "SELECT 44.6 AS a", "FAIL", 1),
        (checks.COMPARE_AGGREGATES, sum_sql, "SELECT 45.4 AS a", "FAIL", -1),
        (
            checks.COMPARE_AGGREGATES,
            "SELECT id AS a FROM numbers",
            "SELECT 9 AS a",
            "ERROR",
            None,
        ),
        (
            checks.COMPARE_AGGREGATES,
            "SELECT 0 AS a",
            f"{sum_sql} LIMIT 0",
            "ERROR",
            None,
        ),
        (
            checks.COMPARE_AGGREGATES,
            f"{sum_sql} LIMIT 0",
            f"{sum_sql} LIMIT 0",
            "ERROR",
            None,
        ),
        (
            checks.COMPARE_AGGREGATES,
            "SELECT double('NaN') AS a",
            "SELECT 0 AS a",
            "ERROR",
            None,
        ),
        (
            checks.COMPARE_AGGREGATES,
            "SELECT 0 AS a",
            "SELECT double('inf') AS a",
            "ERROR",
            None,
        ),
        (
            checks.COMPARE_AGGREGATES,
            "SELECT 0 AS a",
            "SELECT double(NULL) AS a",
            "PASS",
            0,
        ),
    ]
    suite = Suite.of(
        Check("", kind, "", checks.sql(query), against=checks.sql(reference_query))
        for kind, query, reference_query, *_ in cases
    )
    report = run_checks(spark, suite, {"numbers": spark.range(10)})
    assert [(r.status, r.observed) for r in report.results] == [
        case[3:] for case in cases
    ]
    assert report.results[8].message == "a 45 against 44.6"


def test_query_runs_as_written_without_leaking_temp_views(spark):
    query = r"""
        WITH few AS (SELECT * FROM dwh.Numbers WHERE id < 3) -- it's {not} a table;
        SELECT few.id, '{numbers};\'{' AS text FROM few JOIN {numbers} USING (id) ORDER BY 1 DESC;
        /* {nor} this */"""
    views_before = spark.catalog.listTables()
    rows = query_tables(query, {"numbers": spark.range(10)}).collect()
    assert rows == [(n, "{numbers};'{") for n in (2, 1, 0)]
    assert spark.catalog.listTables() == views_before


def test_reconciliation_detects_lookup_that_duplicates_or_drops_rows(
    spark, tmp_path, monkeypatch
):
    orders = [{"order_id": "o1"}, {"order_id": "o2"}]
    input_dir = write_parquet(
        tmp_path, staging(spark, orders=orders, order_items=orders)
    )
    with_place = dimensions.with_place
    with_date_keys = building.with_date_keys

    def duplicate_rows(df):
        return df.union(df)

    monkeypatch.setattr(
        dimensions, "with_place", lambda *args: duplicate_rows(with_place(*args))
    )
    assert (
        rows_of(queries.reconcile_totals(spark, input_dir), "status") == [("FAIL",)] * 3
    )
    monkeypatch.setattr(
        building, "with_date_keys", lambda *args: with_date_keys(*args).limit(1)
    )
    assert rows_of(queries.reconcile_counts(spark, input_dir).drop("check_name")) == [
        (1, 1, 2, "FAIL"),
        (2, 2, 1, "FAIL"),
        (3, 2, 1, "FAIL"),
    ]


def test_history_stores_all_findings_and_flags_new_subjects(spark, warehouse):
    suite = Suite.of(
        [
            Check(
                "all", checks.REPORT_ROWS, "", "numbers", subject="nullif(id DIV 10, 0)"
            ),
            Check(
                "cannot be shown", checks.EXPECT_EMPTY, "", "numbers", subject="missing"
            ),
        ]
    )
    for numbers_df in (spark.range(20), spark.range(7), spark.range(5, 12)):
        history.validate(warehouse, {"numbers": numbers_df}, suite)
    history_tables = history.get_validation_history(warehouse).current()
    rows = rows_of(
        history_tables[history.FINDINGS_TABLE].where("run_no = 1"), "found_row"
    )
    assert sorted(json.loads(row)["id"] for (row,) in rows) == list(range(20))

    subjects_df = history.findings_by_subject(history_tables)
    assert rows_of(
        subjects_df, "position", "run_no", "subject", "found_rows", "is_new"
    ) == [
        (1, 1, None, 10, True),
        (1, 1, "1", 10, True),
        (1, 2, None, 7, False),
        (1, 3, None, 5, False),
        (1, 3, "1", 2, True),
        *((2, run_no, None, 0, False) for run_no in (1, 2, 3)),
    ]
