"""Tests for reading and staging CSV extracts. The malformed lines in this file are synthetic."""

import gzip
import random
from csv import QUOTE_ALL, QUOTE_MINIMAL, writer
from itertools import batched
from pathlib import Path

import pytest

from parcelstar.plans.staging import stage_drops, write_staging
from parcelstar.schemas import SELLERS
from parcelstar.sources import csv
from tests.building import collect_as_dict, rows_of, settings

HEADER = "seller_id,seller_zip_code_prefix,seller_city,seller_state"


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return str(path)


def stage(warehouse, strict=True, multiline=False, **manifest):
    load = warehouse.begin()
    outcomes = write_staging(load, manifest, strict, multiline)
    load.publish()
    return {outcome.feed: (outcome.status, outcome.rows_loaded) for outcome in outcomes}


def read_staged_sellers(warehouse):
    rows = rows_of(warehouse.current()["stg_sellers"], "src_seq", *SELLERS.columns)
    return [row[1:] for row in rows]


def test_columns_are_matched_by_name_and_read_as_strings(warehouse, tmp_path):
    path = write(
        tmp_path / "sellers.csv",
        '\N{ZERO WIDTH NO-BREAK SPACE}seller_city,"seller_id",seller_zip_code_prefix\r',
        '"a, ""b""",s1,00123\r',
        "",
        ' c\\,"N/A",\r',
        "short",
    )
    assert stage(warehouse, sellers=path) == {"sellers": ("loaded", 3)}
    assert read_staged_sellers(warehouse) == [
        ("s1", "00123", 'a, "b"', None),
        (None, None, " c\\", None),
        (None, None, "short", None),
    ]


@pytest.mark.parametrize("quoting", [QUOTE_MINIMAL, QUOTE_ALL])
def test_csv_writer_output_round_trips(warehouse, tmp_path, quoting):
    rng = random.Random(quoting)
    tokens = [
        '"',
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\r",
        "\0",
        "#",
        "'",
        "NA",
        "é",
        "\N{LINE SEPARATOR}",
    ]
    values = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(8000)]
    rows = list(batched(values, 4))
    with open(tmp_path / "sellers.csv", "w", newline="", encoding="utf-8") as file:
        writer(file, quoting=quoting).writerows([SELLERS.columns, *rows])
    stage(warehouse, strict=False, sellers=str(tmp_path / "sellers.csv"))
    expected = [
        tuple(None if v in ("", "NA", "#NA") else v for v in row) for row in rows
    ]
    assert read_staged_sellers(warehouse) == expected


def test_multiline_fields_can_span_file_splits_and_blocks(
    spark, warehouse, tmp_path, monkeypatch
):
    rng = random.Random(1)
    tokens = ['"', ",", "\n", "\n\n", "\r\n", "x", HEADER]
    values = ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(2000)]
    rows = list(batched(values, 4))
    (tmp_path / "parts").mkdir()
    for index, part in enumerate(batched(rows, 300)):
        with open(
            tmp_path / "parts" / f"{index}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer(file).writerows([SELLERS.columns, *part])
    monkeypatch.setattr(csv, "_BLOCK_LINES", 7)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        stage(warehouse, strict=False, multiline=True, sellers=str(tmp_path / "parts"))
    assert read_staged_sellers(warehouse) == [
        tuple(value or None for value in row) for row in rows
    ]


@pytest.mark.parametrize("last", ["s3,1,c,AA", 's3,1,st"ray,AA'])
def test_unclosed_quote_fails_multiline_extract(warehouse, tmp_path, last):
    path = write(tmp_path / "sellers.csv", HEADER, 's1,1,"open', "s2,1,c,AA", last)
    (outcome,) = write_staging(
        warehouse.begin(), {"sellers": path}, strict=False, multiline=True
    )
    assert outcome.status == "failed" and "bad_quoting in line 2" in outcome.detail


def test_malformed_lines_report_first_error_and_source_line_number(spark, tmp_path):
    cases = {
        HEADER: None,
        "s1,1,city,AA": None,
        's2,1,"open': "bad_quoting",
        's3,1,"closed"after,AA,surplus': "bad_quoting",
        's4,1,in"side,AA': "bad_quoting",
        "s5,123456,city,AA,": "surplus_fields",
        "s6,123456,city,AA": "too_wide",
        's7,"12345",city,NULL': None,
        f's8,1,"{"x, " * 20_000}",AA': "too_wide",
    }
    parsed = csv.read_extract(
        spark, write(tmp_path / "sellers.csv", "", *cases), SELLERS
    )
    assert collect_as_dict(parsed, "line_no", "fault") == dict(
        enumerate(cases.values(), start=2)
    )


def test_row_order_is_preserved_across_files_splits_and_compression(
    spark, warehouse, tmp_path
):
    ids = [f"s{n}" for n in range(900)]
    write(tmp_path / "parts" / "1.csv", "seller_id", *ids[:5])
    write(
        tmp_path / "parts" / "2.csv",
        "seller_city,seller_id",
        *(f"x,{s}" for s in ids[5:800]),
    )
    compressed = gzip.compress(
        "\n".join(["seller_id", *ids[800:], "seller_id"]).encode()
    )
    (tmp_path / "parts" / "3.csv.gz").write_bytes(compressed)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        stage(warehouse, sellers=str(tmp_path / "parts"))
    assert [row[0] for row in read_staged_sellers(warehouse)] == [*ids, "seller_id"]


@pytest.mark.parametrize(
    "lines",
    [
        [],
        ["seller_id,gift_note", "s2,x"],
        ["seller_id,seller_id"],
        [HEADER, "s2,1,c,ABC"],
    ],
    ids=["empty", "unknown column", "repeated column", "too wide"],
)
def test_invalid_extract_keeps_existing_table_and_other_feeds_load(
    warehouse, tmp_path, lines
):
    stage(warehouse, sellers=write(tmp_path / "good.csv", HEADER, "s1,1,c,AA"))
    outcomes = stage(
        warehouse,
        sellers=write(tmp_path / "bad.csv", *lines),
        customers=str(tmp_path / "absent.csv"),
        orders=write(tmp_path / "orders.csv", "order_id", "o1"),
    )
    assert outcomes == {
        "sellers": ("failed", None),
        "customers": ("missing", None),
        "orders": ("loaded", 1),
    }
    assert read_staged_sellers(warehouse) == [("s1", "1", "c", "AA")]


def test_unreadable_file_fails_only_its_own_feed(warehouse, tmp_path):
    outcomes = stage(
        warehouse,
        sellers=write(tmp_path / "sellers.csv.gz", "not compressed at all"),
        orders=write(tmp_path / "orders.csv", "order_id", "o1"),
    )
    assert outcomes == {"sellers": ("failed", None), "orders": ("loaded", 1)}


def test_rejected_extract_reports_location_of_first_malformed_line(warehouse, tmp_path):
    path = write(tmp_path / "sellers.csv", HEADER, "s1,1,c,AA", "s2,1,c,ABC", '"open')
    (outcome,) = write_staging(warehouse.begin(), {"sellers": path})
    assert outcome.detail == f"Bad lines: 2, first too_wide in line 3 of file:{path}"


def test_header_only_extract_truncates_table(warehouse, tmp_path):
    stage(warehouse, sellers=write(tmp_path / "first.csv", HEADER, "s1,1,c,AA"))
    outcomes = stage(warehouse, sellers=write(tmp_path / "next.csv", HEADER))
    assert outcomes == {"sellers": ("loaded", 0)}
    assert read_staged_sellers(warehouse) == []


def test_non_strict_load_skips_malformed_lines_and_keeps_oversized_values(
    warehouse, tmp_path
):
    path = write(
        tmp_path / "sellers.csv", HEADER, '"open', "s1,1,c,ABC", "s2,1,c,AA,surplus"
    )
    assert stage(warehouse, strict=False, sellers=path) == {"sellers": ("loaded", 1)}
    assert read_staged_sellers(warehouse) == [("s1", "1", "c", "ABC")]


def test_stage_drops_keeps_latest_valid_extract(warehouse, tmp_path):
    def write_drop(drop_id, *lines, feed="sellers"):
        write(
            tmp_path / "drops" / f"drop_id={drop_id}" / f"feed={feed}" / "extract.csv",
            *lines,
        )

    write_drop(1, "carrier_code", feed="carriers")
    write_drop(2, HEADER, "s1,1,c,AA")
    write_drop(9, HEADER, "s2,1,c,AA", "s2,1,c,AA")
    write_drop(10, HEADER, 's3,"open')
    write_drop(11)
    report = stage_drops(warehouse, str(tmp_path / "drops"))
    assert report.count() == 25
    assert rows_of(report.where("feed = 'sellers'").drop("feed")) == [
        (1, "missing", None, 0),
        (2, "loaded", 1, 1),
        (9, "loaded", 2, 2),
        (10, "failed", None, 2),
        (11, "failed", None, 2),
    ]
    assert read_staged_sellers(warehouse) == [("s2", "1", "c", "AA")] * 2
    assert warehouse.current()["stg_orders"].isEmpty()


def test_stage_drops_continues_after_unreadable_file_and_counts_existing_rows(
    warehouse, tmp_path
):
    def write_drop(drop_id, feed, filename, *lines):
        write(
            tmp_path / "drops" / f"drop_id={drop_id}" / f"feed={feed}" / filename,
            *lines,
        )

    stage(
        warehouse,
        sellers=write(tmp_path / "earlier.csv", HEADER, "s1,1,c,AA", "s2,1,c,AA"),
    )
    write_drop(1, "sellers", "extract.csv.gz", "not compressed at all")
    write_drop(1, "orders", "1.csv", "order_id", "o1")
    write_drop(1, "orders", "2.csv")
    write_drop(2, "sellers", "extract.csv", HEADER, "s3,1,c,AA")
    report = stage_drops(warehouse, str(tmp_path / "drops"))
    assert rows_of(report.where("feed IN ('orders', 'sellers')")) == [
        (1, "orders", "loaded", 1, 1),
        (1, "sellers", "failed", None, 2),
        (2, "orders", "missing", None, 1),
        (2, "sellers", "loaded", 1, 1),
    ]
    assert rows_of(warehouse.current()["stg_sellers"], "src_seq", "seller_id") == [
        (5, "s3")
    ]


def test_cells_numbers_parsed_records_across_part_files(spark, tmp_path):
    feed_dir = tmp_path / "drop_id=4" / "feed=sellers"
    write(
        feed_dir / "1.csv",
        "seller_state,seller_id",
        "AA,007",
        '"open',
        "",
        "TOO WIDE,NULL",
    )
    write(feed_dir / "2.csv", "seller_id", "s3")
    write(tmp_path / "drop_id=4" / "feed=orders" / "1.csv", "no_such_column", "o1")
    cells = csv.cells(
        csv.DropFolder(spark, str(tmp_path)).parsed_lines(), ["drop_id", "feed"]
    )
    assert cells.count() == 3 * len(SELLERS.columns)
    assert rows_of(cells.dropna()) == [
        (4, "sellers", 1, "seller_id", "007"),
        (4, "sellers", 1, "seller_state", "AA"),
        (4, "sellers", 2, "seller_state", "TOO WIDE"),
        (4, "sellers", 3, "seller_id", "s3"),
    ]
