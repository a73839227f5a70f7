import re
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from parcelstar.plans.star import publish_star
from parcelstar.sources.jdbc import Database
from parcelstar.sources.tables import literal_table
from tests.building import rows_of, staging


@pytest.fixture(scope="module")
def database(spark):
    return Database.embedded(spark)


def test_round_trip_preserves_values_and_supports_column_selection(spark, database):
    rows = [
        (
            1,
            " três \N{GRINNING FACE} ",
            Decimal("-0.01"),
            datetime(2017, 10, 15, 0, 30, 0, 7),
        ),
        (2, "x" * 40_000, None, None),
        (9, "", Decimal("99999999.99"), datetime(2018, 1, 1)),
        (9, None, None, None),
    ]
    schema = "id bigint, note string, amount decimal(10,2), at timestamp_ntz"
    database.replace({"samples": literal_table(spark, rows, schema)})
    assert set(rows_of(database.read("samples", split_by="id"))) == set(rows)
    assert rows_of(database.read("samples", ["id"])) == [(1,), (2,), (9,), (9,)]


def test_failed_replace_leaves_all_tables_unchanged(spark, database):
    database.replace({"parents": spark.range(2), "children": spark.range(3)})
    with pytest.raises(Py4JJavaError):
        database.replace(
            {"parents": spark.range(5), "children": spark.range(5).toDF("other")}
        )
    assert (database.read("parents").count(), database.read("children").count()) == (
        2,
        3,
    )
    assert database.read("sys.systables").where("tablename LIKE '%LOAD%'").isEmpty()


def test_connection_settings_are_read_from_session_config(spark, database):
    assert Database.from_settings(spark) is None
    session = spark.newSession()
    session.conf.set(
        "spark.parcelstar.jdbc.url", "jdbc:derby:memory:configured;create=true"
    )
    Database.from_settings(session).replace({"numbers": session.range(2)})
    assert Database.from_settings(session).read("numbers").count() == 2
