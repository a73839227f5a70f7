import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstar.functions import dates, geometry, measures, parsing, text
from parcelstar.functions.keys import key_from_position
from parcelstar.sources.tables import literal_table
from tests.brute_force import parse_number, parse_timestamp
from tests.building import collect_as_dict, settings


def apply_to_cases(spark, func, cases: dict, data_type: str = "string") -> dict:
    inputs = literal_table(spark, ([value] for value in cases), f"given {data_type}")
    return collect_as_dict(
        inputs.withColumn("result", func(F.col("given"))), "given", "result"
    )


def test_city_and_state_normalization_standardizes_case_and_trims_whitespace(spark):
    cities = {
        " Vila Três ": "vila três",
        "\N{NO-BREAK SPACE}TWO  WORDS\t\N{IDEOGRAPHIC SPACE}": "two  words",
        " \t": "",
        None: None,
    }
    assert apply_to_cases(spark, text.normalize_city, cities) == cities
    states = {" ab": "AB", "Cd\n": "CD", None: None}
    assert apply_to_cases(spark, text.normalize_state, states) == states


def test_only_exact_null_tokens_become_null(spark):
    cases = dict.fromkeys(text.NULL_TOKENS) | {
        " NA": " NA",
        "na": "na",
        "0": "0",
        " ": " ",
    }
    assert apply_to_cases(spark, text.null_if_token, cases) == cases


def test_strip_accents_preserves_other_characters(spark):
    cases = {
        "são": "sao",
        "sa\N{COMBINING TILDE}o": "sao",
        "łódź": "łodz",
        "nº": "nº",
        None: None,
    }
    assert apply_to_cases(spark, text.strip_accents, cases) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_is_strict_and_never_raises(spark, ansi):
    valid = {
        " 12.5 ": "12.5",
        "+.5": "0.5",
        "5.": "5",
        "-1.25E2": "-125",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.00000049999999999999999": "0",
        "999999999999.9999994": "999999999999.999999",
        "0e99": "0",
        "1e-999999999": "0",
        "1e-99999999999999": "0",
        "0" * 60 + "7": "7",
    }
    malformed = [
        "",
        ".",
        "-",
        "1,5",
        "1e",
        "inf",
        "NaN",
        "1d",
        "0x10",
        "1 2",
        "\t1",
        "1\n",
        "1e12",
        "999999999999.9999995",
        "1e2147483647",
        "9" * 60,
        "\N{ARABIC-INDIC DIGIT ONE}",
        None,
    ]
    cases = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        malformed
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_cases(spark, parsing.parse_number, cases) == cases


def test_unparseable_amounts_default_to_zero_and_are_flagged(spark):
    assert apply_to_cases(spark, parsing.lenient_amount, {"free": 0, None: 0}) == {
        "free": 0,
        None: 0,
    }
    statuses = {"1": "valid", "free": "malformed", "": "malformed", None: "missing"}
    assert apply_to_cases(spark, parsing.amount_form, statuses) == statuses


def test_timestamps_are_parsed_per_row_without_time_zone(spark):
    valid = {
        "2018-03-04": datetime(2018, 3, 4),
        " 2018-03-04T05:06 ": datetime(2018, 3, 4, 5, 6),
        "2016-02-29 23:59:59.25": datetime(2016, 2, 29, 23, 59, 59, 250000),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31": datetime(2261, 12, 31),
    }
    malformed = [
        "2018",
        "2018-03",
        "2018-3-4",
        "2018-02-29",
        "04/03/2018",
        "2018-03-04 24:00",
        "2018-03-04 05",
        "2018-03-04 05:06:60",
        "2018-03-04 05:06:07Z",
        "2018-03-04 05:06:07.1234567",
        "1677-12-31",
        "2262-01-01",
        "2018-03-04\n",
        "now",
        "",
        None,
    ]
    cases = valid | dict.fromkeys(malformed)
    assert apply_to_cases(spark, parsing.lenient_timestamp, cases) == cases


def generate_mutations(seeds: list[str], alphabet: str) -> set[str]:
    """Generate thousands of fuzz inputs, each within three random edits of a seed string."""
    rng = random.Random(1)
    mutations = set()
    for _ in range(20_000):
        mutated = rng.choice(seeds)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(["", *alphabet])
                + mutated[pos + rng.randrange(2) :]
            )
        mutations.add(mutated)
    return mutations


def test_number_parsing_matches_python_on_fuzzed_input(spark):
    seeds = [
        "12.50",
        "-0.0000005",
        "1.5e-6",
        " .5E+11 ",
        "999999999999.9999995",
        "0." + "3" * 50,
    ]
    cases = {
        raw: parse_number(raw)
        for raw in generate_mutations(seeds, "00123456789.eE+- ,")
    }
    assert apply_to_cases(spark, parsing.parse_number, cases) == cases


def test_timestamp_parsing_matches_python_on_fuzzed_input(spark):
    seeds = ["2000-02-29", "1678-10-31T23:59", "2261-12-01 20:50:50.12345 "]
    cases = {
        raw: parse_timestamp(raw)
        for raw in generate_mutations(seeds, "0123456789-: T.Z")
    }
    assert apply_to_cases(spark, parsing.lenient_timestamp, cases) == cases


def test_hours_round_to_two_decimals_exactly_like_numpy(spark):
    start = dates.timestamp_literal(datetime(2017, 10, 14, 12))
    end = start + F.make_dt_interval(secs=F.col("id"))
    hundredths = (measures.hours_between(start, end) * 100).cast("long")
    hours = spark.range(-200, 200_000).select(hundredths)
    expected = np.rint(np.round(np.arange(-200, 200_000) / 3600, 2) * 100)
    assert np.array_equal(hours.toArrow().column(0).to_numpy(), expected)


def test_tiny_negative_duration_is_stored_as_zero(spark):
    def to_stored_hours(seconds):
        return measures.null_if_negative(measures.round_hours(seconds / 3600.0))

    cases = {
        -19: None,
        -18: Decimal(0),
        0: Decimal(0),
        18: Decimal(0),
        1962: Decimal("0.55"),
    }
    assert apply_to_cases(spark, to_stored_hours, cases, "int") == cases


def test_to_cents_returns_null_on_overflow(spark):
    cases = {"0.005": "0.01", "-0.005": "-0.01", "99999999.994": "99999999.99"}
    cases = {Decimal(amount): Decimal(rounded) for amount, rounded in cases.items()}
    cases[Decimal("99999999.995")] = None
    assert apply_to_cases(spark, measures.to_cents, cases, "decimal(28,6)") == cases


def test_date_keys_round_trip(spark):
    days = [date(2015, 12, 25) + timedelta(offset) for offset in range(80)]
    key_by_date = {day: int(f"{day:%Y%m%d}") for day in days}
    assert apply_to_cases(spark, dates.date_key, key_by_date, "date") == key_by_date
    date_by_key = {key: day for day, key in key_by_date.items()} | {None: None}
    assert apply_to_cases(spark, dates.date_of_key, date_by_key, "int") == date_by_key


def test_keys_from_positions_are_positive_and_distinct(spark):
    keys = apply_to_cases(
        spark, key_from_position, dict.fromkeys(range(-5, 6)), "bigint"
    )
    assert sorted(keys.values()) == list(range(1, 12))


def test_great_circle_distances(spark):
    def distance_from_origin(lng):
        return geometry.haversine_km(F.lit(0.0), F.lit(179.5), F.lit(0.0), lng)

    km_per_degree = geometry.EARTH_RADIUS_KM * math.pi / 180
    cases = {
        179.5: 0,
        -179.5: pytest.approx(km_per_degree),
        -0.5: pytest.approx(180 * km_per_degree),
        None: None,
    }
    assert apply_to_cases(spark, distance_from_origin, cases, "double") == cases


def test_nearest_centre_breaks_ties_by_lowest_index(spark):
    cases = {-1.0: 1, 1.0: 1, 1.5: 2}
    nearest = geometry.nearest_centre(["given"], [[0.0], [2.0], [2.0]])
    assert apply_to_cases(spark, lambda _: nearest, cases, "double") == cases
