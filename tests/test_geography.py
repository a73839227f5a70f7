from collections import Counter
from random import Random

import numpy as np
import pytest

from parcelstar.geography import city_names, network, queries, sql
from parcelstar.plans.sql import DIM_CUSTOMER
from parcelstar.sources.tables import literal_table
from tests.brute_force import connected_component_labels
from tests.building import collect_as_dict, rows_of
from tests.comparing import assert_same_rows, run_sql, to_tuples


def test_delivery_zones_match_brute_force_pairwise_comparison(spark, data_dir):
    centroids = run_sql(sql.ZIP_CENTROIDS, data_dir)
    prefixes = centroids["zip_code_prefix"].to_pylist()
    lat, lng = (
        np.radians(centroids[axis].to_numpy())[:, None] for axis in ("lat", "lng")
    )
    lat_term, lng_term = (np.sin((angle - angle.T) / 2) ** 2 for angle in (lat, lng))
    haversine = lat_term + np.cos(lat) * np.cos(lat.T) * lng_term
    nearby_pairs = np.argwhere(2 * 6371 * np.arcsin(np.sqrt(haversine)) <= 5)
    zones = connected_component_labels(
        (prefixes[a], prefixes[b]) for a, b in nearby_pairs
    )
    zone_sizes = Counter(zones.values())
    customer_prefixes = run_sql(DIM_CUSTOMER, data_dir)[
        "customer_zip_code_prefix"
    ].to_pylist()
    customer_counts = Counter(zones.get(prefix) for prefix in customer_prefixes)

    assert rows_of(queries.delivery_zones(spark, data_dir)) == [
        (prefix, zone, zone_sizes[zone], customer_counts[zone])
        for prefix, zone in sorted(zones.items())
    ]


def test_depot_placement_matches_twenty_weighted_kmeans_iterations(spark, data_dir):
    sites = sorted(
        to_tuples(run_sql(sql.DEMAND_SITES, data_dir)), key=lambda s: (-s[1], s[0])
    )
    weights = np.array([site[1] for site in sites])
    points = np.array([site[2:] for site in sites])
    depots = points[:8].copy()
    for _ in range(20):
        nearest = ((points[:, None] - depots) ** 2).sum(axis=2).argmin(axis=1)
        for n in set(nearest):
            depots[n] = np.average(
                points[nearest == n], axis=0, weights=weights[nearest == n]
            )

    expected = [
        (
            n + 1,
            *depot.tolist(),
            int((nearest == n).sum()),
            int(weights[nearest == n].sum()),
        )
        for n, depot in enumerate(depots)
    ]
    assert_same_rows(queries.depot_placement(spark, data_dir).collect(), expected)


def test_depot_without_assigned_sites_keeps_its_position(spark):
    schema = "zip_code_prefix string, weight bigint, lat double, lng double"
    colocated_sites = literal_table(
        spark, [("b", 2, 1.0, 1.0), ("a", 2, 1.0, 1.0)], schema
    )
    assert rows_of(network.place_depots(colocated_sites)) == [
        (1, 1.0, 1.0, 2, 4),
        (2, 1.0, 1.0, 0, 0),
    ]
    assert network.place_depots(literal_table(spark, [], schema)).isEmpty()


def test_spelling_variants_are_merged_but_similar_cities_remain_distinct(spark):
    # The misspelt and mis-encoded names are synthetic.
    name = "tôrre-d'água"
    garbled = name.encode().decode("latin-1")
    expected = {
        name: (name, "standard"),
        f" {name.upper()}\t": (name, "standard"),
        "torre dagua": (name, "variant"),
        garbled: (name, "garbled"),
        garbled.upper(): (name, "garbled"),
        garbled.replace("Ã", "A"): (name, "garbled"),
        f"{name}, {'by the old mill ' * 400}": (name, "remark"),
        "trôre-d'água": (name, "misspelt"),
        "torre-d'aga": (name, "misspelt"),
        "elsewhere": ("elsewhere", "standard"),
        "?": ("?", "standard"),
    }
    mentions = [(spelling, "1") for spelling in [*expected, *[name] * 20, "  ", None]]
    similar_city = "sôrre-d'água"
    mentions += [
        (similar_city, "1"),
        (similar_city, "2"),
        (similar_city, "2"),
        (similar_city, None),
    ]
    mentions += [("tôrre-d'ágau", None), ("tôrrre-d'água", "3")]
    expected[similar_city] = (similar_city, "standard")
    expected |= dict.fromkeys(["tôrre-d'ágau", "tôrrre-d'água"], (name, "misspelt"))

    df = literal_table(spark, mentions, "city_name string, zip_code_prefix string")
    actual = city_names.standardize_spellings(df).collect()
    assert {
        row.city_name: (row.standard_name, row.match_kind) for row in actual
    } == expected
    assert sum(row.mentions for row in actual) == len(mentions) - 2


def standardize_city_names(
    spark, *mentions: tuple[str, str | None, int]
) -> dict[str, str]:
    rows = [(city, prefix) for city, prefix, count in mentions for _ in range(count)]
    df = literal_table(spark, rows, "city_name string, zip_code_prefix string")
    return collect_as_dict(
        city_names.standardize_spellings(df), "city_name", "standard_name"
    )


def test_suffix_removal_requires_evidence_and_corrections_are_transitive(spark):
    distinct_cities = [
        "santa cruz (norte)",
        "santa cruz (sul)",
        "s/ paulo",
        "s/ pedro",
        "santa cruz",
    ]
    actual = standardize_city_names(
        spark,
        *((city, str(prefix), 30) for prefix, city in enumerate(distinct_cities)),
        ("santa cruz (sul), by the mill", "1", 1),
        ("florianopolis", "9", 30),
        ("florianopolys", "9", 4),
        ("florianopolyz", None, 1),
    )
    assert actual == {city: city for city in distinct_cities} | {
        "santa cruz (sul), by the mill": "santa cruz (sul)",
        **dict.fromkeys(
            ["florianopolis", "florianopolys", "florianopolyz"], "florianopolis"
        ),
    }


def test_typos_are_detected_at_any_position_in_long_names(spark):
    rng = Random(0)
    names = ["".join(rng.choices("abcdefgh", k=8000)) for _ in range(30)]
    typos = {
        name[: n * 275] + "z" + name[n * 275 + n % 2 :]: name
        for n, name in enumerate(names)
    }
    mentions = [(name, None, 2) for name in names] + [(typo, None, 1) for typo in typos]
    assert standardize_city_names(spark, *mentions) == typos | {
        name: name for name in names
    }


def test_city_name_matching_improves_agreement_within_zip_prefixes(spark, sample_dir):
    matches = queries.city_name_matching(spark, sample_dir)
    standard_names = dict(matches.select("city_name", "standard_name").collect())
    query = "SELECT geolocation_zip_code_prefix, geolocation_city FROM stg_geolocation"
    rows = [
        row
        for row in to_tuples(run_sql(query, sample_dir))
        if row[0] and row[1] in standard_names
    ]

    def compute_agreement_rate(normalize) -> float:
        counts = Counter((prefix, normalize(city)) for prefix, city in rows)
        mode_counts = {
            prefix: count for (prefix, _), count in reversed(counts.most_common())
        }
        return sum(mode_counts.values()) / len(rows)

    assert compute_agreement_rate(lambda city: city.strip().lower()) < 0.97
    assert compute_agreement_rate(standard_names.get) == pytest.approx(1, abs=0.005)
