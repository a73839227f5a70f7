import math
import random
import statistics
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from parcelstar.operators import dedup, joins, quantiles, shaping
from parcelstar.operators.components import connected_components
from parcelstar.operators.ordered import Ordered, as_of_join, add_row_number
from parcelstar.operators.proximity import cluster_points
from parcelstar.schemas import SELLER
from parcelstar.sources.tables import literal_table
from tests.brute_force import connected_component_labels
from tests.building import get_executed_plan, collect_as_dict, rows_of, settings

# Thresholds low enough for Spark to treat a test table as large and skewed.
TINY_PARTITION_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_dedup_keeps_whole_rows_and_ignores_physical_order(spark):
    rows = [
        ("a", 2, "mid", "x"),
        ("a", 3, None, "y"),
        ("a", 1, "low", None),
        (None, 4, "n", "n"),
    ]
    df = literal_table(
        spark, rows, "key string, src_seq int, p string, q string"
    ).repartition(3)
    assert rows_of(dedup.keep_first(df, ["key"])) == [rows[3], rows[2]]
    assert rows_of(dedup.keep_last(df, ["key"])) == [rows[3], rows[1]]
    assert df.agg(dedup.first_non_null("q")).first()[0] == "x"
    assert rows_of(dedup.find_duplicate_keys(df, ["key"])) == [("a", 3)]


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_join_splits_skewed_key_between_aggregations(spark, how):
    df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(50_000).groupBy(F.col("id").alias("key")).count()
    with settings(spark, TINY_PARTITION_SETTINGS):
        joined = joins.lookup_join(df, lookup_df, "key", how).groupBy("key").sum()
        assert "skew=true" in get_executed_plan(joined)
        assert rows_of(joined) == rows_of(
            df.join(lookup_df, "key", how).groupBy("key").sum()
        )


def test_lookup_join_warns_when_aqe_is_disabled(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with pytest.warns(UserWarning, match="cannot split hot join keys"):
            joins.lookup_join(spark.range(1), spark.range(1), "id")


def test_semi_and_anti_joins_match_across_integer_widths_but_not_on_null(spark):
    left_df = literal_table(spark, [(1,), (2,), (None,)], "key int")
    right_df = literal_table(spark, [(1,), (1,), (2**40,), (None,)], "key bigint")
    assert rows_of(joins.semi_join(left_df, right_df, "key")) == [(1,)]
    assert rows_of(joins.anti_join(left_df, right_df, "key")) == [(None,), (2,)]


def test_broadcast_if_small_respects_row_limit(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, is_broadcast in ((10, True), (9, False)):
            joined = spark.range(100).join(
                joins.broadcast_if_small(spark.range(10), limit), "id"
            )
            assert ("BroadcastHashJoin" in get_executed_plan(joined)) == is_broadcast
            assert joined.count() == 10


def test_conform_to_schema_reports_all_missing_columns(spark):
    df = literal_table(spark, [], SELLER.table.ddl).drop("seller_city", "is_current")
    with pytest.raises(shaping.MissingColumnsError, match="seller_city, is_current"):
        shaping.conform_to_schema(df, SELLER.table)


def test_preview_sorts_by_unselected_columns_with_nulls_last(spark):
    df = literal_table(
        spark, [(None, "n"), (2, "b"), (1, "a")], "rank int, name string"
    )
    preview_df = shaping.preview(df.repartition(3), ["name"], ["rank"], 5)
    assert rows_of(preview_df) == [(1, "a"), (2, "b"), (3, "n")]


def make_grouped_values(seed: int) -> list[tuple]:
    """Return sorted (key, step, value) rows with one skewed key that spans several partitions."""
    rng = random.Random(seed)
    return sorted(
        (
            rng.choice(["hot"] * 20 + list("abcdxyz")),
            step,
            rng.choice([None] * 30 + [step]),
        )
        for step in range(400)
    )


def test_row_numbers_and_running_totals_span_partitions(spark, many_slices):
    rows = make_grouped_values(1)
    df = literal_table(spark, rows, "key string, step int, value int").repartition(5)
    ordered = (
        Ordered.by(df, "key", "step")
        .with_position("n")
        .with_running_total("sum", "value")
    )
    totals = accumulate(value or 0 for *_, value in rows)
    assert rows_of(ordered.rows) == [
        (*r, n, t) for n, (r, t) in enumerate(zip(rows, totals), 1)
    ]

    expected = [
        sum(other[0] == row[0] for other in rows[: n + 1]) for n, row in enumerate(rows)
    ]
    numbered = add_row_number(df, "n", ["step"], within=["key"])
    assert [n for *_, n in rows_of(numbered, "key", "step", "n")] == expected


def test_lag_and_lead_span_partitions_but_not_groups(spark, many_slices):
    rows = make_grouped_values(2)
    df = literal_table(spark, rows, "key string, step int, value int").repartition(5)
    ordered = (
        Ordered.by(df, "key", "step")
        .with_previous("before", F.col("value"), ["key"])
        .with_next("after", F.col("value"), ["key"])
    )

    def first_non_null(key, candidates):
        return next((v for k, _, v in candidates if k == key and v is not None), None)

    assert rows_of(ordered.rows) == [
        (
            *row,
            first_non_null(row[0], reversed(rows[:n])),
            first_non_null(row[0], rows[n + 1 :]),
        )
        for n, row in enumerate(rows)
    ]


def test_as_of_join_matches_latest_version_at_or_before_event(spark, many_slices):
    rng = random.Random(3)
    keys = ["hot"] * 5 + ["a", "b", None]
    versions = {(rng.choice(keys), rng.randrange(5, 40)) for _ in range(25)}
    events = [
        (n, rng.choice([*keys, "new"]), rng.choice([None, *range(45)]))
        for n in range(300)
    ]
    joined = as_of_join(
        literal_table(spark, events, "n int, key string, at int"),
        literal_table(spark, versions, "key string, since int"),
        "key",
        "at",
        "since",
    )

    def get_version_as_of(key, ts):
        candidates = (
            s for k, s in versions if key is not None and k == key and ts and s <= ts
        )
        return max(candidates, default=None)

    assert rows_of(joined) == [
        (n, key, ts, get_version_as_of(key, ts)) for n, key, ts in events
    ]


@pytest.mark.parametrize("block_width", [1, 7, 1000])
def test_quantiles_are_exact_for_any_block_width(spark, block_width):
    rng = random.Random(4)
    rows = [
        (key, rng.randrange(-50, 50)) for key in range(1, 12) for _ in range(key**2)
    ]
    groups = defaultdict(list)
    for key, value in sorted(rows):
        groups[key].append(value)
    df = literal_table(spark, [*rows, (1, None), (99, None)], "key int, value int")

    result_df = quantiles.compute_medians(df, ["key"], "value", block_width)
    assert rows_of(result_df) == [
        (
            key,
            len(values),
            pytest.approx(statistics.mean(values)),
            statistics.median(values),
        )
        for key, values in groups.items()
    ]
    percents = {"low": 1, "quarter": 25, "most": 90, "all": 100}
    result_df = quantiles.compute_percentiles(
        df, ["key"], "value", percents, block_width
    )
    assert rows_of(result_df, "key", *percents) == [
        (
            key,
            *(
                values[-(-len(values) * percent // 100) - 1]
                for percent in percents.values()
            ),
        )
        for key, values in groups.items()
    ]


def test_connected_components_of_chain_hub_and_random_graphs(spark, many_slices):
    rng = random.Random(5)
    chain_edges = list(pairwise(rng.sample(range(600), 600)))
    hub_edges = [(1500, spoke) for spoke in range(1000, 1400)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges = [*chain_edges, *hub_edges, *hub_edges, *random_edges, (9, 9)]
    edges_df = literal_table(spark, [*edges, (None, 7)], "a int, b int").repartition(4)
    expected = {
        node: label
        for node, label in connected_component_labels(edges).items()
        if node != label
    }
    assert (
        collect_as_dict(connected_components(edges_df), "node", "component") == expected
    )


@pytest.mark.parametrize("direct", [4, 1024])
def test_cluster_points_matches_brute_force(spark, direct):
    rng = random.Random(6)
    centres = [[rng.uniform(-7, 7) for _ in range(3)] for _ in range(25)]
    coords = [[rng.gauss(x, 0.35) for x in rng.choice(centres)] for _ in range(500)]
    coords += [coords[0]] * 200
    edges = [
        (a, b)
        for a, b in combinations(range(700), 2)
        if math.dist(coords[a], coords[b]) <= 2
    ]
    expected = {n: n for n in range(700)} | connected_component_labels(edges)
    assert 1 < len(set(expected.values())) < 25

    rows = [(n, *point) for n, point in enumerate(coords)]
    points = literal_table(spark, rows, "id int, x double, y double, z double")
    assert (
        collect_as_dict(cluster_points(points, 2.0, direct), "id", "cluster")
        == expected
    )
