import numpy as np
import pytest

from parcelstar.llm import queries, sql
from parcelstar.llm.hnsw import NO_NODE, Graph
from parcelstar.llm.neighbours import (
    HnswConfig,
    build_index,
    measure_recall,
    search_index,
)
from parcelstar.sources.tables import literal_table
from tests.building import rows_of
from tests.comparing import run_sql, to_tuples
from tests.llm.corpus import with_conflicting_columns


def vectors(spark, rows):
    return literal_table(spark, rows, "vec_id long, embedding array<double>")


def test_recall_and_scores_on_sample(spark, sample_dir):
    exact_scores = {
        (q, v): score
        for q, v, score in to_tuples(run_sql(sql.NEAREST_NEIGHBOURS, sample_dir))
    }
    results = rows_of(queries.nearest_neighbours(spark, sample_dir))
    assert [rank for _, rank, _, _ in results] == list(range(1, 21)) * (
        len(exact_scores) // 20
    )
    hits = [
        (score, exact_scores[q, v])
        for q, _, v, score in results
        if (q, v) in exact_scores
    ]
    assert len(hits) >= 0.95 * len(exact_scores)
    assert all(score == pytest.approx(expected, rel=1e-12) for score, expected in hits)


@pytest.mark.parametrize("shape", ["unit", "uneven lengths", "tight clusters"])
def test_single_graph_recall(shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2200, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if shape == "uneven lengths":
        points *= rng.lognormal(0, 0.7, (2200, 1))
    if shape == "tight clusters":
        points = points[rng.integers(12, size=2200)] + 0.1 * points
    query_vectors = points[:200].astype(np.float32)
    index_vectors = points[200:].astype(np.float32)
    graph = Graph.build(index_vectors, HnswConfig.links, HnswConfig.build_beam)
    ground_truth = np.argsort(-query_vectors @ index_vectors.T)[:, :20]
    results = graph.search(query_vectors, HnswConfig.search_beam)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, results)
            ]
        )
        >= 0.95
    )

    assert len(graph.sizes) > 1
    for level, size in enumerate(graph.sizes):
        for node, row in enumerate(graph.layer(level)):
            neighbours = row[row != NO_NODE].tolist()
            assert (
                len(neighbours) == len(set(neighbours))
                and node not in neighbours
                and max(neighbours, default=0) < size
            )


@pytest.mark.parametrize(
    "settings",
    [HnswConfig(shard_vectors=250, meeting_bytes=6000), HnswConfig(shard_vectors=80)],
    ids=["many blocks", "bundled shards"],
)
def test_merges_shard_and_block_results_with_duplicate_vectors(
    spark, tmp_path, settings
):
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = 3 * points[0]
    vectors_df = vectors(spark, enumerate(points.tolist()))
    build_index(vectors_df, settings).write.parquet(str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    indexed_ids = [n for (ids,) in index.select("vec_ids").collect() for n in ids]
    assert sorted(indexed_ids) == list(range(900))

    result_df = search_index(index, vectors_df.where("vec_id % 20 = 0"), 10, settings)
    expected = []
    for query_id in range(0, 900, 20):
        scores = (points * points[query_id]).sum(axis=1)
        nearest = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:10]
        expected += [(query_id, rank, n) for rank, n in enumerate(nearest, 1)]
    assert rows_of(result_df, "query_id", "rank", "vec_id") == expected


def test_measured_recall_reflects_index_quality(spark):
    points = np.random.default_rng(2).normal(size=(1200, 24))
    vectors_df = vectors(spark, enumerate(points.tolist()))
    queries_df = vectors_df.where("vec_id < 600")
    scores = points[:600] @ points.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = np.argsort(-scores)[:, :5]

    low_recall_config = HnswConfig(
        links=2, build_beam=4, search_beam=1, shard_vectors=700
    )
    index = build_index(vectors_df, low_recall_config)
    results = rows_of(
        search_index(index, queries_df, 5, low_recall_config), "query_id", "vec_id"
    )
    expected = (
        sum(vec_id in ground_truth[query_id] for query_id, vec_id in results)
        / ground_truth.size
    )
    assert (
        measure_recall(index, queries_df, 5, low_recall_config)
        == pytest.approx(expected)
        and expected < 0.9
    )
    assert measure_recall(build_index(vectors_df), queries_df, 5) > 0.99
    assert measure_recall(index, vectors(spark, []), 5) == 1


def test_handles_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [1.0, 1.0, 5.0]),
        (4, [-1e300, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        vectors(spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)])
    )
    index = build_index(vectors_df)
    result_df = search_index(index, vectors_df.where("vec_id = 1 OR vec_id >= 10"), 20)
    assert rows_of(result_df) == [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -1e300)]

    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, rows[:1])
    assert search_index(index, empty_df, 20).isEmpty()
    assert search_index(build_index(empty_df), vectors_df, 20).isEmpty()
    assert search_index(build_index(single_row_df), single_row_df, 20).isEmpty()
