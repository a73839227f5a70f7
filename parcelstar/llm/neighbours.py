"""Approximate nearest neighbour search by inner product over a sharded HNSW index.

Vectors are hash-partitioned into shards of bounded size, each with its own graph. Queries are
grouped into blocks and shards into bundles, both as large as a task can hold. Each block is
searched against each bundle once, and only the top-k hits per query from each pair are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.llm.arrays import lengths_to_bounds, row_indices, ranges
from parcelstar.llm.batches import to_record_batch, configure_workers, build_schema
from parcelstar.llm.hnsw import NO_NODE, Graph
from parcelstar.sources.tables import materialize

_INDEX_SCHEMA = build_schema(
    shard=pa.int32(),
    links=pa.int32(),
    layer_sizes=pa.list_(pa.int64()),
    neighbours=pa.list_(pa.int32()),
    vectors=pa.binary(),
    vec_ids=pa.list_(pa.int64()),
    id_bounds=pa.list_(pa.int64()),
)
_HITS_SCHEMA = build_schema(query_id=pa.int64(), vec_id=pa.int64(), score=pa.float64())
_QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class HnswConfig:
    """HNSW build and search parameters. More ``links`` and wider beams improve recall.

    Each build task indexes about ``shard_vectors`` vectors. Each search task receives about
    ``meeting_bytes`` of queries and the same amount of shard data, or a single larger shard.
    """

    links: int = 24
    build_beam: int = 64
    search_beam: int = 96
    shard_vectors: int = 8192
    meeting_bytes: int = 64 << 20


@dataclass(frozen=True)
class _Shard:
    """One index row. Node n's ids are ``vec_ids[id_bounds[n]:id_bounds[n + 1]]``, ascending."""

    graph: Graph
    vectors: np.ndarray
    vec_ids: np.ndarray
    id_bounds: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, row: int) -> "_Shard":
        sizes, neighbours, vec_ids, id_bounds = (
            table[name][row].values.to_numpy()
            for name in ("layer_sizes", "neighbours", "vec_ids", "id_bounds")
        )
        vectors = np.frombuffer(table["vectors"][row].as_buffer(), "<f8").reshape(
            sizes[0], -1
        )
        graph = Graph(
            _scale_to_float32(vectors), table["links"][row].as_py(), sizes, neighbours
        )
        return cls(graph, vectors, vec_ids, id_bounds)


# Maps a shard and a query matrix to each query's candidate nodes, padded with ``NO_NODE``.
_CandidateSelector = Callable[[_Shard, np.ndarray], np.ndarray]


def build_index(vectors: DataFrame, config: HnswConfig = HnswConfig()) -> DataFrame:
    """Build an index from ``vec_id`` and ``embedding``, with one row of flat arrays per shard.

    The result is materialized and can be written anywhere as Parquet. Identical vectors in a shard
    share a node that lists their ids. Rows with a null id are skipped, as are vectors that are
    null, all zero or have a null or non-finite element. Duplicate rows count once. Shorter vectors
    are zero-padded. Empty input gives an empty index.
    """
    configure_workers(vectors.sparkSession)
    sharded, num_shards = _hash_partition_vectors(
        vectors, "shard", F.lit(1), config.shard_vectors
    )
    graphs = (
        sharded.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda rows: _build_shard(rows, config), _INDEX_SCHEMA)
    )
    return materialize(graphs, "graphs")


def search_index(
    index: DataFrame, queries: DataFrame, k: int, config: HnswConfig = HnswConfig()
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries follow the input schema and rules of ``build_index``, and never match their own id.
    Scores are double-precision inner products of the original vectors. Ties go to the smaller id.
    """

    def search_graph(shard: _Shard, query_matrix: np.ndarray) -> np.ndarray:
        # The graph ranks in single precision, so fetch 2 * k candidates for exact rescoring.
        beam = max(config.search_beam, 2 * k)
        return shard.graph.search(_scale_to_float32(query_matrix, axis=1), beam)[
            :, : 2 * k
        ]

    return _nearest(index, queries, k, search_graph, config.meeting_bytes)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, config: HnswConfig = HnswConfig()
) -> float:
    """Return the recall@k of ``search_index``, for tuning ``config``.

    Ground truth requires scoring every indexed vector, so a few thousand queries is typical. A tie
    with the last true neighbour counts as a hit. Recall is 1 if there are no true neighbours.
    """

    def search_brute_force(shard: _Shard, query_matrix: np.ndarray) -> np.ndarray:
        limit = min(2 * k, len(shard.vectors))
        return np.argpartition(-query_matrix @ shard.vectors.T, limit - 1)[:, :limit]

    ground_truth = (
        _nearest(index, queries, k, search_brute_force, config.meeting_bytes)
        .groupBy("query_id")
        .agg(F.min("score").alias("least"), F.count("*").alias("wanted"))
    )
    recall = (
        ground_truth.join(search_index(index, queries, k, config), "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(F.expr("count_if(score >= least) AS found"))
        .selectExpr("coalesce(sum(found) / sum(wanted), 1D)")
    )
    return recall.first()[0]


def _nearest(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    selector: _CandidateSelector,
    target_bytes: int,
) -> DataFrame:
    """Search every shard for every query and return each query's top ``k`` candidates."""
    configure_workers(index.sparkSession)
    query_bytes = 8 * F.size("embedding") + 8 * len(_HITS_SCHEMA) * k
    query_blocks, num_blocks = _hash_partition_vectors(
        queries, "block", query_bytes, target_bytes
    )
    # Use a fixed partition count, as these rows take far longer to process than their size implies.
    num_tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bundles = _count_bundles(
        index, target_bytes, at_least=-(-num_tasks // num_blocks)
    )
    graphs = index.withColumn("bundle", F.col("shard") % num_bundles).withColumn(
        "block", _explode_range(num_blocks)
    )
    task_id = F.expr(f"int((bigint(bundle) * {num_blocks} + block) % {num_tasks})")
    graphs, grouped_queries = (
        df.withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "bundle", "block")
        for df in (
            graphs,
            query_blocks.withColumn("bundle", _explode_range(num_bundles)),
        )
    )
    hits = graphs.cogroup(grouped_queries).applyInArrow(
        lambda bundle, block: _search_bundle(bundle, block, k, selector), _HITS_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _count_bundles(index: DataFrame, bundle_bytes: int, at_least: int) -> int:
    """Return the fewest bundles that fit ``bundle_bytes``, since queries are replicated to each.

    The result is no lower than ``at_least``, provided there are that many shards.
    """
    row_bytes = F.expr(
        "bigint(length(vectors)) + 4L * size(neighbours) + 16L * size(vec_ids)"
    )
    num_shards, max_shard_bytes = index.agg(F.count("*"), F.max(row_bytes)).first()
    if not num_shards:
        return 1
    shards_per_bundle = max(bundle_bytes // max_shard_bytes, 1)
    return max(-(-num_shards // shards_per_bundle), min(num_shards, at_least))


def _explode_range(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))


def _hash_partition_vectors(
    vectors: DataFrame, group_col: str, row_size: Column, group_size: int
) -> tuple[DataFrame, int]:
    """Hash the distinct valid vectors into groups of about ``group_size``.

    Return the vectors with their group id in ``group_col``, and the number of groups.
    """
    valid_vectors = (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .where("vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)")
        .where("forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))")
    )
    num_groups = (valid_vectors.agg(F.sum(row_size)).first()[0] or 0) // group_size + 1
    group_id = F.pmod(F.xxhash64("vec_id", "embedding"), num_groups).cast("int")
    return valid_vectors.distinct().withColumn(group_col, group_id), num_groups


def _build_shard(rows: pa.Table, config: HnswConfig) -> pa.Table:
    distinct, inverse = np.unique(
        _to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    order = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[order]
    nodes = np.argsort(order)[inverse]
    graph = Graph.build(_scale_to_float32(vectors), config.links, config.build_beam)
    vec_ids = rows["vec_id"].to_numpy()
    id_mapping = (
        vec_ids[np.lexsort((vec_ids, nodes))],
        lengths_to_bounds(np.bincount(nodes)),
    )
    arrays = (
        graph.sizes,
        graph.neighbours,
        vectors.astype("<f8").tobytes(),
        *id_mapping,
    )
    return pa.table(
        to_record_batch(
            [(rows["shard"][0].as_py(), graph.links, *arrays)], _INDEX_SCHEMA
        )
    )


def _search_bundle(
    bundle: pa.Table, block: pa.Table, k: int, selector: _CandidateSelector
) -> pa.Table:
    """Return each query's top ``k`` hits across all shards in a bundle."""
    if not bundle.num_rows or not block.num_rows:
        return pa.table(to_record_batch([], _HITS_SCHEMA))
    shards = [_Shard.read(bundle, row) for row in range(bundle.num_rows)]
    merged = []
    for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        hits = [
            _top_k_hits(_score_candidates(shard, batch, k, selector), k)
            for shard in shards
        ]
        merged.append(_top_k_hits(pa.concat_tables(hits), k))
    return pa.concat_tables(merged)


def _score_candidates(
    shard: _Shard, batch: pa.Table, k: int, selector: _CandidateSelector
) -> pa.Table:
    """Return each query's candidate ids with their exact scores."""
    width = shard.vectors.shape[1]
    queries = _to_matrix(batch["embedding"], width)[:, :width]
    candidates = selector(shard, queries)
    scores = np.column_stack(
        [(queries * shard.vectors[nodes]).sum(axis=1) for nodes in candidates.T]
    )
    query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
    nodes = candidates[query_idx, candidate_idx]
    # Ties go to the smaller id, so take a node's first k ids, plus one in case of a self-match.
    id_counts = np.minimum(np.diff(shard.id_bounds)[nodes], k + 1)
    return pa.table(
        {
            "query_id": np.repeat(batch["vec_id"].to_numpy()[query_idx], id_counts),
            "vec_id": shard.vec_ids[ranges(shard.id_bounds[nodes], id_counts)],
            "score": np.repeat(scores[query_idx, candidate_idx], id_counts),
        }
    )


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` hits, excluding self-matches."""
    query_ids, vec_ids, scores = (hits[name].to_numpy() for name in _HITS_SCHEMA.names)
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[vec_ids[order] != query_ids[order]]
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return hits.take(order[ranks < k])


def _to_matrix(embeddings: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_width)))
    indices = row_indices(lengths_to_bounds(lengths)), ranges(
        np.zeros_like(lengths), lengths
    )
    matrix[indices] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _scale_to_float32(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale by the maximum absolute value and cast to float32. Scaling does not affect ranking."""
    max_abs = np.abs(matrix).max(axis=axis, keepdims=True)
    return (matrix / np.where(max_abs > 0, max_abs, 1)).astype(np.float32)
