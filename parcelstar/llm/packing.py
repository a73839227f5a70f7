"""Pack documents into training sequences using best-fit bin packing with conflicts.

A sequence should mix sources and never contain duplicate texts, which would teach a model to copy.
Documents are hash-partitioned into pools of bounded size, so a skewed source or cluster is spread
across all pools, and each pool is packed by one task.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.arrays import lengths_to_bounds, ranges
from parcelstar.llm.batches import configure_workers, with_text_columns
from parcelstar.llm.tokens import Tokenizer, count_tokens
from parcelstar.operators.joins import lookup_join
from parcelstar.sources.tables import materialize

CAPACITY = 2048
POOL_PIECES = 4096


@dataclass(slots=True)
class _Bin:
    """State of one bin. ``sources`` and ``clusters`` are bitmaps used to detect conflicts."""

    sources: int = 0
    clusters: int = 0
    pieces: int = 0


def pack_best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int
) -> list[tuple[int, int, int]]:
    """Place each ``(size, source bit, cluster bit)`` in order; return its bin, position and offset.

    Open bins are sorted by residual capacity. The search starts at the first bin with enough room
    and stops at the first with no source or cluster conflict. Ties go to the oldest bin.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    placements = []
    for size, source, cluster in pieces:
        start = bisect_left(open_bins, (size, 0))
        for i, (residual, bin_id) in enumerate(islice(open_bins, start, None), start):
            target_bin = bins[bin_id]
            if not (target_bin.sources & source or target_bin.clusters & cluster):
                del open_bins[i]
                break
        else:
            residual = capacity
            bin_id = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        placements.append((bin_id, target_bin.pieces, capacity - residual))
        target_bin.sources |= source
        target_bin.clusters |= cluster
        target_bin.pieces += 1
        if residual > size:
            insort(open_bins, (residual - size, bin_id))
    return placements


def pack(
    lengths: DataFrame,
    capacity: int = CAPACITY,
    pool_pieces: int = POOL_PIECES,
    per_source: int = 1,
) -> DataFrame:
    """Pack rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster``; other columns are ignored.

    Documents longer than ``capacity`` are split into full pieces plus a remainder, so no tokens are
    lost. Returns one row per piece: ``pack_id``, ``position``, ``pack_offset``, ``doc_id``,
    ``doc_offset``, ``n_tokens``, ``source`` and ``cluster``. Pack ids are not consecutive.

    A pack holds at most one piece per cluster and ``per_source`` pieces per source; nulls never
    conflict. A source with many short texts needs a higher limit to fill its packs.
    Pieces are placed longest first, with ties broken by ascending id. A pool's most frequent source
    or cluster is placed first if that yields fewer packs. Duplicate rows are each packed. Rows with
    a zero or null token count are dropped, and empty input gives an empty result.
    """
    if per_source < 1:
        raise ValueError("per_source must be at least 1")
    doc_sizes = lengths.select(
        "doc_id", F.col("n_tokens").cast("long"), "source", "cluster"
    )
    pieces = (
        doc_sizes.where("n_tokens > 0")
        .groupBy(*doc_sizes.columns)
        .count()
        .withColumn(
            "doc_offset", F.expr(f"explode(sequence(0, n_tokens - 1, {capacity}))")
        )
        .withColumn("n_tokens", F.expr(f"least(n_tokens - doc_offset, {capacity})"))
    )
    pieces = materialize(pieces, "pieces")
    n_pools = (pieces.agg(F.sum("count")).first()[0] or 0) // pool_pieces + 1
    # Duplicate rows share a hash, so distribute them round-robin starting from their base pool.
    base_pool = F.hash("doc_id", "doc_offset", "cluster")
    pooled = (
        pieces.withColumn(
            "turn", F.expr(f"explode(sequence(0, least(count, {n_pools}) - 1))")
        )
        .withColumn("count", F.expr(f"(count - turn + {n_pools - 1}) DIV {n_pools}"))
        .withColumn("pool", F.pmod(base_pool + F.col("turn"), n_pools))
    )
    schema = pooled.selectExpr(
        "0L AS pack_id",
        "0L AS position",
        "0L AS pack_offset",
        *("doc_id", "doc_offset", "n_tokens", "source", "cluster"),
    ).schema.toNullable()
    configure_workers(lengths.sparkSession)
    return pooled.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity, per_source).select(schema.names), schema
    )


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY, per_source: int = 1
) -> DataFrame:
    """``pack`` documents by token count and ``source``, treating exact duplicates as a cluster.

    Every document gets an end-of-text token, so a null or empty text is a one-token piece. To keep
    near duplicates apart, call ``pack`` with their ``component_id`` as the cluster.
    """
    return pack(
        count_tokens(_cluster_by_text_hash(docs), tokenizer),
        capacity,
        per_source=per_source,
    )


def assemble_packs(
    docs: DataFrame, pieces: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Build token sequences for ``pieces`` produced by ``pack_documents`` with the same arguments.

    Returns one row per pack: ``pack_id``, unpadded ``token_ids``, and the ``doc_ids`` and exclusive
    ``ends`` of its pieces in order, which a trainer uses to build the attention mask.

    Duplicate rows are tokenised identically and appear at every placement. Null ids are preserved,
    and empty ``pieces`` gives an empty result. The job fails if a piece is missing from ``docs``.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    tokenized = with_text_columns(
        _cluster_by_text_hash(docs),
        lambda texts: {
            "parts": _split_token_ids(*tokenizer_bc.value.encode(texts), capacity)
        },
        "parts array<array<int>>",
    )
    # Use a struct as the join key to make the join null-safe.
    join_key = F.struct("doc_id", "cluster", "doc_offset")
    tokens = (
        tokenized.select(
            "doc_id", "cluster", F.posexplode("parts").alias("number", "ids")
        )
        .withColumn("doc_offset", F.col("number").cast("long") * capacity)
        .select(join_key.alias("piece"), "ids")
        .dropDuplicates(["piece"])
    )
    mismatch_error = F.raise_error(
        "The pieces were not made from these documents with these settings"
    )
    ids = F.when(F.size("ids") == F.col("n_tokens"), F.col("ids")).otherwise(
        mismatch_error
    )
    piece = F.struct(
        F.expr("int(pack_offset + n_tokens) AS end"), "doc_id", ids.alias("ids")
    )
    return (
        lookup_join(pieces.withColumn("piece", join_key), tokens, "piece")
        .groupBy("pack_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("p"))
        .selectExpr(
            "pack_id", "flatten(p.ids) token_ids", "p.doc_id doc_ids", "p.end ends"
        )
    )


def _cluster_by_text_hash(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", "source", F.xxhash64("text").alias("cluster"))


def _split_token_ids(ids: np.ndarray, bounds: np.ndarray, capacity: int) -> pa.Array:
    """Split each text's token ids into pieces of ``capacity`` tokens plus a remainder."""
    counts = -(-np.diff(bounds) // capacity)
    starts = (
        np.repeat(bounds[:-1], counts)
        + ranges(np.zeros_like(counts), counts) * capacity
    )
    pieces = pa.ListArray.from_arrays(np.append(starts, len(ids)), ids.astype(np.int32))
    return pa.ListArray.from_arrays(lengths_to_bounds(counts), pieces)


def _pack_pool(pool: pa.Table, capacity: int, per_source: int) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "doc_offset", "source", "cluster")
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
    pool = pool.take(np.repeat(np.arange(pool.num_rows), pool["count"].to_numpy()))
    conflicts = _bits(pool["source"], per_source), _bits(pool["cluster"], 1)
    pieces = list(zip(pool["n_tokens"].to_pylist(), *conflicts, strict=True))
    # Each piece in the largest conflict group needs its own bin. If opened last, those bins would
    # stay nearly empty, so also try placing that group first.
    conflicts_first = np.argsort(
        ~max(map(_most_common_mask, conflicts), key=np.sum), kind="stable"
    )
    orderings = np.arange(len(pieces)), conflicts_first
    trials = np.array(
        [pack_best_fit((pieces[i] for i in order), capacity) for order in orderings]
    )
    best_trial = trials[:, :, 0].max(axis=1).argmin()
    bin_ids, positions, offsets = trials[best_trial].T
    return (
        pool.take(orderings[best_trial])
        .append_column("pack_id", pa.array(pool["pool"][0].as_py() << 32 | bin_ids))
        .append_column("position", pa.array(positions))
        .append_column("pack_offset", pa.array(offsets))
    )


def _bits(values: pa.ChunkedArray, per_value: int) -> Sequence[int]:
    """Assign equal values round-robin to ``per_value`` conflict bits; 0 means no conflict."""
    slot_cycles = defaultdict(lambda: cycle(range(per_value)))
    slots = [(value, next(slot_cycles[value])) for value in values.to_pylist()]
    conflicts = (
        slot
        for slot, count in Counter(slots).items()
        if count > 1 and slot[0] is not None
    )
    bit_by_slot = {slot: 1 << i for i, slot in enumerate(conflicts)}
    return [bit_by_slot.get(slot, 0) for slot in slots]


def _most_common_mask(bits: Sequence[int]) -> np.ndarray:
    """Return a boolean mask of the pieces with the most frequent nonzero conflict bit."""
    counts = Counter(filter(None, bits))
    most_common_bit = max(counts, key=counts.get, default=None)
    return np.array([bit == most_common_bit for bit in bits])
