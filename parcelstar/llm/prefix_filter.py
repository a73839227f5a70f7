"""Exact set similarity join filters that prune pairs of shingle sets without a full comparison.

The prefix, size and position filters are from Xiao et al. (2008), the bitmap filter from Sandes,
Teodoro and Melo (2017). None of them drops a pair that meets the similarity threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelstar.operators.joins import lookup_join

TURNS = 1 << 40

_BITMAP_WORDS = 4


def build_prefix_entries(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Index the shingles that could be the rarest a node shares with a match in another component.

    Shingles are ordered by the number of components containing them. ``reach`` counts a node's
    shingles from this one to the most frequent, an upper bound on any overlap starting here. A mostly
    unique text has no entries, however many other texts share a passage with it. The smaller node of
    a pair, the centre, needs a higher ``reach``; qualifying entries get the node's pseudorandom
    priority in ``turn``.
    """
    postings = shingle_sets.selectExpr(
        "node",
        "component",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    frequencies = postings.groupBy("shingle").agg(
        F.count_distinct("component").alias("spread")
    )
    rank_window = Window.partitionBy("node").orderBy(F.desc("spread"), "shingle")
    node_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = F.pmod(F.shiftright("shingle", 6), _BITMAP_WORDS)
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = [
        F.bit_xor(F.when(word_index == n, bit).otherwise(0))
        for n in range(_BITMAP_WORDS)
    ]
    in_centre_prefix = (100 + threshold_pct) * F.col(
        "reach"
    ) >= 2 * threshold_pct * F.col("size")
    return (
        lookup_join(postings, frequencies.where("spread > 1"), "shingle", "inner")
        .withColumns(
            {
                "reach": F.row_number().over(rank_window).cast("long"),
                "shared": F.count("*").over(node_window),
                "bitmap": F.array(*(bits.over(node_window) for bits in bitmap)),
            }
        )
        .where(100 * F.col("reach") >= threshold_pct * F.col("size"))
        .withColumn("turn", F.when(in_centre_prefix, F.pmod(F.xxhash64("node"), TURNS)))
        .drop("spread")
    )


def estimate_workload(entries: DataFrame, is_centre: Column) -> tuple[float, float]:
    """Count the entries and the cross-component (entry, centre) pairs without running the join."""
    return (
        entries.groupBy("shingle", "component")
        .agg(
            F.count("*").cast("decimal(20,0)").alias("n"),
            F.count_if(is_centre).alias("centres"),
        )
        .groupBy("shingle")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(n) * sum(centres) - sum(n * centres) AS meetings"),
        )
        .selectExpr("double(sum(n))", "double(sum(meetings))")
        .first()
    )


def find_candidate_pairs(
    entries: DataFrame, is_centre: Column, threshold_pct: int
) -> DataFrame:
    """Return candidate pairs of a centre ``a`` in ``rival`` and a node ``b`` in ``component``.

    Nodes are first joined to centres grouped by component and size. Only groups that pass the filters
    are expanded to individual centres, so pairs within a component are never generated.
    """
    group_keys = ["shingle", "rival", "size_a"]
    centre_cols = (
        f"{name} AS {name}_a" for name in ("size", "reach", "shared", "bitmap")
    )
    centres = entries.where(is_centre)
    centres = centres.selectExpr(
        "shingle", "component AS rival", "node AS a", *centre_cols
    )

    def meets_threshold(overlap: Column) -> Column:
        return (100 + threshold_pct) * overlap >= threshold_pct * F.expr(
            "size + size_a"
        )

    hamming_dist = sum(
        F.expr(f"bit_count(bitmap[{n}] ^ bitmap_a[{n}])") for n in range(_BITMAP_WORDS)
    )
    is_candidate = F.expr("component <> rival AND size_a <= size") & meets_threshold(
        F.col("reach")
    )
    matched = lookup_join(
        entries, centres.select(group_keys).distinct(), "shingle", "inner"
    ).where(is_candidate)
    return (
        lookup_join(matched, centres, group_keys, "inner")
        .where(F.expr("size_a < size OR a < node") & meets_threshold(F.col("reach_a")))
        .where(meets_threshold((F.expr("shared + shared_a") - hamming_dist) / 2))
        .selectExpr("a", "node AS b", "component", "rival")
    )
