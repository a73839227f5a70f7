"""Near-duplicate document clustering using MinHash LSH buckets and star-shaped candidate edges.

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one node.
2. In each bucket, compare every node with the centre, the node with the smallest id. A bucket of
   n nodes therefore takes n - 1 comparisons, each on the full shingle sets.
3. A bucket is resolved if its non-centre nodes end up in one component. Nodes in the remaining
   buckets, typically texts that share a passage, go through an exact prefix filter so that no edge
   is missed because of a dissimilar centre. The few that pass become centres in later rounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.batches import with_text_columns
from parcelstar.llm.minhash import MinHashConfig
from parcelstar.llm.prefix_filter import (
    TURNS,
    build_prefix_entries,
    find_candidate_pairs,
    estimate_workload,
)
from parcelstar.llm.selection import filter_by_ids
from parcelstar.operators.components import connected_components
from parcelstar.operators.joins import lookup_join
from parcelstar.sources.tables import CheckpointChain, materialize, materialized

# Approximate number of centres compared with each prefix entry in the first prefix-filter round.
FIRST_MEETINGS = 64


def group_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Documents are linked if the Jaccard similarity of their shingle sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null texts and texts without words are never linked. Nor are rows with a null id, which get a
    null component and are kept. Duplicate rows are preserved, other columns are ignored, and empty
    input gives empty output. Texts are compared in full regardless of length.
    """
    texts = docs.select("doc_id", "text")
    sketch_schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(
        with_text_columns(texts, minhash.sketch, sketch_schema).drop("text"), "sketches"
    )
    nodes = (
        sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"))
    )
    components = _find_components(nodes, texts, minhash)
    digest_components = _with_component(nodes.select("digest", "node"), components)
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("component", "doc_id"))
    return (
        lookup_join(sketches.drop("buckets"), digest_components, "digest")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one document per near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. See ``group_near_duplicates`` for other cases.
    """
    doc_status = (
        group_near_duplicates(docs, minhash)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    )
    duplicates = materialize(doc_status.where("NOT kept OR rows > 1"), "duplicates")
    unique_docs = filter_by_ids(docs, duplicates.select("doc_id"), "left_anti")
    repeated_ids = duplicates.where("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""
    percent = minhash.threshold_percent
    with (
        materialized(_shared_buckets(nodes), "buckets") as members,
        materialized(
            _compute_shingle_sets(members, texts, minhash), "shingles"
        ) as sets,
    ):
        non_centres = members.where("node <> centre")
        star_edges = non_centres.selectExpr("centre AS a", "node AS b")
        components = connected_components(_confirmed(star_edges, sets, percent))
        unresolved = sets.join(_find_unresolved_nodes(non_centres, components), "node")
        return _merge_linked_components(
            components, build_prefix_entries(unresolved, percent), sets, percent
        )


def _merge_linked_components(
    components: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Use each node in ``prefixes`` as a centre once, and merge the components that are linked.

    One round is usually enough. When many texts are similar, each round processes only a fraction
    of the centres, so later rounds can skip pairs already merged. The budget doubles every round.
    """
    prefix_chain = CheckpointChain("prefixes")
    component_chain = CheckpointChain("components")
    start, budget = 0, FIRST_MEETINGS
    while start < TURNS:
        prefixes = prefix_chain.store(prefixes)
        num_entries, num_comparisons = estimate_workload(
            prefixes, F.col("turn") >= start
        )
        if not num_comparisons:
            break
        end = min(
            start + 1 + int((TURNS - start) * budget * num_entries / num_comparisons),
            TURNS,
        )
        candidates = find_candidate_pairs(
            prefixes, F.col("turn").between(start, end - 1), percent
        )
        edges = _confirmed(candidates, sets, percent).selectExpr(
            "component AS a", "rival AS b"
        )
        merged = connected_components(edges)
        if not merged.isEmpty():
            components = component_chain.store(
                _relabel_components(components, merged).unionByName(merged)
            )
            prefixes = _relabel_components(prefixes, merged)
        start, budget = end, 2 * budget
    return components


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``centre`` for all buckets with more than one node."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    bounds = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.max("node").alias("last")
    )
    return lookup_join(
        members, bounds.where("centre < last").drop("last"), "bucket", "inner"
    )


def _compute_shingle_sets(
    members: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Recompute shingle sets for the few candidate nodes, as the sets are larger than the texts."""
    candidate_texts = filter_by_ids(texts, members.select("node").distinct()).distinct()
    sets = with_text_columns(candidate_texts, minhash.full_sets, "shingles array<long>")
    return sets.selectExpr("doc_id AS node", "shingles")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold."""
    pairs = lookup_join(pairs.distinct(), sets.toDF("a", "of_a"), "a", "inner")
    pairs = lookup_join(pairs, sets.toDF("b", "of_b"), "b", "inner")
    overlap = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    return pairs.where((100 + percent) * overlap >= percent * total_size).drop(
        "of_a", "of_b"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(rows, components, "node").withColumn(
        "component", F.coalesce("component", "node")
    )


def _relabel_components(rows: DataFrame, merged: DataFrame) -> DataFrame:
    joined = lookup_join(
        rows, merged.selectExpr("node AS component", "component AS into"), "component"
    )
    return joined.withColumn("component", F.coalesce("into", "component")).drop("into")


def _find_unresolved_nodes(non_centres: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with another component but were not compared with it."""
    labelled = _with_component(non_centres, components)
    buckets = labelled.groupBy("bucket").agg(
        F.expr("min(component) < max(component) AS mixed")
    )
    unresolved = lookup_join(labelled, buckets.where("mixed"), "bucket", "inner")
    return unresolved.select("node", "component").distinct()
