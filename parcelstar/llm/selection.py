"""Training sampling and id filtering for a corpus, without shuffling the text column."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from parcelstar.llm.batches import text_or_empty
from parcelstar.operators.joins import lookup_join
from parcelstar.sources.tables import materialized

MAX_BROADCAST_IDS = 4_000_000
RARE_CLASS_FRACTION = 0.02


@dataclass(frozen=True)
class SampleLimit:
    """Size limits for a training sample, which also bound the data collected to the driver."""

    rows: int = 20_000
    text_bytes: int = 24 << 20


def collect_training_sample(
    rows: DataFrame, limit: SampleLimit, classes: str | None = None
) -> pa.Table:
    """Collect a sample of the distinct ``rows``, with untruncated texts, sorted by row hash.

    Sampling is hash-based, so duplicates count once and the input partitioning does not matter.
    Texts that exceed the remaining byte budget are skipped. The sample is uniform unless a
    ``classes`` column is given, in which case classes below ``RARE_CLASS_FRACTION`` are
    oversampled as if they made up that fraction.
    """
    keyed = rows.withColumn("text", text_or_empty()).withColumn(
        "_draw", F.xxhash64(*rows.columns)
    )
    hashes, remaining_bytes = [], limit.text_bytes
    for row_hash, size in _sample_row_hashes(keyed, limit.rows, classes):
        if size <= remaining_bytes:
            hashes.append(row_hash)
            remaining_bytes -= size
    hashes_df = rows.sparkSession.createDataFrame(
        pa.table({"_draw": np.array(hashes, np.int64)})
    )
    sample_df = keyed.join(F.broadcast(hashes_df), "_draw", "left_semi").dropDuplicates(
        ["_draw"]
    )
    return sample_df.toArrow().sort_by("_draw").drop_columns("_draw")


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, or exclude them with ``left_anti``.

    ``ids`` is counted first, so it should be cheap to read. Up to ``MAX_BROADCAST_IDS`` ids are
    broadcast to avoid shuffling the texts; larger sets fall back to a shuffle join.
    """
    if ids.count() <= MAX_BROADCAST_IDS:
        broadcast_ids = F.broadcast(ids.toDF("listed"))
        return docs.join(broadcast_ids, docs["doc_id"] == broadcast_ids["listed"], how)
    nested_df = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(nested_df, ids.toDF("doc_id"), "doc_id", how).select("row.*")


def _sample_row_hashes(
    keyed: DataFrame, max_rows: int, classes: str | None
) -> list[Row]:
    """Return the hash and text size of the first ``max_rows`` rows in sampling order."""
    size = F.max(F.octet_length("text")).alias("size")
    if classes is None:
        return (
            keyed.groupBy("_draw").agg(size).orderBy("_draw").limit(max_rows).collect()
        )
    distinct_df = keyed.groupBy("_draw", F.xxhash64(classes).alias("class")).agg(size)
    with materialized(distinct_df, "draws") as hashes_df:
        counts_df = lookup_join(hashes_df, hashes_df.groupBy("class").count(), "class")
        rare_threshold = F.lit(RARE_CLASS_FRACTION * hashes_df.count())
        sort_key = (F.col("_draw") / 2.0**64 + 0.5) * F.least("count", rare_threshold)
        return (
            counts_df.orderBy(sort_key, "_draw")
            .limit(max_rows)
            .select("_draw", "size")
            .collect()
        )
