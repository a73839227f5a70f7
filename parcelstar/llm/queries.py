"""Corpus jobs that run each operator on a folder of Parquet tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.decontamination import find_contamination
from parcelstar.llm.language import fit_language_model, identify_languages
from parcelstar.llm.licences import scan_licences
from parcelstar.llm.near_duplicates import group_near_duplicates
from parcelstar.llm.neighbours import build_index, search_index
from parcelstar.llm.packing import pack_documents
from parcelstar.llm.pii.detector import default_detector
from parcelstar.llm.pii.patterns import BASE_KINDS
from parcelstar.llm.pii.redaction import detect_pii
from parcelstar.llm.quality import fit_quality_model, score_quality
from parcelstar.llm.sharding import assign_shards, record_size
from parcelstar.llm.tokens import Tokenizer
from parcelstar.llm.training_order import write_training_order
from parcelstar.sources.files import create_scratch_folder
from parcelstar.sources.tables import ParquetFolder

SHARDS = 40
NEIGHBOURS = 20
QUERY_EVERY = 20


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding a third out of training for evaluation."""
    tables = ParquetFolder(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    char_count = F.when(
        F.isnotnull("text"), F.coalesce("n_chars", F.length("text"))
    ).otherwise(0)
    docs = tables["documents"].withColumn("size_class", F.floor(F.log1p(char_count)))
    model = fit_quality_model(
        docs, tables["labels"].where(~held_out), metadata=["size_class"]
    )
    scored_df = score_quality(docs, model)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 contiguous shards balanced by byte size."""
    sizes_df = ParquetFolder(spark, sf_dir)["documents"].select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(sizes_df, SHARDS, F.col("size")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def training_order(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as shuffled token shards to ``folder``, and return their index.

    ``folder`` defaults to a scratch folder that exists for the lifetime of the application.
    """
    folder = folder or f"{create_scratch_folder(spark, 'training-order')}/shards"
    return write_training_order(
        ParquetFolder(spark, sf_dir)["documents"], folder, Tokenizer.load()
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of the strict-format matches."""
    pii_df = detect_pii(ParquetFolder(spark, sf_dir)["documents"], default_detector())
    count_cols = [
        F.expr(
            f"bigint(size(filter(pii, span -> span.base AND span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in BASE_KINDS
    ]
    return pii_df.select(
        "doc_id",
        *count_cols,
        F.sha2(_listed(F.filter("pii", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("pii")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap by matched words and matched items."""
    tables = ParquetFolder(spark, sf_dir)
    return find_contamination(tables["documents"], tables["benchmark"]).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign document chunks to packed sequences, mixing sources and separating duplicates."""
    return pack_documents(ParquetFolder(spark, sf_dir)["documents"], Tokenizer.load())


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training."""
    docs = ParquetFolder(spark, sf_dir)["documents"].withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, excluding itself, of each embedding with id divisible by 20."""
    vectors = ParquetFolder(spark, sf_dir)["embeddings"]
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return search_index(build_index(vectors), queries, NEIGHBOURS)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return group_near_duplicates(ParquetFolder(spark, sf_dir)["documents"])


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's declared licences, licence family and matching sentences."""
    return scan_licences(ParquetFolder(spark, sf_dir)["documents"]).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "licence_family",
        F.array_join("licence_sentences", ",").alias("licence_sentences"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC32 of ``doc_id``, so other tools can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )


def _listed(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
