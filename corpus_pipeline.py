"""Preprocess raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last returns a DataFrame of documents.

Usage: ``python corpus_pipeline.py --tables <folder> --output <folder>``.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.decontamination import decontaminate
from parcelstar.llm.language import drop_rejected, fit_language_model
from parcelstar.llm.near_duplicates import drop_near_duplicates
from parcelstar.llm.packing import assemble_packs, pack_documents
from parcelstar.llm.pii.detector import default_detector
from parcelstar.llm.pii.redaction import redact
from parcelstar.llm.tokens import Tokenizer
from parcelstar.session import build_session
from parcelstar.sources import files
from parcelstar.sources.tables import ParquetFolder, CheckpointChain


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop any document it rejects.

    Null and empty texts are dropped. Unlabelled documents are scored like labelled ones.
    """
    return drop_rejected(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in ``benchmark`` and drop documents that are mostly contaminated."""
    return _update_char_counts(
        decontaminate(docs, ParquetFolder(spark, sf_dir)["benchmark"])
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped."""
    return _update_char_counts(redact(docs, default_detector()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a pack. No tokens are dropped."""
    return pack_documents(docs, Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    Extra columns pass through until packing. Empty input produces an empty result.
    """
    docs = ParquetFolder(spark, sf_dir)["documents"]
    checkpoints = CheckpointChain("corpus")
    for _, stage in STAGES:
        docs = checkpoints.store(stage(spark, docs, sf_dir))
    return docs


def publish(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like ``run``, but write every stage's output to ``folder`` and return the packed token ids.

    Each stage is written to ``<name>.parquet`` and the token ids to ``sequences.parquet``. Writes
    are atomic, so an interrupted run resumes after its last completed stage. The input must not
    change between attempts; a ``folder`` created for a different input path is rejected.
    """
    marker_path = f"{folder}/input.txt"
    input_path = files.qualify_path(spark, sf_dir)
    if not files.exists(spark, marker_path):
        files.create_text_atomically(spark, marker_path, input_path)
    if (recorded_input := files.read_text(spark, marker_path)) != input_path:
        raise FileExistsError(f"{folder} holds results for {recorded_input}")
    results = [ParquetFolder(spark, sf_dir)["documents"]]
    for name, stage in STAGES:
        results.append(
            _materialize_stage(
                spark, folder, name, partial(stage, spark, results[-1], sf_dir)
            )
        )
    cleaned_docs, chunks = results[-2:]
    build_sequences = partial(assemble_packs, cleaned_docs, chunks, Tokenizer.load())
    return _materialize_stage(spark, folder, "sequences", build_sequences)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a directory of tables and publish the results."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    arguments = parser.parse_args(argv)
    publish(build_session(arguments.master), arguments.tables, arguments.output)


def _materialize_stage(
    spark: SparkSession, folder: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        with files.appearing_at_once(spark, path) as temp_path:
            compute().write.parquet(temp_path)
    return spark.read.parquet(path)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, keeping the existing value where the text is null."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


if __name__ == "__main__":
    main()
