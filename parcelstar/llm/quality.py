"""Score text quality with a factorisation machine over hashed words, statistics and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.arrays import row_indices, sigmoid
from parcelstar.llm.batches import iter_chunks, with_text_columns
from parcelstar.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from parcelstar.llm.selection import SampleLimit, collect_training_sample
from parcelstar.llm.words import WHITE_SPACE, TokenizedWords, split_words, text_bytes

WORD_BUCKETS = 1 << 17
METADATA_BUCKETS = 1 << 12
STATISTIC_BINS = 16

# Byte classes whose ratios are used as features. All remaining bytes form one extra class.
_BYTE_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "|<>[]{}=_",
    "#$%&*@^~",
)
_KIND_OF_BYTE = np.array(
    [
        next((n for n, chars in enumerate(_BYTE_KINDS, 1) if chr(b) in chars), 0)
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class FeatureSpace:
    """Feature layout for words, metadata and statistics, each statistic as a bin and a z-score."""

    bin_edges: np.ndarray
    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def fit(cls, statistics: np.ndarray) -> "FeatureSpace":
        if not len(statistics):
            statistics = np.zeros((1, statistics.shape[1]))
        edges = np.quantile(
            statistics, np.arange(1, STATISTIC_BINS) / STATISTIC_BINS, axis=0
        )
        return cls(edges, statistics.mean(axis=0), statistics.std(axis=0) + 0.01)

    @property
    def width(self) -> int:
        return WORD_BUCKETS + METADATA_BUCKETS + len(self.means) * (STATISTIC_BINS + 1)

    def rows(
        self, words: SparseRows, statistics: np.ndarray, metadata: pa.Array
    ) -> SparseRows:
        offsets = (
            WORD_BUCKETS
            + METADATA_BUCKETS
            + np.arange(len(self.means)) * (STATISTIC_BINS + 1)
        )
        bins = (statistics[:, None, :] > self.bin_edges).sum(axis=1)
        z_scores = np.clip((statistics - self.means) / self.deviations, -4, 4)
        hashes = metadata.flatten().to_numpy()
        hashes = hashes.reshape(len(words), len(hashes) // max(len(words), 1))
        indices = [
            offsets + np.zeros_like(bins),
            offsets + 1 + bins,
            WORD_BUCKETS + hashes,
        ]
        values = np.hstack([z_scores, np.ones_like(bins), np.ones_like(hashes)])
        # Word features have unit L2 norm, so scale the statistics to a comparable magnitude.
        return words.extended(np.hstack(indices), values / np.sqrt(len(self.means)))


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier and the names of its input metadata columns."""

    space: FeatureSpace
    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, texts: pa.Array, metadata: pa.Array) -> dict[str, np.ndarray]:
        return {
            "score": sigmoid(
                self.machine.logits(self.space.rows(*extract_features(texts), metadata))
            )
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    limit: SampleLimit = SampleLimit(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier for ``labels.quality`` (0 or 1 per ``doc_id``) on a sample within ``limit``.

    ``metadata`` lists columns of ``docs`` to use as categorical features, with null as its own
    category. Null labels are ignored and duplicates count once. With no training data, every score
    is 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(limit.rows)
    )
    inputs = docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
    sample = collect_training_sample(
        inputs.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id"), limit
    )
    texts = sample["text"].combine_chunks()
    words, statistics = zip(
        *(extract_features(texts[rows]) for rows in iter_chunks(texts)), strict=True
    )
    statistics = np.vstack(statistics)
    space = FeatureSpace.fit(statistics)
    rows = space.rows(
        SparseRows.stacked(words), statistics, sample["metadata"].combine_chunks()
    )
    classifier = FactorisationMachine.fit(
        rows, sample["quality"].to_numpy(), space.width, training
    )
    return QualityModel(space, classifier, tuple(metadata))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of quality 1, in one pass without a shuffle.

    Texts are not truncated, and null is treated as an empty string. Rows with identical text and
    metadata get identical scores. All rows and other columns are preserved, and empty input gives an
    empty result.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs,
        lambda *batch: model_bc.value.score(*batch),
        "score double",
        _hash_metadata(model.metadata),
    )


def extract_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    """Return each text's hashed bag of words, weighted by sqrt term frequency, and its statistics."""
    words = split_words(texts, WHITE_SPACE)
    n_words = np.maximum(words.counts, 1)
    buckets = (words.hashes() % WORD_BUCKETS).astype(np.int64)
    keys, counts = np.unique(
        row_indices(words.bounds) * WORD_BUCKETS + buckets, return_counts=True
    )
    row_ids, bucket_ids = np.divmod(keys, WORD_BUCKETS)
    term_freqs = counts / n_words[row_ids]
    bag = SparseRows(
        bucket_ids,
        np.sqrt(term_freqs),
        np.searchsorted(row_ids, np.arange(len(texts) + 1)),
    )

    lines = split_words(texts, b"\n")
    n_bytes = np.diff(words.offsets)
    statistics = np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(n_bytes / n_words),
            np.log1p(words.counts / np.maximum(lines.counts, 1)),
            np.diff(bag.bounds) / n_words,
            np.bincount(
                row_ids, term_freqs * (counts - 1) / n_words[row_ids], len(texts)
            )
            ** 0.5,
            _repetition_ratio(words, 3),
            _repetition_ratio(lines, 1),
            _byte_class_ratios(texts),
        ]
    )
    return bag, statistics


def _repetition_ratio(tokens: TokenizedWords, run: int) -> np.ndarray:
    """Return each text's ratio of repeated n-grams of length ``run`` to its word or line count."""
    row_ids = row_indices(tokens.bounds)
    n_ngrams = max(len(row_ids) - run + 1, 0)
    keys = np.zeros(n_ngrams, np.uint64)
    for i in range(run):
        keys = (
            keys + tokens.codes[i : i + n_ngrams].astype(np.uint64)
        ) * 0x9E3779B97F4A7C15
    keys = row_ids[:n_ngrams] << 48 | (keys >> 16).astype(np.int64)
    keys = np.sort(keys[row_ids[:n_ngrams] == row_ids[run - 1 :]])
    repeats = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 48, minlength=len(tokens.counts)
    )
    return repeats / np.maximum(tokens.counts, 1)


def _byte_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    n_classes = len(_BYTE_KINDS) + 1
    indices = np.repeat(
        np.arange(len(texts)) * n_classes, np.diff(offsets)
    ) + _KIND_OF_BYTE.take(data)
    counts = np.bincount(indices, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]


def _hash_metadata(metadata: Sequence[str]) -> Column:
    hashes = [F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in metadata]
    return F.array(*(F.pmod(value, METADATA_BUCKETS) for value in hashes)).cast(
        "array<long>"
    )
