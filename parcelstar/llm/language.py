"""Language identification from averaged subword embeddings (Joulin et al., 2017).

Each text is represented by the mean embedding of its hashed byte n-grams and classified with a
linear softmax layer. A holdout set calibrates the probabilities and the rejection thresholds.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.arrays import lengths_to_bounds, row_sums, softmax
from parcelstar.llm.batches import iter_chunks, with_text_columns
from parcelstar.llm.selection import SampleLimit, collect_training_sample
from parcelstar.llm.words import text_bytes

UNDETERMINED = "und"
SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 18

_LETTER = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], "u1"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Each SGD step uses one random passage, to cover short texts too.

    One in every ``calibrate_every`` texts is held out for calibration. ``precision`` is the target
    for accepted holdout predictions, met where possible by rejecting low-confidence ones.
    """

    dimensions: int = 16
    steps: int = 30_000
    learning_rate: float = 0.5
    passage_subwords: tuple[int, int] = (16, 512)
    calibrate_every: int = 8
    precision: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling parameters and rejection thresholds.

    Logits are multiplied by ``scale * subwords ** growth``, so longer texts get higher confidence.
    A text is rejected if its top probability is below ``min_score``, or if the fraction of its
    subwords seen in training is below ``min_known``, as happens with an unseen script.
    """

    scale: float = 1.0
    growth: float = 0.0
    min_score: float = 0.5
    min_known: float = 0.0

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return softmax(logits * (self.scale * lengths**self.growth)[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``embeddings`` has one row per hash bucket, and ``known`` flags the buckets seen in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    known: np.ndarray
    calibration: Calibration = Calibration()

    def identify(self, texts: pa.Array) -> dict[str, np.ndarray]:
        logits, coverage, lengths = self.evidence(*hash_subwords(texts))
        probabilities = self.calibration.probabilities(logits, lengths)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        preds = np.where(
            has_letter, np.array(self.languages)[logits.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(preds == UNDETERMINED, 0.0, probabilities.max(axis=1))
        uncertain = (score < self.calibration.min_score) | (
            coverage < self.calibration.min_known
        )
        return {"lang_pred": preds, "score": score, "rejected": uncertain | ~has_letter}

    def evidence(
        self, buckets: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each text's logits, fraction of known subwords and subword count."""
        tables, output = self._tables
        lengths = np.maximum(np.diff(bounds), 1)
        buckets = buckets.astype(np.intp)
        sums = np.column_stack(
            [row_sums(table.take(buckets), bounds) for table in tables]
        )
        means = sums / lengths[:, None]
        return means[:, 1:] @ output, means[:, 0], lengths

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The lookup tables to average, and the output weights to apply to the result.

        Both layers are linear, so they are premultiplied when few languages make that smaller.
        """
        embeddings, output = self.embeddings, self.output
        if len(self.languages) < len(output):
            embeddings = embeddings @ output
            output = np.eye(len(self.languages))
        return np.ascontiguousarray(np.column_stack([self.known, embeddings]).T), output


def fit_language_model(
    docs: DataFrame,
    limit: SampleLimit = SampleLimit(),
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on a sample bounded by ``limit``.

    Sampling favours rare languages, which a uniform sample would miss and the model would reject.
    Rows with no label or no letters are ignored, and duplicates count once. With no training data,
    the model labels every text undetermined and rejects only those without letters.
    """
    labelled = docs.select("text", F.col("lang").cast("string")).dropna()
    sample = collect_training_sample(
        labelled.where(F.col("text").rlike(_LETTER)), limit, classes="lang"
    )
    if not sample.num_rows:
        zeros = np.zeros((1 << BUCKET_BITS, 1), np.float32)
        lenient = Calibration(min_score=0.0)
        return LanguageModel(
            (UNDETERMINED,), zeros, np.zeros((1, 1)), zeros[:, 0] > 0, lenient
        )

    texts = sample["text"].combine_chunks()
    languages, first_indices, labels = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_inverse=True
    )
    is_holdout = np.arange(len(texts)) % training.calibrate_every == 0
    is_holdout[first_indices] = False
    model = _descend(
        tuple(languages), texts.filter(~is_holdout), labels[~is_holdout], training
    )
    if not is_holdout.any():
        return model
    calibration = _calibrate(
        model, texts.filter(is_holdout), labels[is_holdout], training
    )
    return replace(model, calibration=calibration)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, its probability ``score``, and ``rejected``, without a shuffle.

    Rejected texts still get their most likely language, with ties broken alphabetically. Null texts
    and texts without letters are labelled ``und``, score 0 and are rejected. Texts are not
    truncated, and identical texts get identical results. All rows and other columns are preserved;
    empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.identify(texts), schema
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the documents that ``identify_languages`` rejects, leaving columns unchanged."""
    wrapped = docs.select("text", F.struct("*").alias("row"))
    return identify_languages(wrapped, model).where("NOT rejected").select("row.*")


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all n-grams in text order, and each text's offsets into them.

    Words are lower-cased and padded with a space on each side. N-grams never span two words.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    padded = np.insert(_LETTERS_ONLY.take(data), offsets[:-1], _SPACE)
    num_bytes = len(padded)
    max_size = max(SUBWORD_BYTES)
    padded = np.append(padded, np.full(max_size, _SPACE, np.uint8))
    is_letter = padded != _SPACE

    buckets = np.empty((num_bytes, len(SUBWORD_BYTES)), np.uint32)
    valid = np.empty(buckets.shape, bool)
    packed = padded[:num_bytes].astype(np.uint32)
    in_word = is_letter[:num_bytes] | is_letter[1 : num_bytes + 1]
    for column, size in enumerate(SUBWORD_BYTES):
        packed = packed << 8 | padded[size - 1 : num_bytes + size - 1]
        buckets[:, column] = packed * 0x9E3779B1 >> (32 - BUCKET_BITS)
        valid[:, column] = in_word
        in_word = in_word & is_letter[size - 1 : num_bytes + size - 1]
    valid_indices = np.flatnonzero(valid)
    text_starts = (offsets + np.arange(len(offsets))) * len(SUBWORD_BYTES)
    return buckets.take(valid_indices), np.searchsorted(valid_indices, text_starts)


def _iter_subwords(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's subwords, hashing in chunks as they take ten times the text's memory."""
    for chunk in iter_chunks(texts):
        buckets, bounds = hash_subwords(texts[chunk])
        yield from np.split(buckets, bounds[1:-1])


def _sample_passage(
    subwords: np.ndarray, training: TrainingConfig, rng: np.random.Generator
) -> np.ndarray:
    min_size, max_size = training.passage_subwords
    size = int(min_size * (max_size / min_size) ** rng.random())
    start = int(rng.random() * max(len(subwords) - size + 1, 1))
    return subwords[start : start + size].copy()


def _descend(
    languages: tuple[str, ...],
    texts: pa.Array,
    labels: np.ndarray,
    training: TrainingConfig,
) -> LanguageModel:
    """Train with SGD on cross-entropy loss, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    rows = rng.integers(len(texts), size=training.steps)
    passages = []
    doc_freq = np.zeros(1 << BUCKET_BITS, np.int32)
    for subwords, num_draws in zip(
        _iter_subwords(texts), np.bincount(rows, minlength=len(texts))
    ):
        passages.append(
            [_sample_passage(subwords, training, rng) for _ in range(num_draws)]
        )
        doc_freq[subwords] += 1

    embeddings = np.zeros((1 << BUCKET_BITS, training.dimensions), np.float32)
    output = rng.normal(size=(training.dimensions, len(languages))).astype(np.float32)
    for step, row in enumerate(rows):
        buckets, counts = np.unique(passages[row].pop(), return_counts=True)
        term_freq = (counts / counts.sum()).astype(np.float32)
        vectors = embeddings.take(buckets, axis=0)
        hidden = term_freq @ vectors
        errors = softmax(hidden @ output)
        errors[labels[row]] -= 1
        errors *= training.learning_rate * (1 - step / training.steps)
        embeddings[buckets] = vectors - term_freq[:, None] * (output @ errors)
        output -= hidden[:, None] * errors

    # Require two texts per subword, so one mislabelled text cannot make a foreign script known.
    return LanguageModel(languages, embeddings, output, doc_freq >= min(len(texts), 2))


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> Calibration:
    """Fit the temperature on full texts and sampled passages, and the thresholds on full texts."""
    rng = np.random.default_rng(training.seed)
    outputs = [
        model.evidence(example, lengths_to_bounds([len(example)]))
        for subwords in _iter_subwords(texts)
        for example in (subwords, _sample_passage(subwords, training, rng))
    ]
    full_text_rows = slice(0, None, 2)
    logits, coverage, lengths = map(np.concatenate, zip(*outputs, strict=True))
    # Platt's label smoothing avoids overconfidence when the sample happens to have no errors.
    epsilon = 1 / (len(outputs) + len(model.languages))
    targets = (
        np.eye(len(model.languages))[np.repeat(labels, 2)] * len(outputs) * epsilon
        + epsilon
    )

    def loss(calibration: Calibration) -> float:
        return -(
            targets * np.log(calibration.probabilities(logits, lengths) + 1e-300)
        ).sum()

    grid = product(np.geomspace(1 / 64, 4, 25), (0.0, 0.1, 0.2, 0.3, 0.4, 0.5))
    best = min((Calibration(scale, growth) for scale, growth in grid), key=loss)
    probabilities = best.probabilities(logits, lengths)[full_text_rows]
    scores = probabilities.max(axis=1)
    correct = probabilities.argmax(axis=1) == labels
    return replace(
        best,
        min_score=max(
            best.min_score, _find_score_threshold(scores, correct, training.precision)
        ),
        min_known=np.quantile(coverage[full_text_rows], 0.01) / 2,
    )


def _find_score_threshold(
    scores: np.ndarray, correct: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold that achieves ``precision``, or 0 if unnecessary or unachievable.

    Label noise looks like errors at every score, and rejecting valid texts does not fix it. So
    accuracy below the threshold must also be closer to 50% than to the overall accuracy.
    """
    order = np.argsort(-scores)
    num_accepted = np.arange(1, len(order) + 1)
    num_correct = np.cumsum(correct[order])
    cutoffs = np.flatnonzero(num_correct >= precision * num_accepted)
    if not len(cutoffs):
        return 0.0
    cutoff = max(
        cutoffs[-1], np.argmax(num_correct - num_accepted * (correct.mean() + 0.5) / 2)
    )
    return scores[order[cutoff]] if cutoff < len(order) - 1 else 0.0
