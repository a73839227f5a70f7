from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelstar.llm import queries
from parcelstar.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
)
from parcelstar.llm.quality import fit_quality_model, score_quality
from parcelstar.sources.tables import ParquetFolder, literal_table
from tests.building import collect_as_dict, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    get_preserved_columns,
    prose,
    with_conflicting_columns,
)

SHORT_TRAINING = TrainingConfig(steps=4000)


def labels(spark, rows):
    return literal_table(spark, rows, "doc_id long, quality int")


def test_logits_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    features = np.array([0, 3, 4, 8, 2, 1, 5])
    rows = SparseRows(features, rng.normal(size=7), np.array([0, 4, 4, 5, 7]))
    expected = []
    for row in range(len(rows)):
        entries = list(zip(*rows[row]))
        pairs = combinations(entries, 2)
        interaction = sum(
            model.factors[i] @ model.factors[j] * x * y for (i, x), (j, y) in pairs
        )
        expected.append(
            0.3 + sum(model.weights[i] * x for i, x in entries) + interaction
        )
    assert model.logits(rows) == pytest.approx(expected)


def test_classifies_held_out_sample_documents(spark, sample_dir):
    scored_df = queries.quality_scores(spark, sample_dir)
    labelled_pdf = scored_df.join(
        ParquetFolder(spark, sample_dir)["labels"], "doc_id", "left"
    ).toPandas()
    assert labelled_pdf.doc_id.is_unique and labelled_pdf.score.between(0, 1).all()
    assert labelled_pdf.held_out.mean() == pytest.approx(1 / 3, abs=0.05)
    for quality, rows in labelled_pdf[labelled_pdf.held_out].groupby("quality"):
        assert (rows.predicted == quality).mean() >= 0.9


def test_learns_interaction_between_words_and_metadata(spark):
    # Neither language nor source is predictive on its own, so no linear model beats chance.
    doc_ids = range(400)
    texts = [prose(n, 30, ("aa", "bb")[n % 2]) for n in doc_ids]
    docs = documents(spark, texts, source=[("web", None)[n // 2 % 2] for n in doc_ids])
    true_labels = {n: (n + n // 2) % 2 for n in doc_ids}
    model = fit_quality_model(
        docs,
        labels(spark, list(true_labels.items())[:300]),
        ["source"],
        training=SHORT_TRAINING,
    )
    scores = collect_as_dict(
        score_quality(docs.where("doc_id >= 300"), model), "doc_id", "score"
    )
    assert (
        np.mean([round(score) == true_labels[n] for n, score in scores.items()]) >= 0.97
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    # Uppercase texts with exclamation marks are synthetic low-quality examples.
    texts = [
        prose(n) if n % 2 else prose(n).upper().replace(" ", "!! ") for n in range(40)
    ]
    label_rows = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
        (40, 0),
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, None]))
    model = fit_quality_model(
        docs.withColumn("quality", F.lit(7)),
        labels(spark, label_rows),
        training=SHORT_TRAINING,
    )

    text_with_low_quality_tail = prose(50, 300) + (" " + texts[0]) * 2000
    edge_cases = [None, "", prose(51), prose(51), text_with_low_quality_tail]
    scored_df = score_quality(
        with_conflicting_columns(
            documents(spark, edge_cases, doc_id=[None, 1, 2, 2, 3])
        ),
        model,
    )
    assert get_preserved_columns(scored_df) == set(CONFLICTING_COLUMNS) - {"score"}
    null_score, empty_score, good_score, duplicate_score, long_score = (
        score for _, score in rows_of(scored_df, "doc_id", "score")
    )
    assert (
        null_score == empty_score and good_score == duplicate_score > 0.5 > long_score
    )


def test_handles_empty_labels_and_documents(spark):
    model = fit_quality_model(documents(spark, []), labels(spark, []), ["source"])
    assert (
        rows_of(score_quality(documents(spark, ["a b", None]), model), "score")
        == [(0.5,)] * 2
    )
    assert score_quality(documents(spark, []), model).isEmpty()
