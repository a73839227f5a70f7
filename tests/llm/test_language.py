import numpy as np
import pyarrow as pa
import pytest

from parcelstar.llm import queries
from parcelstar.llm.language import (
    TrainingConfig,
    drop_rejected,
    fit_language_model,
    identify_languages,
    hash_subwords,
)
from parcelstar.llm.selection import SampleLimit
from parcelstar.sources.tables import ParquetFolder
from tests.building import get_executed_plan, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    documents,
    get_preserved_columns,
    prose,
    with_conflicting_columns,
)

SHORT_TRAINING = TrainingConfig(steps=3000)


@pytest.fixture(scope="module")
def model(spark):
    languages = list(SYLLABLES) * 60
    texts = [prose(n, 40, language) for n, language in enumerate(languages)]
    docs = documents(
        spark, [*texts, None, "123", "no label"], lang=[*languages, "xx", "yy", None]
    )
    return fit_language_model(with_conflicting_columns(docs), training=SHORT_TRAINING)


def test_subwords_do_not_cross_word_or_text_boundaries():
    buckets, offsets = hash_subwords(pa.array(["AB, c", "", "c", "ab"]))
    combined, empty, c, ab = (row.tolist() for row in np.split(buckets, offsets[1:-1]))
    assert (len(ab), len(c), empty) == (3 + 2 + 1, 2 + 1, []) and combined == ab + c


def test_identifies_languages_of_held_out_sample_documents(spark, sample_dir):
    docs = ParquetFolder(spark, sample_dir)["documents"].select("doc_id", "lang")
    predictions = queries.languages(spark, sample_dir).join(docs, "doc_id").toPandas()
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    held_out = predictions[predictions.held_out]
    accuracy = (held_out.lang == held_out.lang_pred).mean()
    assert accuracy >= 0.98 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.04
    )
    assert predictions.rejected.mean() <= 0.01


def test_handles_edge_cases_and_drops_rejected_rows(spark, model):
    assert model.languages == tuple(SYLLABLES)
    mixed_text = prose(1, 2000, "aa") + " " + prose(2, 150_000, "bb")
    texts = [
        prose(500, 5, "cc").upper(),
        mixed_text,
        None,
        "",
        "12 + 3 €",
        "άγνωστη γλώσσα",
    ]
    texts.append(texts[0])
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[*range(6), 0], lang=[None] * 7)
    )
    predictions = identify_languages(docs, model)
    assert get_preserved_columns(predictions) == set(CONFLICTING_COLUMNS) - {
        "score",
        "rejected",
    }
    rows = rows_of(predictions, "doc_id", "lang_pred", "rejected", "score")
    first, duplicate, mixed, *non_alphabetic, unseen_language = rows
    assert (
        first == duplicate
        and first[1:3] == ("cc", False)
        and mixed[1:3] == ("bb", False)
    )
    assert non_alphabetic == [(n, "und", True, 0.0) for n in (2, 3, 4)]
    assert unseen_language[1] in SYLLABLES and unseen_language[2]

    accepted_df = drop_rejected(docs, model)
    assert rows_of(accepted_df, "doc_id") == [
        (0,),
        (0,),
        (1,),
    ] and get_preserved_columns(accepted_df) == set(CONFLICTING_COLUMNS)
    assert get_executed_plan(accepted_df).count("ArrowEvalPython") == 1


def test_rejects_low_confidence_predictions_to_reach_target_precision(spark):
    # Make two of the three labels ambiguous by assigning them randomly to the same language.
    labels = (
        np.random.default_rng(0).choice(["north", "south", "cc", "cc"], 900).tolist()
    )
    texts = [
        prose(n, 20, "cc" if label == "cc" else "aa") for n, label in enumerate(labels)
    ]
    docs = documents(spark, texts, lang=labels)
    model = fit_language_model(docs.where("doc_id < 700"), training=SHORT_TRAINING)
    predictions = identify_languages(docs.where("doc_id >= 700"), model).toPandas()
    is_correct = predictions.lang == predictions.lang_pred
    assert is_correct[~predictions.rejected].mean() >= 0.88 > is_correct.mean()
    assert not predictions[predictions.lang == "cc"].rejected.any()


def test_learns_language_too_rare_for_uniform_sampling(spark):
    labels = ["aa", "bb"] * 10_000 + ["cc"] * 25
    docs = documents(
        spark, (prose(n, 12, lang) for n, lang in enumerate(labels)), lang=labels
    )
    model = fit_language_model(docs, SampleLimit(rows=300), SHORT_TRAINING)
    predictions = identify_languages(docs.where("lang = 'cc'"), model)
    assert rows_of(predictions, "lang_pred", "rejected") == [("cc", False)] * 25


@pytest.mark.parametrize("redrawn", [0.1, 0.2, 0.3])
def test_accepts_valid_texts_despite_label_noise(spark, redrawn):
    rng = np.random.default_rng(1)
    true_labels, random_labels = rng.choice(list(SYLLABLES), (2, 2400))
    labels = np.where(
        rng.random(len(true_labels)) < redrawn, random_labels, true_labels
    ).tolist()
    docs = documents(
        spark, (prose(n, 20, lang) for n, lang in enumerate(true_labels)), lang=labels
    )
    predictions = identify_languages(
        docs, fit_language_model(docs, training=SHORT_TRAINING)
    ).toPandas()
    assert (
        predictions.lang_pred == true_labels[predictions.doc_id]
    ).all() and predictions.rejected.mean() <= 0.03


@pytest.mark.parametrize(
    ("texts", "expected"), [([], ("und", 0.0, False)), (["a"], ("aa", 1.0, False))]
)
def test_handles_empty_or_minimal_training_data(spark, texts, expected):
    model = fit_language_model(documents(spark, texts), training=SHORT_TRAINING)
    predictions = identify_languages(documents(spark, ["words"]), model)
    assert rows_of(predictions, "lang_pred", "score", "rejected") == [expected]
    assert drop_rejected(documents(spark, []), model).isEmpty()
