from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from parcelstar.llm import near_duplicates, queries, sql
from parcelstar.llm.minhash import MinHashConfig
from parcelstar.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.brute_force import connected_component_labels
from tests.building import collect_as_dict, rows_of
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    get_preserved_columns,
    prose,
    with_conflicting_columns,
)


class SingleBucketHasher(MinHashConfig):
    """Hashes all texts to one LSH bucket, so its star graph misses nearly every similar pair."""

    def sketch(self, texts):
        return super().sketch(texts) | {"buckets": [[0]] * len(texts)}


def shingles(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(texts: list[str]) -> dict[int, int]:
    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return connected_component_labels([*edges, *((n, n) for n in range(len(sets)))])


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words[: len(words) - rng.randrange(6)])


def test_sample_matches_all_pairs_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir), sql.NEAR_DUPLICATES, sample_dir
    )


@pytest.mark.parametrize(
    "minhash", [MinHashConfig(), SingleBucketHasher()], ids=["banded", "one bucket"]
)
def test_components_match_brute_force_near_similarity_threshold(spark, minhash):
    rng = Random(1)
    texts = [prose(n, 30) + " " + prose(0, 70) for n in range(1, 40)]
    texts += [
        apply_random_edits(prose(100 + n % 4, 70), rng.randrange(4), rng)
        for n in range(160)
    ]
    words = prose(7, 400).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 130, 13)]
    result_df = group_near_duplicates(documents(spark, texts), minhash)
    expected = brute_force_components(texts)
    assert collect_as_dict(result_df, "doc_id", "component_id") == expected
    assert 50 < len(set(expected.values())) < 150


def test_large_bucket_of_borderline_texts_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    # Two texts reach the similarity threshold only if their edits happen to overlap.
    rng = Random(2)
    texts = []
    for doc_id in range(300):
        words = prose(0, 150).split()
        for i in rng.sample(range(150), 3):
            words[i] = f"edit{doc_id}"
        texts.append(" ".join(words))
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed_spy)
    monkeypatch.setattr(near_duplicates, "FIRST_MEETINGS", 4)
    result_df = group_near_duplicates(documents(spark, texts), SingleBucketHasher())
    assert collect_as_dict(
        result_df, "doc_id", "component_id"
    ) == brute_force_components(texts)
    assert len(pair_counts) > 2 and sum(pair_counts) < 300 * 299 / 2 / 4


def test_handles_edge_cases(spark):
    long_text = prose(1, 150_000)
    rows = [
        (1, "a b c d e f g", 3, 1),
        (2, "a b c d e f g h", 4, 1),
        (3, "x a b c d e f", 3, 3),
        (4, "Few  WORDS\n", 1, 4),
        (5, "few words", 1, 4),
        (6, "words few", 1, 6),
        (7, "É", 1, 7),
        (8, "é", 1, 8),
        (8, "é", 1, 8),
        (9, None, 0, 9),
        (10, None, 0, 10),
        (11, " \t", 0, 11),
        (12, long_text, len(shingles(long_text)), -5),
        (-5, long_text + " more", len(shingles(long_text)) + 1, -5),
        (None, "few words", 1, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [r[1] for r in rows], doc_id=[r[0] for r in rows])
    )
    expected = [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, _, n_shingles, component_id in rows
    ]
    assert sorted(rows_of(group_near_duplicates(docs)), key=str) == sorted(
        expected, key=str
    )
    deduped_df = drop_near_duplicates(docs)
    assert [row[0] for row in rows_of(deduped_df, "doc_id")] == [
        None,
        -5,
        1,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
    ]
    assert deduped_df.columns == docs.columns and get_preserved_columns(
        deduped_df
    ) == set(CONFLICTING_COLUMNS)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("words", [12, 60, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_empty_bins(words):
    minhash = MinHashConfig()
    errors = []
    for seed in range(40):
        texts = [prose(seed, words), prose(seed, words * 3 // 4)]
        full_set, subset = minhash.shingle_sets(pa.array(texts))
        estimated_jaccard = np.mean(
            minhash.signature(full_set) == minhash.signature(subset)
        )
        errors.append(estimated_jaccard - len(subset) / len(full_set))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06
