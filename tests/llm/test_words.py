import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelstar.llm import selection
from parcelstar.llm.batches import iter_chunks
from parcelstar.llm.selection import SampleLimit, collect_training_sample, filter_by_ids
from parcelstar.llm.words import WHITE_SPACE, split_words
from tests.building import rows_of
from tests.llm.corpus import documents, prose, with_conflicting_columns


@settings(deadline=None, database=None)
@given(st.lists(st.text("aBÉ \t\n\xa0\0", max_size=12), max_size=6))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["left out", *texts])[1:], WHITE_SPACE)
    actual = words.vocabulary.take(words.codes).to_pylist()
    for row, text in enumerate(texts):
        expected = re.findall(rb"[^ \t-\r]+", text.encode().lower())
        assert actual[words.bounds[row] : words.bounds[row + 1]] == expected


def test_chunks_cover_all_rows_without_splitting_texts():
    texts = pa.array(["x" * size for size in (10, 5000, 0, 0, 300, 300, 300)])
    chunks = [texts[rows] for rows in iter_chunks(texts, 1000)]
    assert len(chunks) > 2 and pa.concat_arrays(chunks) == texts


def test_training_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    texts = (
        [prose(n, 10) for n in range(60)]
        + [prose(0, 10)] * 30
        + [prose(99, 5000), None]
    )
    docs = documents(spark, texts).select("text")
    limit = SampleLimit(rows=100, text_bytes=2000)
    sample = collect_training_sample(docs, limit)["text"].to_pylist()
    assert len(sample) == len(set(sample)) > 20 and sum(map(len, sample)) <= 2000
    assert (
        collect_training_sample(docs.repartition(3), limit)["text"].to_pylist()
        == sample
    )
    assert collect_training_sample(docs, SampleLimit(rows=7)).num_rows == 7


def test_filter_by_ids_returns_same_rows_for_broadcast_and_shuffle_joins(
    spark, monkeypatch
):
    docs = with_conflicting_columns(documents(spark, "abcd", doc_id=[1, 2, 2, None]))
    join_types = ("left_semi", "left_anti")
    broadcast_results = [
        rows_of(filter_by_ids(docs, spark.range(2, 9), how).drop("odd.name"))
        for how in join_types
    ]
    assert [[row[1] for row in rows] for rows in broadcast_results] == [
        ["b", "c"],
        ["d", "a"],
    ]
    monkeypatch.setattr(selection, "MAX_BROADCAST_IDS", 3)
    shuffle_results = [
        rows_of(filter_by_ids(docs, spark.range(2, 9), how).drop("odd.name"))
        for how in join_types
    ]
    assert shuffle_results == broadcast_results
