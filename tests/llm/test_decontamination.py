import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelstar.llm import queries, sql
from parcelstar.llm.automaton import ItemMatcher, SuffixAutomaton
from parcelstar.llm.decontamination import (
    REMOVAL_MARKER,
    decontaminate,
    find_contamination,
)
from parcelstar.llm.words import NOT_ALPHANUMERIC, split_words
from parcelstar.sources import files
from parcelstar.sources.tables import literal_table
from tests.building import get_executed_plan, rows_of
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    get_preserved_columns,
    prose,
    with_conflicting_columns,
)

SEQUENCES = st.text("abc", max_size=14)


def benchmark(spark, *items):
    return literal_table(spark, items, "item_id long, text string")


def occurrences(text: str | None, items, ngram_size: int) -> set[tuple]:
    """Find (start, end, item_id) for every matching word n-gram by brute force."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words, matches = tokenize(text), set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(ngram_size, len(item))
        ngrams = [item[i : i + width] for i in range(len(item) - width + 1) if item]
        starts = (i for i in range(len(words)) if words[i : i + width] in ngrams)
        matches |= {(i, i + width, item_id) for i in starts}
    return matches


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES)
def test_automaton_tracks_longest_match(items, stream):
    automaton = SuffixAutomaton([item.encode() for item in items])
    assert len(automaton.link) <= 2 * sum(map(len, items)) + 1
    assert [match_length for _, match_length in automaton.stream(stream.encode())] == [
        max(n for n in range(end + 1) if stream[end - n : end] in " ".join(items))
        for end in range(1, len(stream) + 1)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SEQUENCES, max_size=5), st.text("abcd", max_size=30), st.integers(1, 5))
def test_matcher_finds_all_ngrams_and_item_ids(items, stream, ngram_size):
    items = [(str(i), " ".join(item)) for i, item in enumerate(items)]
    text = " ".join(stream)
    matcher = ItemMatcher(
        [n for n, _ in items], pa.array([t for _, t in items], "string"), ngram_size
    )
    matches = matcher.occurrences(split_words(pa.array([text]), NOT_ALPHANUMERIC))
    spans = {
        (start, end, item)
        for start, end, _, key in matches
        for item in matcher.items_with(key)
    }
    assert spans == occurrences(text, items, ngram_size)


def test_sample_matches_sql_ngram_join_without_shuffle(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(
        result_df, sql.BENCHMARK_CONTAMINATION, sample_dir, ["longest_match"]
    )
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize(
    "limits",
    [(1 << 20, 8), (130, 8), (130, 1)],
    ids=["one automaton", "several in one pass", "several passes"],
)
def test_handles_edge_cases_in_documents_and_benchmark(spark, limits):
    rng = Random(2)

    def make_text(n_words):
        return "".join(rng.choice("aBé7") + rng.choice(" ,\n_") for _ in range(n_words))

    items = [(n, make_text(n)) for n in range(3, 14)]
    items += [(9, make_text(8)), (None, "no id"), (20, None), (21, "?")]
    texts = [make_text(30) for _ in range(40)] + [None, "", "NO-ID", "no", "id"]
    docs = with_conflicting_columns(
        documents(spark, texts * 2, doc_id=[*range(len(texts))] * 2)
    )
    result_df = find_contamination(docs, benchmark(spark, *items), 5, *limits)
    rows = rows_of(result_df, "doc_id", "n_hit", "item_ids")
    assert len(rows) == 2 * len(texts)
    for doc_id, n_hit, item_ids in rows:
        expected = occurrences(texts[doc_id], items, 5)
        assert n_hit == len(
            {position for start, end, _ in expected for position in range(start, end)}
        )
        assert item_ids == sorted(
            {str(item_id) for *_, item_id in expected if item_id is not None}
        )


def test_multiple_passes_merge_spans_and_keep_one_corpus_copy(spark):
    copy_glob = f"{files.get_shared_folder(spark)}/contamination-*"
    copies_before = len(files.glob_paths(spark, copy_glob))
    items = [(n, prose(n, 12)) for n in range(7)]
    docs = documents(spark, [" ".join(text for _, text in items)])
    limits = {"automaton_bytes": 100, "automata_per_pass": 2}
    row = find_contamination(docs, benchmark(spark, *items), **limits).first()
    assert (row.n_hit, row.longest_match, len(row.hit_spans)) == (84, 12, 1)
    assert row.item_ids == list("0123456")
    assert len(files.glob_paths(spark, copy_glob)) == copies_before + 1


def test_removes_matched_spans_and_drops_mostly_contaminated_documents(spark):
    item = prose(1, 20, "cc")
    clean_text = prose(2, 30, "bb")
    long_text = prose(3, 200_000)
    nine_words = " ".join(item.split()[:9])
    texts = [
        f"{clean_text}: {item}! {clean_text} {item}",
        f"{item} and little else",
        nine_words,
        None,
        "",
    ]
    docs = with_conflicting_columns(documents(spark, [*texts, f"{long_text} {item}"]))
    benchmark_df = benchmark(spark, (1, item))
    longest_matches = rows_of(
        find_contamination(docs, benchmark_df), "doc_id", "longest_match"
    )
    assert longest_matches[1:3] == [(1, 20), (2, 0)]

    clean_df = decontaminate(docs, benchmark_df)
    assert clean_df.columns == docs.columns and get_preserved_columns(clean_df) == set(
        CONFLICTING_COLUMNS
    )
    assert rows_of(clean_df, "doc_id", "text") == [
        (0, f"{clean_text}: {REMOVAL_MARKER}! {clean_text} {REMOVAL_MARKER}"),
        (2, nine_words),
        (3, None),
        (4, ""),
        (5, f"{long_text} {REMOVAL_MARKER}"),
    ]


def test_handles_empty_inputs(spark):
    assert decontaminate(documents(spark, []), benchmark(spark, (1, "a"))).isEmpty()
    result_df = find_contamination(documents(spark, ["a b"]), benchmark(spark))
    assert rows_of(result_df, "n_words", "n_hit") == [(2, 0)]
