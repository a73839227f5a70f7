"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a broadcast suffix automaton, which scans each document once. The
corpus is never shuffled. A benchmark too large for one automaton is split across several, which
share a pass over the corpus as far as worker memory allows.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.automaton import ItemMatcher
from parcelstar.llm.batches import text_or_empty, temp_column_name, with_text_columns
from parcelstar.llm.words import NOT_ALPHANUMERIC, TokenizedWords, split_words
from parcelstar.sources.tables import CheckpointChain

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
# An automaton uses about 100x its input size in memory during construction, and 9x once built.
AUTOMATON_BYTES = 2 << 20
AUTOMATA_PER_PASS = 8
# The marker counts as a word, so the text around a removed span cannot join into a new match.
REMOVAL_MARKER = "[…]"

_SPANS_TYPE = (
    "array<struct<first_word: long, end_word: long, first_byte: int, end_byte: int>>"
)
_FINDINGS_DDL = (
    f"n_words long, longest_match long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)

Span = tuple[int, int, int, int]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
    automata_per_pass: int = AUTOMATA_PER_PASS,
) -> DataFrame:
    """Annotate each document with its overlap with ``items``, a table of ``item_id`` and ``text``.

    Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is an n-gram of ``window`` words from an item, or the whole item if shorter. A word
    inside any matching window counts as a hit. These columns are added or replaced:

    - ``n_words`` and ``n_hit``: the total and matched word counts;
    - ``hit_spans``: the matched spans, as zero-based, end-exclusive word and byte offsets;
    - ``longest_match``: the most consecutive words shared with one item, or 0 with no hits;
    - ``item_ids``: the distinct IDs of items with a matching window, as sorted strings.

    Null and empty texts in either input have no words. Items with a null ID still match but are
    omitted from ``item_ids``. Each row, including duplicates, is scanned independently and in full.
    Empty ``items`` produces no hits, and empty ``docs`` produces an empty result.

    Each broadcast holds ``automata_per_pass`` automata, each built from ``automaton_bytes`` of item
    text. Larger benchmarks take multiple passes. The documents are checkpointed between passes, and
    only the latest checkpoint is kept.
    """
    findings_df = docs.withColumns(
        {
            "longest_match": F.lit(0).cast("long"),
            "hit_spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    matchers = (
        ItemMatcher(item_ids, pa.array(texts, pa.string()), window)
        for item_ids, texts in _iter_item_groups(items, automaton_bytes)
    )
    checkpoints = CheckpointChain("contamination")
    for pass_index, matcher_batch in enumerate(batched(matchers, automata_per_pass)):
        if pass_index:
            # Force a stage boundary so that no worker holds two broadcasts at once.
            findings_df = checkpoints.store(findings_df)
        findings_df = _add_findings(findings_df, matcher_batch)
    n_hit = F.expr(
        "aggregate(hit_spans, 0L, (hit, span) -> hit + span.end_word - span.first_word)"
    )
    return findings_df.withColumn("n_hit", n_hit)


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
) -> DataFrame:
    """Replace contaminated spans with ``REMOVAL_MARKER``, preserving the input columns.

    Documents whose fraction of matched words exceeds ``max_coverage`` are dropped. Texts with no
    hits, including null and empty ones, are unchanged. See ``find_contamination`` for match rules.
    """
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    findings_df = find_contamination(wrapped_df, items, window)
    bytes_col = temp_column_name()
    clean_text = F.when(F.col("n_hit") > 0, _replace_spans(F.col(bytes_col))).otherwise(
        F.col("row.text")
    )
    return (
        findings_df.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
        .withColumn(
            bytes_col, F.when(F.col("n_hit") > 0, text_or_empty().cast("binary"))
        )
        .select(F.col("row").withField("text", clean_text).alias("row"))
        .select("row.*")
    )


def _replace_spans(text_bytes: Column) -> Column:
    starts = F.array_prepend(F.col("hit_spans.end_byte"), 0)
    ends = F.array_append(F.col("hit_spans.first_byte"), F.length(text_bytes))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
    )
    return F.array_join(gaps, REMOVAL_MARKER)


def _iter_item_groups(
    items: DataFrame, group_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield at least one group of item IDs and texts, fetching one partition at a time."""
    items = items.select(F.col("item_id").cast("string"), text_or_empty().alias("text"))
    sized_df = items.withColumn("size", F.octet_length("text") + 8)
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    item_ids = []
    texts = []
    remaining_bytes = group_bytes
    for item_id, text, size in sized_df.repartition(
        total_bytes // group_bytes + 1
    ).toLocalIterator():
        if texts and size > remaining_bytes:
            yield item_ids, texts
            item_ids = []
            texts = []
            remaining_bytes = group_bytes
        item_ids.append(item_id)
        texts.append(text)
        remaining_bytes -= size
    yield item_ids, texts


def _add_findings(df: DataFrame, matchers: Sequence[ItemMatcher]) -> DataFrame:
    matchers_bc = df.sparkSession.sparkContext.broadcast(matchers)
    previous = map(F.col, ("longest_match", "hit_spans", "item_ids"))
    return with_text_columns(
        df, lambda *batch: _scan(matchers_bc.value, *batch), _FINDINGS_DDL, *previous
    )


def _scan(
    matchers: Sequence[ItemMatcher], texts: pa.Array, *previous: pa.Array
) -> dict[str, list]:
    """Scan a batch with each automaton and merge the results with findings from previous passes."""
    longest, spans, item_ids = (column.to_pylist() for column in previous)
    spans = [[tuple(span.values()) for span in row] for row in spans]
    words = split_words(texts, NOT_ALPHANUMERIC)
    for matcher in matchers:
        for row, hit_spans, match_len, matched_ids in _iter_hits(matcher, words):
            spans[row] = _merged(hit_spans + spans[row])
            longest[row] = max(longest[row], match_len)
            item_ids[row] = sorted(matched_ids.union(item_ids[row]))
    return {
        "n_words": words.counts,
        "longest_match": longest,
        "hit_spans": spans,
        "item_ids": item_ids,
    }


def _iter_hits(
    matcher: ItemMatcher, words: TokenizedWords
) -> Iterator[tuple[int, list[Span], int, set[str]]]:
    """Yield the row index, spans, longest match length and item IDs for each matching text."""
    bounds = words.bounds.tolist()
    matches_by_row = defaultdict(list)
    for occurrence in matcher.occurrences(words):
        matches_by_row[bisect_right(bounds, occurrence[0]) - 1].append(occurrence)

    for row, matches in matches_by_row.items():
        starts, ends, lengths, window_keys = zip(*matches, strict=True)
        word_offset, byte_offset = bounds[row], words.offsets[row]
        spans = [
            (
                start - word_offset,
                end - word_offset,
                words.starts[start] - byte_offset,
                words.ends[end - 1] - byte_offset,
            )
            for start, end in zip(starts, ends, strict=True)
        ]
        yield row, spans, max(lengths), set().union(
            *map(matcher.items_with, set(window_keys))
        )


def _merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans."""
    merged: list[Span] = []
    for first_word, end_word, first_byte, end_byte in sorted(spans):
        if not merged or first_word > merged[-1][1]:
            merged.append((first_word, end_word, first_byte, end_byte))
        elif end_word > merged[-1][1]:
            merged[-1] = (merged[-1][0], end_word, merged[-1][2], end_byte)
    return merged
