from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from parcelstar.llm import queries
from parcelstar.llm.packing import (
    CAPACITY,
    assemble_packs,
    pack_best_fit,
    pack,
    pack_documents,
)
from parcelstar.sources.tables import literal_table
from tests.building import rows_of
from tests.comparing import run_sql
from tests.llm.corpus import documents, prose, with_conflicting_columns

LENGTHS_SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
BITMASKS = st.sampled_from([0, 1, 2, 4, 1 << 70])


def brute_force_bin_packing(chunks, capacity):
    bins, bin_ids = [], []
    for size, source_mask, cluster_mask in chunks:
        candidates = [
            (capacity - sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate(bins)
            if sum(chunk[0] for chunk in bin_chunks) + size <= capacity
            and not any(
                source_mask & chunk[1] or cluster_mask & chunk[2]
                for chunk in bin_chunks
            )
        ]
        bin_ids.append(min(candidates)[1] if candidates else len(bins))
        bins += [] if candidates else [[]]
        bins[bin_ids[-1]].append((size, source_mask, cluster_mask))
    return bin_ids


def collect_validated_packs(rows, capacity) -> dict:
    """Group chunks by pack, asserting they are contiguous, fit and share no source or cluster."""
    packs = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.pack_id, row.position)):
        chunks = packs[row.pack_id]
        assert (row.position, row.pack_offset) == (
            len(chunks),
            sum(c.n_tokens for c in chunks),
        )
        assert 0 < row.n_tokens <= capacity - row.pack_offset
        for column in ("source", "cluster"):
            assert row[column] is None or row[column] not in [
                chunk[column] for chunk in chunks
            ]
        chunks.append(row)
    return packs


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(st.integers(1, 12), BITMASKS, BITMASKS), max_size=40))
def test_best_fit_matches_brute_force(chunks):
    assert [
        bin_id for bin_id, _, _ in pack_best_fit(chunks, 12)
    ] == brute_force_bin_packing(chunks, 12)


def test_packs_all_sample_tokens_with_high_fill_rate(spark, sample_dir, tokenizer):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    packs = collect_validated_packs(rows, CAPACITY)
    docs = run_sql("FROM documents", sample_dir)
    token_ids, offsets = tokenizer.encode(docs["text"].combine_chunks())
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.doc_offset):
        assert row.doc_offset == token_counts[row.doc_id]
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == dict(
        zip(docs["doc_id"].to_pylist(), offsets[1:] - offsets[:-1])
    )
    assert len(token_ids) / (len(packs) * CAPACITY) > 0.98


def test_balances_skewed_sources_clusters_and_duplicate_rows_across_pools(spark):
    rows = [
        (n, 1 + n * 7 % 40, "hot" if n % 3 else f"s{n}", n if n % 2 else 0)
        for n in range(400)
    ]
    rows += [(500, 5, None, None)] * 200
    rows += [(None, 250, "s", 9), (501, 0, "s", 1), (502, None, "s", 1)]
    lengths_df = literal_table(spark, rows, LENGTHS_SCHEMA).selectExpr(
        "*", "'x' AS pool", "'x' AS count"
    )
    packed_df = pack(lengths_df, capacity=100, pool_pieces=100)
    chunks = packed_df.collect()
    collect_validated_packs(chunks, 100)
    assert sum(chunk.n_tokens for chunk in chunks) == sum(row[1] or 0 for row in rows)
    assert max(Counter(chunk.pack_id >> 32 for chunk in chunks).values()) < 130
    assert rows_of(
        pack(lengths_df.repartition(5), capacity=100, pool_pieces=100)
    ) == rows_of(packed_df)


@pytest.mark.parametrize(("per_source", "packs"), [(1, 100), (2, 50), (4, 30)])
def test_higher_per_source_limit_reduces_pack_count_under_skew(
    spark, per_source, packs
):
    rows = [(n, 10, f"s{n}" if n % 3 else "hot", n) for n in range(300)]
    lengths_df = literal_table(spark, rows, LENGTHS_SCHEMA)
    chunks = pack(lengths_df, capacity=100, per_source=per_source).collect()
    assert (
        len(chunks) == len(rows) and len({chunk.pack_id for chunk in chunks}) == packs
    )
    assert (
        max(Counter((chunk.pack_id, chunk.source) for chunk in chunks).values())
        == per_source
    )
    with pytest.raises(ValueError, match="at least 1"):
        pack(lengths_df, per_source=0)


def test_short_chunks_from_skewed_source_are_not_packed_alone(spark):
    rows = [(n, 10, "hot", n) for n in range(50)] + [
        (n, 50, None, n) for n in range(50, 100)
    ]
    chunks = pack(literal_table(spark, rows, LENGTHS_SCHEMA), capacity=100).collect()
    assert len(chunks) == len(rows) and len(collect_validated_packs(chunks, 100)) == 50


def test_handles_edge_cases(spark, tokenizer):
    long_text = prose(1, 100_000)
    docs = with_conflicting_columns(
        documents(spark, [None, "", "a", "a", long_text], source=[None] * 5)
    )
    chunks = pack_documents(docs, tokenizer).collect()
    collect_validated_packs(chunks, CAPACITY)
    chunk_by_doc = {chunk.doc_id: chunk for chunk in chunks}
    assert [chunk_by_doc[n].n_tokens for n in range(4)] == [1, 1, 2, 2]
    assert chunk_by_doc[2].pack_id != chunk_by_doc[3].pack_id
    assert sum(chunk.n_tokens for chunk in chunks) == 6 + len(
        tokenizer.encode(pa.array([long_text]))[0]
    )
    assert pack_documents(documents(spark, []), tokenizer).isEmpty()


def test_assembled_packs_concatenate_chunk_tokens(spark, tokenizer):
    texts = {n: prose(n, 3 * n) for n in range(20)} | {
        None: "no id",
        20: None,
        21: prose(1, 2000),
    }
    doc_ids = [*texts, 4, 4]
    docs = with_conflicting_columns(
        documents(spark, map(texts.get, doc_ids), doc_id=doc_ids)
    )
    chunks_df = pack_documents(docs, tokenizer, 64)
    tokens = {
        n: tokenizer.encode(pa.array([text or ""]))[0].tolist()
        for n, text in texts.items()
    }
    expected = [
        (
            pack_id,
            [
                token
                for c in chunks
                for token in tokens[c.doc_id][c.doc_offset :][: c.n_tokens]
            ],
            [c.doc_id for c in chunks],
            [c.pack_offset + c.n_tokens for c in chunks],
        )
        for pack_id, chunks in collect_validated_packs(chunks_df.collect(), 64).items()
    ]
    assert rows_of(assemble_packs(docs, chunks_df, tokenizer, 64)) == expected
    assert sum(len(row[1]) for row in expected) == sum(len(tokens[n]) for n in doc_ids)

    assert assemble_packs(documents(spark, []), chunks_df.limit(0), tokenizer).isEmpty()
    with pytest.raises(SparkRuntimeException, match="not made from these documents"):
        assemble_packs(docs.where("doc_id <> 7"), chunks_df, tokenizer, 64).collect()
