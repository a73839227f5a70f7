from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelstar.llm import queries, training_order
from parcelstar.llm.feistel import FeistelPermutation
from parcelstar.llm.tokens import SPLIT_PATTERN
from parcelstar.llm.training_order import TokenShards, write_training_order
from tests.building import rows_of
from tests.comparing import run_sql
from tests.llm.corpus import documents, prose, with_conflicting_columns


@pytest.fixture(scope="module")
def plain_encoder(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def reconstruct_token_stream(shards: TokenShards) -> np.ndarray:
    """Return the tokens in their original order, without padding."""
    slots = shards.permutation.forward(np.arange(shards.n_sequences))
    stream = np.array(list(shards.read()))[slots].ravel()
    assert (stream[shards.n_tokens :] == shards.padding).all()
    return stream[: shards.n_tokens]


def decode_documents(shards: TokenShards, tokenizer) -> list[str]:
    stream = reconstruct_token_stream(shards)
    *docs, trailing_tokens = np.split(
        stream, np.flatnonzero(stream == shards.end_of_text) + 1
    )
    assert not len(trailing_tokens)
    return [tokenizer.decode(token_ids[:-1]) for token_ids in docs]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("ats' \n\t\xa0\N{EM SPACE}é9.\N{GRINNING FACE}", max_size=25),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_whole_text_encoding(
    tokenizer, plain_encoder, texts
):
    token_ids, offsets = tokenizer.encode(pa.array(texts, "string"))
    for row, text in enumerate(texts):
        expected = [*plain_encoder.encode_ordinary(text), tokenizer.end_of_text]
        assert token_ids[offsets[row] : offsets[row + 1]].tolist() == expected


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    slots = permutation.forward(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.inverse(slots).tolist()
    with pytest.raises(ValueError, match="must lie between"):
        permutation.forward([size])


def test_permutations_are_uncorrelated_across_keys_and_support_large_sizes():
    orders = [
        FeistelPermutation(5000, key).forward(np.arange(5000)) for key in ("a", "b")
    ]
    assert np.abs(np.corrcoef([np.arange(5000), *orders]) - np.eye(3)).max() < 0.05
    permutation = FeistelPermutation(10**13, "a")
    assert permutation.inverse(permutation.forward([0, 10**13 - 1])).tolist() == [
        0,
        10**13 - 1,
    ]


def test_sample_round_trips_through_token_shards(
    spark, sample_dir, tokenizer, tmp_path
):
    index_df = queries.training_order(spark, sample_dir, str(tmp_path / "out"))
    shards = TokenShards.open(str(tmp_path / "out"))
    assert rows_of(index_df, "slot") == [(slot,) for slot in range(shards.n_sequences)]
    assert (
        decode_documents(shards, tokenizer)
        == run_sql("FROM documents", sample_dir)["text"].to_pylist()
    )


def test_index_and_resumed_reads_with_edge_case_rows(spark, tokenizer, tmp_path):
    texts = [prose(1), None, "", "<|endoftext|> ра", prose(1)]
    texts += [prose(2, 9000), "ab" * 110_000, " " * 9]
    doc_ids = [4, None, 3, 2, 4, 9, 8, 7]
    output_dir = str(tmp_path / "first epoch")
    docs = with_conflicting_columns(documents(spark, texts, doc_id=doc_ids))
    index_rows = sorted(
        write_training_order(docs, output_dir, tokenizer, "key", 100, 400).collect()
    )
    shards = TokenShards.open(output_dir)
    assert decode_documents(shards, tokenizer) == [text or "" for text in texts]

    stream = reconstruct_token_stream(shards)
    token_to_doc = np.cumsum(stream == shards.end_of_text) - (
        stream == shards.end_of_text
    )
    contents = [
        Path(shards.shard_path(shard)).read_bytes() for shard in range(shards.n_shards)
    ]
    assert len(contents) > 2 and {len(content) for content in contents[:-1]} == {
        400 * 200
    }
    for row in index_rows:
        record = contents[row.shard][row.byte_offset : row.byte_offset + 200]
        doc_indices = token_to_doc[row.sequence * 100 : row.sequence * 100 + 100]
        assert (row.shard, row.byte_offset // 200) == divmod(row.slot, 400)
        assert (row.sha256, row.n_tokens) == (
            sha256(record).hexdigest(),
            len(doc_indices),
        )
        assert row.doc_ids == [
            doc_ids[doc_index] for doc_index in np.unique(doc_indices)
        ]

    sequences = np.array(list(shards.read()))
    for start_slot in (1, 400, 777):
        assert (np.array(list(shards.read(start_slot))) == sequences[start_slot:]).all()
    assert list(shards.read(len(sequences))) == []
    with pytest.raises(FileExistsError):
        write_training_order(docs, output_dir, tokenizer)


def test_output_is_independent_of_input_splits(spark, tokenizer, tmp_path):
    (tmp_path / "in").mkdir()
    for part in range(3):
        doc_ids = range(part * 100, part * 100 + 20 * (part + 1))
        table = pa.table({"doc_id": doc_ids, "text": [prose(n) for n in doc_ids]})
        pq.write_table(table, tmp_path / "in" / f"{part}.parquet", row_group_size=10)
    outputs = []
    for split_bytes in ("1g", "9k"):
        split_conf = {
            "maxPartitionBytes": split_bytes,
            "minPartitionNum": "1",
            "openCostInBytes": "0",
        }
        session = spark.newSession()
        for name, value in split_conf.items():
            session.conf.set(f"spark.sql.files.{name}", value)
        docs = session.read.parquet(str(tmp_path / "in"))
        outputs.append(
            rows_of(write_training_order(docs, str(tmp_path / split_bytes), tokenizer))
        )
    assert outputs[0] == outputs[1]


def test_shuffle_join_fallback_matches_broadcast_output(
    spark, tokenizer, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(session, map(prose, range(60)))
    broadcast_rows = rows_of(
        write_training_order(docs, str(tmp_path / "broadcast"), tokenizer)
    )
    monkeypatch.setattr(training_order, "MAX_BROADCAST_SPLITS", 1)
    assert (
        rows_of(write_training_order(docs, str(tmp_path / "shuffled"), tokenizer))
        == broadcast_rows
    )


def test_empty_input_writes_no_sequences(spark, tokenizer, tmp_path):
    assert write_training_order(
        documents(spark, []), str(tmp_path / "out"), tokenizer
    ).isEmpty()
    assert list(TokenShards.open(str(tmp_path / "out")).read()) == []
