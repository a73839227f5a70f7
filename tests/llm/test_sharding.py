import zlib
from collections import defaultdict

import pytest

from parcelstar.llm import queries, sql
from parcelstar.llm.sharding import assign_shards, write_shards
from tests.building import collect_as_dict, rows_of, settings
from tests.comparing import assert_matches_sql, run_sql, to_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    get_preserved_columns,
    with_conflicting_columns,
)


@pytest.fixture(autouse=True)
def several_parts(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_sample_shards_match_global_running_sum(spark, sample_dir):
    sharded_df = queries.balanced_shards(spark, sample_dir)
    assert_matches_sql(sharded_df, sql.BALANCED_SHARDS, sample_dir, ["text_crc32"])
    texts = to_tuples(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    assert collect_as_dict(sharded_df, "doc_id", "text_crc32") == {
        n: zlib.crc32(t.encode()) for n, t in texts
    }


def test_shards_are_contiguous_and_balanced_with_skewed_key(spark, tmp_path):
    texts = ["é" * (n % 50) for n in range(200)] + ["same"] * 100 + [None, None]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[*range(200), *[77] * 100, None, 500])
    )
    sharded_df = assign_shards(docs, 7)
    assert get_preserved_columns(sharded_df) == set(CONFLICTING_COLUMNS) - {
        "size",
        "shard",
        "slot",
    }

    rows = rows_of(sharded_df, "byte_offset", "size", "shard", "slot", "doc_id")
    assert [row[4] for row in rows] == [None, *sorted([*range(200), *[77] * 100, 500])]
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    sizes_by_shard, offset = defaultdict(list), 0
    for byte_offset, size, shard, slot, _ in rows:
        assert (byte_offset, slot) == (offset, len(sizes_by_shard[shard]))
        sizes_by_shard[shard].append(size)
        offset += size
    assert offset == sum(len((text or "").encode()) + 16 for text in texts)
    assert all(
        abs(sum(sizes_by_shard[shard]) - offset / 7) <= 114 for shard in range(7)
    )

    write_shards(sharded_df, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "shard=3")).count() == len(
        sizes_by_shard[3]
    )


def test_handles_oversized_text_empty_input_and_invalid_shard_count(spark):
    docs = documents(spark, ["", "x" * 3_000_000, ""])
    assignments = rows_of(assign_shards(docs, 5), "doc_id", "shard", "slot")
    assert assignments == [(0, 0, 0), (1, 2, 0), (2, 4, 0)]
    assert assign_shards(documents(spark, []), 5).isEmpty()
    with pytest.raises(ValueError, match="between 1 and"):
        assign_shards(docs, 0)
