"""Write token ids to shards in training order.

Document tokens are concatenated into one stream and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot, and each range of slots is written as one file of raw ids.
Every slot therefore has a known file and offset, so a trainer can read sequentially and resume from
a slot number.

The texts are tokenized once and the tokens are shuffled once.
"""

import json
import posixpath
import uuid
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.batches import (
    to_record_batch,
    iter_chunks,
    configure_workers,
    build_schema,
    text_or_empty,
)
from parcelstar.llm.feistel import FeistelPermutation
from parcelstar.llm.tokens import Tokenizer
from parcelstar.operators.joins import broadcast_if_small, lookup_join
from parcelstar.operators.ordered import Ordered
from parcelstar.sources import files
from parcelstar.sources.tables import materialized

Batches = Iterator[pa.RecordBatch]

# 40 bytes per input split. Above this limit, joining tokens to split offsets adds another shuffle.
MAX_BROADCAST_SPLITS = 1_000_000

# Token blocks share disk space with shuffle files and shards, so use a higher compression level.
_BLOCK_TOKENS = 65_536
_BLOCK_COMPRESSION = 7

_ID_LIST_TYPE = pa.list_(pa.int64())
_BLOCK_SCHEMA = build_schema(
    split=pa.string(),
    start=pa.int64(),
    size=pa.int64(),
    ids=pa.binary(),
    doc_ids=_ID_LIST_TYPE,
    ends=_ID_LIST_TYPE,
)
_FRAGMENT_SCHEMA = build_schema(
    slot=pa.int64(), at=pa.int32(), ids=pa.binary(), doc_ids=_ID_LIST_TYPE
)
_INDEX_SCHEMA = build_schema(
    slot=pa.int64(),
    sequence=pa.int64(),
    shard=pa.int32(),
    byte_offset=pa.int64(),
    n_tokens=pa.int32(),
    doc_ids=_ID_LIST_TYPE,
    sha256=pa.string(),
)


@dataclass(frozen=True)
class TokenShards:
    """A folder of token shards described by its ``manifest.json``. Readable without Spark."""

    folder: str
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    end_of_text: int
    padding: int
    key: str

    @classmethod
    def open(cls, folder: str) -> "TokenShards":
        file_system, path = _resolve_filesystem(f"{folder}/manifest.json")
        with file_system.open_input_stream(path) as stream:
            return cls(**json.loads(stream.read()) | {"folder": folder})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def permutation(self) -> FeistelPermutation:
        return FeistelPermutation(self.n_sequences, self.key)

    def shard_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06d}.bin"

    def read(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order. To resume, pass the number already read."""
        first_shard, slot_offset = divmod(first_slot, self.sequences_per_shard)
        for shard in range(first_shard, self.n_shards):
            file_system, path = _resolve_filesystem(self.shard_path(shard))
            with file_system.open_input_file(path) as file:
                file.seek(slot_offset * self.stride if shard == first_shard else 0)
                while record := file.read(self.stride):
                    yield np.frombuffer(record, self.dtype)


def write_training_order(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    key: str = "epoch-0",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
) -> DataFrame:
    """Write shards, an index and finally the manifest to a new ``folder``, and return the index.

    The index has one row per ``slot``, with its ``sequence`` number in the stream, ``shard``,
    ``byte_offset``, ``n_tokens``, ``doc_ids`` and the ``sha256`` of its bytes. The folder must be
    accessible from every executor through an Arrow file system.

    Documents are concatenated in storage order: by file name and position in the file, or by
    partition and position for a computed DataFrame. Rows are neither truncated nor deduplicated,
    and may span multiple sequences. Null or empty text produces only the end-of-text token, and
    null ids are preserved. Only the stream's last sequence is padded. Empty input produces a
    manifest and no shards.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    configure_workers(spark)
    split_key = F.format_string(
        "%s\t%019d\t%010d",
        F.input_file_name(),
        F.input_file_block_start(),
        F.spark_partition_id(),
    )
    texts_df = docs.select(
        split_key.alias("split"),
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
    )
    tokenize = partial(_tokenize_into_blocks, spark.sparkContext.broadcast(tokenizer))

    with materialized(
        texts_df.mapInArrow(tokenize, _BLOCK_SCHEMA), "tokens"
    ) as blocks_df:
        offsets_df, n_tokens = _compute_split_offsets(blocks_df)
        shards = TokenShards(
            folder,
            n_tokens,
            sequence_length,
            sequences_per_shard,
            tokenizer.dtype.str,
            tokenizer.end_of_text,
            tokenizer.padding,
            key,
        )
        joined_df = lookup_join(
            blocks_df.withColumn("split", F.md5("split")), offsets_df, "split", "inner"
        )
        tokens_df = joined_df.selectExpr(
            "split_start + start AS start", "ids", "doc_ids", "ends"
        )
        _build_shard_index(tokens_df, shards).write.parquet(f"{folder}/index")
    files.create_text_atomically(
        spark, f"{folder}/manifest.json", json.dumps(asdict(shards), indent=2)
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def _tokenize_into_blocks(tokenizer: Broadcast, batches: Batches) -> Batches:
    """Tokenize into blocks of whole documents. ``start`` is the token offset in the input split."""
    tokens_per_split: Counter[str] = Counter()
    compress = zstandard.ZstdCompressor(_BLOCK_COMPRESSION).compress
    for split, rows in _iter_split_chunks(batches):
        ids, bounds = tokenizer.value.encode(rows["text"])
        doc_ids = rows["doc_id"].to_pylist()
        block_bounds = np.flatnonzero(np.diff(bounds[:-1] // _BLOCK_TOKENS)) + 1
        blocks = []
        for start, end in pairwise([0, *block_bounds, len(doc_ids)]):
            block = ids[bounds[start] : bounds[end]]
            doc_ends = bounds[start + 1 : end + 1] - bounds[start]
            location = (split, tokens_per_split[split], len(block))
            blocks.append((*location, compress(block), doc_ids[start:end], doc_ends))
            tokens_per_split[split] += len(block)
        yield to_record_batch(blocks, _BLOCK_SCHEMA)


def _iter_split_chunks(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["split"])
        for start, end in pairwise([0, *runs.run_ends.to_pylist()]):
            rows = batch[start:end]
            for chunk in iter_chunks(rows["text"]):
                yield rows["split"][0].as_py(), rows[chunk]


def _compute_split_offsets(blocks_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each input split's token offset, keyed by its name's MD5, and the total token count."""
    sizes_df = blocks_df.groupBy("split").agg(F.sum("size").alias("size"))
    ordered_splits = Ordered.by(sizes_df, "split")
    cumulative_df = ordered_splits.with_running_total("end", "size").rows
    offsets_df = cumulative_df.selectExpr(
        "md5(split) AS split", "`end` - size AS split_start"
    )
    n_tokens = ordered_splits.rows.agg(F.sum("size")).first()[0] or 0
    return broadcast_if_small(offsets_df, MAX_BROADCAST_SPLITS), n_tokens


def _build_shard_index(blocks_df: DataFrame, shards: TokenShards) -> DataFrame:
    """Build the index. Evaluating it writes the shards, with a range of whole shards per task."""
    n_shards = max(shards.n_shards, 1)
    n_tasks = min(
        n_shards, int(blocks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partition_id = F.expr(
        f"int(slot DIV {shards.sequences_per_shard} * {n_tasks} DIV {n_shards})"
    )
    return (
        blocks_df.mapInArrow(partial(_split_into_fragments, shards), _FRAGMENT_SCHEMA)
        .repartitionById(n_tasks, partition_id)
        .sortWithinPartitions("slot", "at")
        .mapInArrow(partial(_write_shard_range, shards), _INDEX_SCHEMA)
    )


def _split_into_fragments(shards: TokenShards, batches: Batches) -> Batches:
    """Split blocks at sequence boundaries. ``at`` is a fragment's offset within its sequence."""
    compress = zstandard.ZstdCompressor().compress
    length = shards.sequence_length
    for blocks in (
        batch[chunk] for batch in batches for chunk in iter_chunks(batch["ids"])
    ):
        fragments = []
        for block in blocks.to_pylist():
            ids = np.frombuffer(zstandard.decompress(block["ids"]), shards.dtype)
            sequence_bounds = range(length - block["start"] % length, len(ids), length)
            doc_ends = block["ends"]
            for start, end in pairwise([0, *sequence_bounds, len(ids)]):
                doc_slice = slice(
                    bisect_right(doc_ends, start), bisect_left(doc_ends, end) + 1
                )
                sequence, offset = divmod(block["start"] + start, length)
                fragments.append(
                    (
                        sequence,
                        offset,
                        compress(ids[start:end]),
                        block["doc_ids"][doc_slice],
                    )
                )
        fragment_batch = to_record_batch(fragments, _FRAGMENT_SCHEMA)
        slots = shards.permutation.forward(fragment_batch[0].to_numpy())
        yield fragment_batch.set_column(0, "slot", pa.array(slots))


def _write_shard_range(shards: TokenShards, batches: Batches) -> Batches:
    fragments = chain.from_iterable(
        batch[chunk].to_pylist()
        for batch in batches
        for chunk in iter_chunks(batch["ids"])
    )
    for shard, group in groupby(
        fragments, lambda row: row["slot"] // shards.sequences_per_shard
    ):
        yield _write_shard(shards, shard, group)


def _write_shard(
    shards: TokenShards, shard: int, fragments: Iterator[dict]
) -> pa.RecordBatch:
    """Stream sorted fragments into a shard file, and return its index rows."""
    first_slot = shard * shards.sequences_per_shard
    slots = np.arange(
        first_slot, min(first_slot + shards.sequences_per_shard, shards.n_sequences)
    )
    decompress = zstandard.ZstdDecompressor().decompress
    padding = np.array(shards.padding, shards.dtype).tobytes()
    by_slot = groupby(fragments, itemgetter("slot"))
    index_rows = []
    with _open_atomic_output(shards.shard_path(shard)) as file:
        for sequence, (slot, group) in zip(
            shards.permutation.inverse(slots), by_slot, strict=True
        ):
            slot_fragments = list(group)
            ids = b"".join(decompress(fragment["ids"]) for fragment in slot_fragments)
            n_tokens = len(ids) // len(padding)
            record = ids + padding * (shards.sequence_length - n_tokens)
            doc_ids = [
                doc_id for fragment in slot_fragments for doc_id in fragment["doc_ids"]
            ]
            digest = sha256(record).hexdigest()
            index_rows.append(
                (slot, sequence, shard, file.tell(), n_tokens, doc_ids, digest)
            )
            file.write(record)
    return to_record_batch(index_rows, _INDEX_SCHEMA)


@contextmanager
def _open_atomic_output(url: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file, then rename it. Task attempts are idempotent, so any may commit."""
    file_system, path = _resolve_filesystem(url)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.pending-{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path, percent-encoding Spark's raw URLs as Arrow requires."""
    if urlparse(location).scheme:
        return FileSystem.from_uri(quote(location, safe=":/@"))
    return FileSystem.from_uri(Path(location))
