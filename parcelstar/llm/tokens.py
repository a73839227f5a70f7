"""Batched byte-level BPE tokenization using a public vocabulary in the tiktoken format."""

import base64
import os
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from parcelstar.llm.arrays import lengths_to_bounds, ranges
from parcelstar.llm.batches import with_text_columns
from parcelstar.llm.words import dictionary_encode_pieces, text_bytes

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Longer unbroken runs are encoded in chunks, as a million characters overflow the encoder's stack.
_MAX_RUN_LENGTH = 100_000
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 32


class _PieceEncodingCache(dict[bytes, bytes]):
    """Encodes pieces on demand and caches short ones until full; frequent pieces appear early."""

    def __init__(self, ranks: dict[bytes, int], type_code: str):
        self.type_code = type_code
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, piece: bytes) -> bytes:
        text, ids = piece.decode(), array(self.type_code)
        for start in range(0, len(text), _MAX_RUN_LENGTH):
            ids.fromlist(
                self.encoding.encode_ordinary(text[start : start + _MAX_RUN_LENGTH])
            )
        encoded = ids.tobytes()
        if len(self) < _MAX_CACHED_PIECES and len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self[piece] = encoded
        return encoded


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer. The two ids after the highest rank are the end-of-text and padding tokens."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a local BPE rank file, defaulting to the vocabulary in ``TOKENIZER_DIR``."""
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise RuntimeError(
                f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}."
            )
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def end_of_text(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def padding(self) -> int:
        return self.end_of_text + 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.padding < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_of_text`` after each text, and text boundaries.

        Texts are first split before spaces adjacent to a visible ASCII character. No token spans
        such a boundary, so each distinct piece only needs to be encoded once.
        """
        data, offsets = text_bytes(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
        is_boundary[offsets] = True
        piece_bounds = np.flatnonzero(is_boundary)
        pieces, codes = dictionary_encode_pieces(data, piece_bounds)

        encoded = list(
            map(self._pieces.__getitem__, pieces.to_numpy(zero_copy_only=False))
        )
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.dtype.itemsize
        )
        piece_tokens = np.frombuffer(b"".join(encoded), self.dtype.char).astype(
            self.dtype, copy=False
        )
        ids = piece_tokens.take(
            ranges(lengths_to_bounds(sizes).take(codes), sizes.take(codes))
        )
        bounds = lengths_to_bounds(sizes.take(codes))[
            np.searchsorted(piece_bounds, offsets)
        ]
        return np.insert(ids, bounds[1:], self.end_of_text), bounds + np.arange(
            len(bounds)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Special tokens are not supported."""
        return self._pieces.encoding.decode(ids.tolist())

    def __reduce__(self) -> tuple:
        return Tokenizer, (self.ranks,)

    @cached_property
    def _pieces(self) -> _PieceEncodingCache:
        return _PieceEncodingCache(self.ranks, self.dtype.char)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace ``n_tokens``. It includes end-of-text, so null or empty text counts as 1."""
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"n_tokens": np.diff(broadcast_tokenizer.value.encode(texts)[1])}

    return with_text_columns(docs, count_batch_tokens, "n_tokens long")
