"""Vectorized word splitting for batches of texts, without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from parcelstar.llm.arrays import lengths_to_bounds

# Sets of bytes that separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


@dataclass(frozen=True)
class TokenizedWords:
    """The dictionary-encoded words of a batch, in order. ``bounds`` delimits each text's words.

    ``codes`` are indices into ``vocabulary``. ``starts`` and ``ends`` are byte offsets into the
    whole batch, in which text i begins at ``offsets[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            self.codes
        ]


def split_words(texts: pa.Array, separators: bytes) -> TokenizedWords:
    """Lowercase ASCII letters and split the texts into non-empty words on ``separators``."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    in_word = build_byte_lookup(separators, member=False).take(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    starts = np.flatnonzero(next_in_word & (is_text_boundary | ~prev_in_word))
    ends = np.flatnonzero(prev_in_word & (is_text_boundary | ~next_in_word))
    vocabulary, codes = dictionary_encode_pieces(
        data[in_word], lengths_to_bounds(ends - starts)
    )
    return TokenizedWords(
        vocabulary, codes, np.searchsorted(starts, offsets), starts, ends, offsets
    )


def dictionary_encode_pieces(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split ``data`` at ``bounds`` and return the distinct pieces and each piece's index in them."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their offsets. Assumes no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_byte_lookup(byte_values: bytes, member: bool = True) -> np.ndarray:
    """Build a lookup table mapping ``byte_values`` to ``member`` and other bytes to its negation."""
    return np.isin(np.arange(256), list(byte_values), invert=not member)
