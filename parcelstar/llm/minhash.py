"""Shingle sets and their one-permutation MinHash signatures.

One-permutation hashing is from Li, Owen and Zhang (2012); empty bins are filled as in Shrivastava,
"Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from parcelstar.llm.arrays import mix64
from parcelstar.llm.words import WHITE_SPACE, split_words


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size, similarity threshold and LSH banding for near-duplicate detection.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_rows) ** bands``.
    With the defaults that is 2 in 100,000 at 0.75, and 1 in 8 million at 0.8.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 40
    band_rows: int = 5

    @property
    def bins(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` yields a single shingle, or none if it has no words.
        """
        words = split_words(texts, WHITE_SPACE)
        hashes, width = words.hashes(), self.shingle_words
        weights = _odd_weights(width)
        count = max(len(hashes) - width + 1, 0)
        shingles = mix64(sum(hashes[i : i + count] * weights[i] for i in range(width)))
        sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                ordered = np.sort(shingles[start : end - width + 1])
                sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
            elif end > start:
                sets.append(
                    mix64(
                        (hashes[start:end] * weights[: end - start]).sum(keepdims=True)
                    )
                )
            else:
                sets.append(hashes[:0])
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash of a non-empty set in each of ``bins`` equal-width ranges.

        An empty bin probes the others and copies the first non-empty one. Each bin has its own
        random probe order, which is the same for all sets.
        """
        offsets = np.searchsorted(shingles, _bin_starts(self.bins))
        non_empty = offsets < np.append(offsets[1:], len(shingles))
        source_bins = _probe_order(self.bins)[non_empty].min(axis=0) % self.bins
        return shingles[offsets[source_bins]]

    def sketch(self, texts: pa.Array) -> dict[str, list]:
        """Return each shingle set's size, 128-bit digest and LSH bucket for every band."""
        sets = self.shingle_sets(texts)
        signatures = np.zeros((len(sets), self.bins), np.uint64)
        for row, shingles in enumerate(sets):
            if len(shingles):
                signatures[row] = self.signature(shingles)
        banded = (signatures * _odd_weights(self.bins)).reshape(
            -1, self.bands, self.band_rows
        )
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            "buckets": list(mix64(banded).sum(axis=2).view(np.int64)),
        }

    def full_sets(self, texts: pa.Array) -> dict[str, list]:
        """Return the shingle sets as signed 64-bit arrays, since Spark has no unsigned types."""
        return {
            "shingles": [
                shingles.view(np.int64) for shingles in self.shingle_sets(texts)
            ]
        }


@cache
def _odd_weights(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


@cache
def _bin_starts(bins: int) -> np.ndarray:
    return np.array([(i << 64) // bins for i in range(bins)], np.uint64)


@cache
def _probe_order(bins: int) -> np.ndarray:
    """Build the densification table, where ``[source, bin]`` is ``probe_rank * bins + source``.

    Every bin probes itself first. The minimum over non-empty sources identifies the bin to copy.
    """
    sort_keys = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    np.fill_diagonal(sort_keys, 0)
    ranks = sort_keys.argsort(axis=0).argsort(axis=0)
    return (ranks * bins + np.arange(bins)[:, None]).astype(
        np.min_scalar_type(bins * bins)
    )
