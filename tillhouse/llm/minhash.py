"""Word n-gram hashing and MinHash LSH banding for batches of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import byte_view, sizes_to_offsets, ranges, mix64

HASH_BASE = 0x9E3779B97F4A7C15


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word n-gram hashes and the n-gram count per text.

    Words are split on ASCII whitespace. A text with fewer than ``n`` words, including an empty
    text, yields a single n-gram of all its words.
    """
    data, offsets = byte_view(texts)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    curr_in_word = np.append(in_word, False)
    prev_in_word = np.append(False, in_word)
    boundaries = curr_in_word != prev_in_word
    boundaries[offsets] = True
    word_starts = np.flatnonzero(boundaries & curr_in_word)
    word_hashes = _span_hashes(
        data, word_starts, np.flatnonzero(boundaries & prev_in_word)
    )

    word_offsets = np.searchsorted(word_starts, offsets)
    counts = np.maximum(np.diff(word_offsets) - n + 1, 1)
    starts = ranges(word_offsets[:-1], counts)
    ends = np.minimum(starts + n, np.repeat(word_offsets[1:], counts))
    return _span_hashes(word_hashes, starts, ends), counts


def _span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial hash as a difference of prefix sums, shifted to position 0."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), len(values) + 1))

    prefix_sums = compute_powers(HASH_BASE)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    polynomials = (prefix_sums[ends] - prefix_sums[starts]) * compute_powers(
        pow(HASH_BASE, -1, 1 << 64)
    )[starts]
    return mix64(polynomials + (ends - starts + 1).astype(np.uint64))


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets share a bucket if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 128
    ) -> Banding:
        """Choose the most selective banding that achieves ``recall`` for pairs at the threshold."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("Threshold and recall must lie between 0 and 1")
        best_banding = None
        for rows in range(1, max_hashes + 1):
            bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if bands * rows > max_hashes:
                break
            best_banding = cls(bands, rows)
        if best_banding is None:
            raise ValueError(
                f"A recall of {recall} needs more than {max_hashes} hashes"
            )
        return best_banding

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket per text and band from the output of ``ngram_hashes``."""
        hashes32 = hashes.astype(np.uint32)
        text_starts = sizes_to_offsets(counts)[:-1]
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)) | 1
        minhashes = [
            np.minimum.reduceat(hashes32 * seed, text_starts)
            for seed in seeds.astype(np.uint32)
        ]
        mixed = mix64(np.column_stack(minhashes) + seeds)
        return mixed.reshape(-1, self.bands, self.rows).sum(axis=2).view(np.int64)
