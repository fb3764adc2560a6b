"""Executor-side functions for near-duplicate detection: shingling, MinHash sketches and exact Jaccard comparison."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

PARITY_WORDS = 16

_SKETCH_TYPE = pa.struct(
    [("size", pa.int64()), ("digest", pa.binary()), ("halves", pa.list_(pa.int64()))]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024


@dataclass(frozen=True)
class TensoredMinHash:
    """Tensored MinHash LSH for finding texts whose shingle sets have at least ``percent`` percent Jaccard similarity.

    Texts are ASCII-lowercased, split on ASCII whitespace and grouped into shingles of ``shingle_words`` words. A text
    with fewer words forms a single shingle.

    A sketch has two collections of ``n_halves`` half keys, each built from ``half_rows`` MinHash values. Pairing one
    half key from each collection gives the key of an LSH table, so there are ``n_halves ** 2`` tables. For texts at
    the similarity threshold, the probability of not colliding in any table is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    half_rows: int = 3
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    @property
    def n_halves(self) -> int:
        """The number of half keys per collection. A pair is missed only if all half keys of one collection differ."""
        mismatch_prob = 1 - (self.percent / 100) ** self.half_rows
        return (
            math.ceil(math.log(self.miss_rate / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )

    def sketch(self, text: Column) -> Column:
        """Return the shingle set's ``size`` and 128-bit ``digest``, and both collections' half keys in ``halves``."""
        shape = (2, 2 * self.n_halves * self.half_rows, 1)
        factors, offsets = np.random.default_rng(self.seed).integers(
            2**32, size=shape, dtype=np.uint32
        ) | np.uint32(1)
        multiplier_powers = np.cumprod(np.full(self.half_rows, _HASH_MULTIPLIER))

        def compute_sketch(content: bytes) -> tuple:
            hashes = self._hashes(content)
            if not len(hashes):
                return 0, None, None
            hashes32 = (hashes >> 32).astype(np.uint32)
            minhashes = np.full(len(factors), 2**32 - 1, np.uint32)
            for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
                permuted = factors * hashes32[start : start + _SHINGLES_PER_BATCH]
                permuted += offsets
                np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
            half_keys = minhashes.reshape(-1, self.half_rows) @ multiplier_powers
            return len(hashes), xxhash.xxh3_128_digest(hashes), half_keys.view(np.int64)

        @arrow_udf(from_arrow_type(_SKETCH_TYPE))
        def sketch_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [compute_sketch(content.as_py()) for content in texts], _SKETCH_TYPE
            )

        return sketch_udf(text.cast("binary"))

    def shingle_hashes(self, text: Column) -> Column:
        """Return a 64-bit hash of each distinct shingle."""

        @arrow_udf("array<bigint>")
        def shingle_hashes_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._hashes(content.as_py()).view(np.int64) for content in texts],
                pa.list_(pa.int64()),
            )

        return shingle_hashes_udf(text.cast("binary"))

    def parity_bits(self, text: Column) -> Column:
        """Return a bitmap of ``PARITY_WORDS`` 64-bit integers in which each shingle toggles one bit.

        The Hamming distance of two bitmaps is a lower bound on the number of differing shingles (Sandes et al., 2020).
        """

        def compute_bitmap(content: bytes) -> np.ndarray:
            bit_positions = (self._hashes(content) >> 32).astype(np.intp) % (
                64 * PARITY_WORDS
            )
            return np.packbits(
                np.bincount(bit_positions, minlength=64 * PARITY_WORDS) % 2
            ).view(np.int64)

        @arrow_udf("array<bigint>")
        def parity_bits_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [compute_bitmap(content.as_py()) for content in texts],
                pa.list_(pa.int64()),
            )

        return parity_bits_udf(text.cast("binary"))

    def are_alike(self, left_text: Column, right_text: Column) -> Column:
        """Return whether two texts meet the Jaccard threshold, comparing exact shingle sets rather than hashes."""

        @arrow_udf("boolean")
        def is_similar_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            get_shingles = lru_cache(maxsize=8)(self._shingles)
            pairs = (
                (get_shingles(left.as_py()), get_shingles(right.as_py()))
                for left, right in zip(left_texts, right_texts)
            )
            is_similar = [
                (100 + self.percent) * len(a & b) >= self.percent * (len(a) + len(b))
                for a, b in pairs
            ]
            return pa.array(is_similar, pa.bool_())

        return is_similar_udf(left_text.cast("binary"), right_text.cast("binary"))

    def _shingles(self, content: bytes) -> set[tuple[bytes, ...]]:
        words = content.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashes(self, content: bytes) -> np.ndarray:
        """Return the distinct hashes of a text's shingles in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, content.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes += word_hashes[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        hashes.sort()
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]
