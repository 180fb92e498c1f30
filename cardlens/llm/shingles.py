"""Sets of word shingles and their MinHash signatures."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardlens.llm.ragged import offsets_of
from cardlens.llm.tokens import words_of


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's words in lower-case A-Z, flat with offsets."""
    words, offsets = words_of(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    kinds = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return kinds[coded.indices.to_numpy(zero_copy_only=False)], offsets


def shingle_sets(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted 64-bit hashes, flat with offsets.

    A text with fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    words, offsets = word_hashes(texts)
    sets = []
    for a, b in zip(offsets, offsets[1:]):
        own = words[a:b]
        width = min(size, len(own))
        count = len(own) - width + 1 if width else 0
        total = np.full(count, width, np.uint64)
        for i in range(width):
            total = mixed(total + own[i : i + count])
        sets.append(np.unique(total))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), offsets_of(np.fromiter(map(len, sets), np.int64, len(sets)))


def signatures(sets: np.ndarray, offsets: np.ndarray, hashes: int, seed: int = 1) -> np.ndarray:
    """MinHash signatures, a row of ``hashes`` 32-bit minima per set; empty sets have the largest number throughout."""
    draw = np.random.default_rng(seed)
    factors, shifts = draw.integers(0, 1 << 63, (2, hashes), dtype=np.uint64)
    out = np.full((len(offsets) - 1, hashes), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        for i in range(hashes):
            values = (sets * (factors[i] * np.uint64(2) + np.uint64(1)) + shifts[i]) >> np.uint64(32)
            out[full, i] = np.minimum.reduceat(values, offsets[full])
    return out


def set_digest(values: np.ndarray) -> bytes:
    """16 bytes that name a set."""
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()
