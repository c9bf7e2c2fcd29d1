"""HyperMinHash sketches of shingle sets.

A set of 64-bit hashes falls into REGISTERS buckets by its top bits. A register
keeps of the least remaining value only how many zeros it starts with and its
next MANTISSA bits, in 16 bits altogether. An empty register takes the least
hash of all values, by a hash function of its own. This depends on the values
alone, not on how many there are, so small sets compare as well as large ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from learnlytics.llm.words import find_words, mix

REGISTERS, BUCKET_BITS, MANTISSA = 256, 8, 10
BAND = 6
BANDS = 32
SHINGLE = 3

_rng = np.random.default_rng(11)
_SPREAD = _rng.integers(1, 1 << 63, REGISTERS, dtype=np.uint64) << np.uint64(1) | np.uint64(1)
_ORDER = _rng.permutation(REGISTERS)[: BAND * BANDS].reshape(BANDS, BAND)
_FACTORS = (_rng.integers(1, 1 << 62, BAND, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of ``size`` words in a row; of all words where a text has fewer."""
    w = find_words(texts, lower=True)
    h = w.hashes
    joined = np.zeros(len(h), np.uint64)
    if len(h) >= size:
        for k in range(size):
            joined[: len(h) - size + 1] = mix(joined[: len(h) - size + 1] + h[k : len(h) - size + 1 + k])
    out = []
    for begin, end in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if end - begin >= size:
            out.append(np.unique(joined[begin : end - size + 1]))
        elif end > begin:
            short = np.full(1, end - begin, np.uint64)
            for x in h[begin:end]:
                short = mix(short + x)
            out.append(short)
        else:
            out.append(h[:0])
    return out


def _compress(values: np.ndarray) -> np.ndarray:
    """How many zeros each value starts with, and the MANTISSA bits after its first one."""
    zeros = np.maximum(64 - np.frexp(values.astype(np.float64))[1], 0)
    mantissa = (values << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA)
    return (zeros.astype(np.uint64) << np.uint64(MANTISSA) | mantissa).astype(np.uint16)


def sketch(values: np.ndarray) -> np.ndarray:
    """The registers of a sorted, non-empty set."""
    buckets = (values >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.append(True, buckets[1:] != buckets[:-1])
    least = np.zeros(REGISTERS, np.uint64)
    least[buckets[first]] = values[first] << np.uint64(BUCKET_BITS)
    empty = np.ones(REGISTERS, bool)
    empty[buckets[first]] = False
    if empty.any():
        least[empty] = (_SPREAD[empty, None] * mix(values)).min(axis=1)
    return _compress(least | np.uint64(1 << (BUCKET_BITS - 1)))


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band of registers; equal bands have equal keys."""
    joined = (registers[_ORDER].astype(np.uint64) * _FACTORS).sum(axis=1, dtype=np.uint64)
    return mix(joined + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the share that unlike registers agree by chance.

    Two registers of different sets agree if their zeros do, which has odds of
    one in three, and their mantissas do.
    """
    chance = 1 / (3 * 2**MANTISSA)
    return np.maximum(((a == b).mean(axis=-1) - chance) / (1 - chance), 0)
