"""Words of many texts at once, as numpy arrays over an Arrow column.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Texts are taken as UTF-8, so these bytes
never occur inside a longer character. A missing text has no words.

Words are named by 64-bit hashes of their bytes. All functions work on slices
of a few megabytes of text, so the arrays stay small whatever a Spark batch
holds; one text is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit numbers over all output bits; one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: dict[str, np.ndarray] = {}


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.multiply.accumulate(steps)
    return have[:n]


_INVERSE = pow(int(BASE), -1, 1 << 64)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each span; equal content gives equal hashes anywhere."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("base", int(BASE), len(values)), out=sums[1:])
    inverse = _power("inverse", _INVERSE, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts: text k has words first[k] to first[k+1]."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; null texts are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; all other bytes stay."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of all texts with their hashes; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = lower_ascii(data)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data - np.uint8(9)) > 4)
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # a word ends with its text
    begins[cuts] |= inside[cuts + 1]
    stops[cuts - 1] |= inside[cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``most`` bytes of text, or a single longer one."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def runs(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. count-1 for each count, one after the other."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of whole numbers from 0, and where each value stands among them.

    Sorts numbers made of a value's upper bits and its position, which takes about half the time of
    finding the order of the values. Values that differ in lower bits only are put in order afterwards.
    """
    if not len(values):
        return values, np.zeros(0, np.int64)
    values, kind = values.astype(np.uint64, copy=False), values.dtype
    bits = len(values).bit_length()
    shift, low = np.uint64(min(bits, 64 - int(values.max()).bit_length())), np.uint64((1 << bits) - 1)
    keys = values << shift
    keys &= ~low
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    order = (keys & low).view(np.int64)
    ordered = values[order]
    new = np.append(True, ordered[1:] != ordered[:-1])
    if shift < bits:
        keys >>= np.uint64(bits)
        begins = np.append(True, keys[1:] != keys[:-1])
        if (new > begins).any():
            run = np.cumsum(begins) - 1
            mixed = np.zeros(run[-1] + 1, bool)
            mixed[run[new > begins]] = True
            places = np.flatnonzero(mixed[run])
            order[places] = order[places[np.argsort(ordered[places])]]
            ordered = values[order]
            new = np.append(True, ordered[1:] != ordered[:-1])
    at = np.empty(len(values), np.int64)
    at[order] = np.cumsum(new) - 1
    return ordered[new].astype(kind, copy=False), at
