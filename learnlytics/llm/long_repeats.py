"""Exact removal of passages that repeat anywhere in a corpus, found by recompression.

A passage is a window of WINDOW words; every word inside a window whose words
also start anywhere else, in another document or the same one, is removed.

First, all texts are parsed by recompression (``recompression.py``) and the
symbols that occur once in the corpus are found. A window that holds all the
words such a symbol depends on can have no second occurrence. Only the windows
left, which lie in long repeats, are then compared as a whole. So no repeat is
missed, and unique text costs a few symbols instead of a window per word.

Defined cases: a null text has no words; texts shorter than a window stay
whole; all copies of a repeat are removed, the first included; windows are
judged on the input, not on what is left; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.blocks import among, range_count, send_keys, shared_keys, unpack, with_keys, word_hashes, write_blocks
from learnlytics.llm.recompression import parse
from learnlytics.llm.words import find_words, slices, span_hashes
from learnlytics.sources.tables import read_table

WINDOW = 35


def open_windows(words: np.ndarray, first: np.ndarray, shared: np.ndarray, size: int) -> np.ndarray:
    """First words of the windows that no unique symbol rules out."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.int64)
    symbols = parse(words, first)
    once = ~among(symbols.names, shared)
    low, high = symbols.low[once].astype(np.int64), symbols.high[once].astype(np.int64)
    begin, fits = np.maximum(high - size, 0), (high - low <= size) & (low >= 0)
    ruled = np.zeros(n + 2, np.int64)
    np.add.at(ruled, begin[fits], 1)
    np.add.at(ruled, low[fits] + 1, -1)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.flatnonzero((np.cumsum(ruled)[: n - size + 1] <= 0) & (owner[: n - size + 1] == owner[size - 1 :]))


def mark_repeats(spark: SparkSession, docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Rows of doc_id, n_words, n_removed, and the text left with its words joined by one space."""
    blocks = write_blocks(spark, docs.select("doc_id", "text"), "long_repeats")
    ranges = range_count(blocks)
    sent = "range long, block long, keys binary"

    def send_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                yield send_keys(block, parse(*word_hashes(unpack(data.as_py()))).names, ranges)

    def send_windows(block: int, part: pa.RecordBatch, shared: np.ndarray) -> pa.RecordBatch:
        words, first = word_hashes(part)
        at = open_windows(words, first, shared, size)
        return send_keys(block, span_hashes(words, at, at + size), ranges)

    def remove(block: int, part: pa.RecordBatch, shared: np.ndarray) -> pa.RecordBatch:
        return pa.Table.from_batches([_without(x, shared, size) for x in slices(iter([part]))]).combine_chunks().to_batches()[0]

    symbols = shared_keys(blocks.mapInArrow(send_symbols, sent))
    windows = shared_keys(with_keys(blocks, symbols, send_windows, sent))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_keys(blocks, windows, remove, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def _without(part: pa.RecordBatch, shared: np.ndarray, size: int) -> pa.RecordBatch:
    w = find_words(part.column("text"))
    n, owner = len(w.hashes), np.repeat(np.arange(part.num_rows), np.diff(w.first))
    change = np.zeros(n + 1, np.int64)
    if n >= size:
        at = np.flatnonzero(owner[: n - size + 1] == owner[size - 1 :])
        at = at[among(span_hashes(w.hashes, at, at + size), shared)]
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
    kept = np.cumsum(change)[:n] == 0
    data, texts = w.data.tobytes(), []
    for begin, end in zip(w.first[:-1], w.first[1:]):
        here = np.flatnonzero(kept[begin:end]) + begin
        texts.append(b" ".join([data[a:b] for a, b in zip(w.starts[here].tolist(), w.ends[here].tolist())]).decode())
    removed = np.concatenate([[0], np.cumsum(~kept)])
    return pa.record_batch(
        [part.column("doc_id"), pa.array(np.diff(w.first)), pa.array(removed[w.first[1:]] - removed[w.first[:-1]]), pa.array(texts, pa.string())],
        ["doc_id", "n_words", "n_removed", "kept_text"],
    )


def remove_long_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document, as counts and the SHA-256 of the text."""
    left = mark_repeats(spark, read_table(spark, base, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
