"""Benchmark decontamination by SimHash over item-sized windows.

Every benchmark item and every window of a document of its size gets a 64-bit
SimHash of its five-word shingles. Items whose sizes differ by at most SPREAD
share one window size; candidates are confirmed over exactly the item's words. Fingerprints are compared through
BLOCKS indexes of 16 bits: two fingerprints that differ in at most RADIUS bits
differ in at most RADIUS // BLOCKS bits of one block, so a table of all such
block values finds every pair within the radius. Candidates are confirmed by
their exact weighted Jaccard similarity, where a shingle weighs as often as it
occurs. Only windows with enough shingles of any item are compared, as no other
can reach the limit; so the wide radius costs little.

The benchmark is the query set: it is held in every task, in blocks of at most
ITEMS items, and documents stream past it without a shuffle.

Defined cases: A-Z and a-z are the same; an item of fewer than five words is
one shingle; a null or empty text, of a document or an item, matches nothing;
an empty benchmark leaves all documents; repeated items match separately.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from learnlytics.llm.words import find_words, mix, slices
from learnlytics.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
RADIUS, BLOCKS = 22, 4
SPREAD = 0.08
ITEMS = 2000
CHUNK = 4096


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word."""
    out = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + len(out)])
    return out


def window_sums(values: np.ndarray, longest: int) -> np.ndarray:
    """Running sums of +1 and -1 for each of the 64 bits; their differences sum up any window.

    Sums may wrap around, as only differences of up to ``longest`` shingles are taken.
    """
    kind = np.int8 if longest < 128 else np.int32
    sums = np.zeros((len(values) + 1, 64), kind)
    sums[1:] = np.unpackbits(values.view(np.uint8)).reshape(-1, 64)
    sums[1:] += sums[1:] - kind(1)
    return np.add.accumulate(sums, axis=0, dtype=kind, out=sums)


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` shingles."""
    return np.packbits((sums[size:] - sums[:-size]).reshape(-1) > 0).view(np.uint64)


_NEAR = np.flatnonzero(np.bitwise_count(np.arange(1 << 16, dtype=np.uint16)) <= RADIUS // BLOCKS).astype(np.uint16)


@dataclass
class ItemClass:
    """Items of about the same number of words, with their block tables."""

    width: int  # words in a shingle
    size: int  # shingles in a window
    ids: list
    shingles: list[np.ndarray]
    known: list[set[int]]  # the same as sets
    prints: np.ndarray
    near: np.ndarray  # BLOCKS x 65536

    def least_known(self, least: float) -> float:
        """Shingles of items that a window has at least if an item at one of its ends is similar enough."""
        return min(least * len(x) - max(len(x) - self.size, 0) for x in self.shingles)

    def candidates(self, found: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Items and the windows whose fingerprints lie within the radius."""
        blocks = found.view(np.uint16).reshape(-1, BLOCKS)
        hit = self.near[0][blocks[:, 0]]
        for b in range(1, BLOCKS):
            hit |= self.near[b][blocks[:, b]]
        at = np.flatnonzero(hit)
        found = found[at]
        for item, own in enumerate(self.prints):
            close = at[np.bitwise_count(found ^ own) <= RADIUS]
            if len(close):
                yield item, close


def index_items(items: list[tuple]) -> list[ItemClass]:
    """Group (id, text) by length and build the block tables."""
    words = find_words(pa.array([t for _, t in items], pa.string()), lower=True)
    found = []
    for (key, _), begin, end in zip(items, words.first[:-1], words.first[1:]):
        if end > begin:
            width = min(SHINGLE, int(end - begin))
            found.append((width, key, shingles(words.hashes[begin:end], width)))
    groups: list[list] = []
    for item in sorted(found, key=lambda x: (x[0], len(x[2]))):
        if not groups or groups[-1][0][0] != item[0] or len(item[2]) > (1 + SPREAD) * len(groups[-1][0][2]):
            groups.append([])
        groups[-1].append(item)
    out = []
    for group in groups:
        width, sets = group[0][0], [x for _, _, x in group]
        prints = np.concatenate([fingerprints(window_sums(x, len(x)), len(x)) for x in sets])
        near = np.zeros((BLOCKS, 1 << 16), bool)
        for blocks in prints.view(np.uint16).reshape(-1, BLOCKS):
            for b in range(BLOCKS):
                near[b][blocks[b] ^ _NEAR] = True
        out.append(ItemClass(width, (len(sets[0]) + len(sets[-1])) // 2, [k for _, k, _ in group], sets, [set(x.tolist()) for x in sets], prints, near))
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    values, counts = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(counts[: len(a)], minlength=len(values)), np.bincount(counts[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def find_items(texts: pa.Array, index: list[ItemClass], least: float = SIMILARITY) -> list[tuple]:
    """The best match of each text and item: (text, item id, first word, words, similarity)."""
    w = find_words(texts, lower=True)
    counts_of_words, numbers = np.diff(w.first), np.arange(len(texts))
    best: dict[tuple, tuple] = {}
    for width in sorted({c.width for c in index}):
        classes = [c for c in index if c.width == width]
        # Empty words after each text fill up windows that reach beyond it, so that its neighbours play no part.
        gap = width + max(c.size - len(x) for c in classes for x in c.shingles)
        hashes = np.zeros(len(w.hashes) + gap * len(texts), np.uint64)
        hashes[np.arange(len(w.hashes)) + np.repeat(numbers * gap, counts_of_words)] = w.hashes
        begins, owner = w.first[:-1] + numbers * gap, np.repeat(numbers, counts_of_words + gap)
        stops = begins + counts_of_words
        values = shingles(hashes, width)
        longest = max(c.size for c in classes)
        of_items = np.unique(np.concatenate([x for c in classes for x in c.shingles]))
        place = np.minimum(np.searchsorted(of_items, values), len(of_items) - 1)
        known = np.append(0, np.cumsum(of_items[place] == values))
        for at in range(0, len(values), CHUNK):
            part = values[at : at + CHUNK + longest - 1]
            sums = None
            for c in classes:
                if len(part) < c.size:
                    continue
                counts = known[at + c.size : at + len(part) + 1] - known[at : at + len(part) + 1 - c.size]
                enough = np.flatnonzero(counts[:CHUNK] >= c.least_known(least))
                if not len(enough):
                    continue
                sums = window_sums(part, longest) if sums is None else sums
                for item, close in c.candidates(fingerprints(sums, c.size)[enough]):
                    close = enough[close]
                    own = c.shingles[item]
                    # The item may lie at either end of the window, or reach beyond it.
                    starts = np.unique(np.concatenate([close, close + c.size - len(own)])) + at
                    for first in starts[(starts >= 0) & (starts + len(own) <= len(values))].tolist():
                        text, words = int(owner[first]), len(own) + width - 1
                        if first + words > stops[text]:
                            continue
                        window = values[first : first + len(own)]
                        if sum(map(c.known[item].__contains__, window.tolist())) < least * len(own):
                            continue  # fewer shingles in common than the limit needs
                        same = similarity(window, own)
                        key = (text, width, c.size, item)
                        if same >= least and same > best.get(key, (0, 0))[0]:
                            best[key] = (same, first - int(begins[text]), c.ids[item], words)
    return [(text, item, start, words, same) for (text, *_), (same, start, item, words) in sorted(best.items())]


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple]]:
    """The benchmark's items (item_id, text) in blocks of at most ITEMS."""
    block: list[tuple] = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == ITEMS:
            yield block
            block = []
    yield block


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it contains, with the best window."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, first_word long, n_words long, similarity double"
    found = None
    for items in item_blocks(benchmark):

        def report(batches: Iterator[pa.RecordBatch], items: list[tuple] = items) -> Iterator[pa.RecordBatch]:
            index = index_items(items)
            for part in slices(batches):
                rows = find_items(part.column("text"), index)
                text, item, first, words, same = zip(*rows) if rows else [[]] * 5
                ids = part.column("doc_id").take(pa.array(text, pa.int64()))
                yield pa.record_batch(
                    [ids, pa.array(item, pa.int64()), pa.array(first, pa.int64()), pa.array(words, pa.int64()), pa.array(same, pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

        matches = docs.select("doc_id", "text").mapInArrow(report, schema)
        found = matches if found is None else found.union(matches)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; columns as given."""
    for items in item_blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items: list[tuple] = items) -> Iterator[pa.RecordBatch]:
            index = index_items(items)
            for part in slices(batches):
                keep = np.ones(part.num_rows, bool)
                keep[[row[0] for row in find_items(part.column("text"), index)]] = False
                yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
