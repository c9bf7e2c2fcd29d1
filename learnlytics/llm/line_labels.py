"""Document quality from a linear-chain conditional random field over lines.

Each line with a word is a link of the chain and gets the label good or bad
from features of itself and of the lines beside it. The chain is trained on
documents labelled as a whole, whose lines take the document's label. Forward
and backward sums give each line's probability of being good; their mean,
weighted by line length, is mapped to the document's probability of being good
by a logistic curve fitted on the same sample.

Defined cases: a null text, or one without a word, scores 0; with no labelled
document to learn from every text scores 0; very long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.sampling import bounded_sample, fold
from learnlytics.llm.words import find_words, slices, span_hashes
from learnlytics.sources.tables import read_table

SAMPLE_PER_LABEL = 1500
SAMPLE_CHARS = 20_000
FOLDS, HELD_OUT = 5, 0
LEAST_SCORE = 0.3


@dataclass
class Lines:
    """Lines with a word: text k has lines first[k] to first[k+1]."""

    first: np.ndarray
    chars: np.ndarray
    features: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Shares of capitals, digits, symbols, exclamations and repeats, word length and size of each line."""
    w = find_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(w.first))
    if not len(w.starts):
        return Lines(np.zeros(len(texts) + 1, int), np.zeros(0), np.zeros((0, 1)))
    row = np.cumsum(w.data == 10, dtype=np.int64)[w.starts] + owner
    new = np.concatenate([[True], row[1:] != row[:-1]]) | np.concatenate([[True], owner[1:] != owner[:-1]])
    at = np.flatnonzero(new)  # first word of each line
    words = np.diff(np.append(at, len(w.starts)))
    begins, ends = w.starts[at], w.ends[np.append(at[1:], len(w.starts)) - 1]
    chars = (ends - begins).astype(float)
    share = lambda mask: np.add.reduceat(mask.view(np.uint8), begins, dtype=np.int64) / chars
    d = w.data
    punctuation = ((d >= 33) & (d < 48)) | ((d >= 58) & (d < 65)) | ((d >= 91) & (d < 97)) | ((d >= 123) & (d < 127))
    punctuation &= (d != 44) & (d != 46)
    same = np.concatenate([[False], w.hashes[1:] == w.hashes[:-1]]) & ~new
    lines = span_hashes(w.hashes, at, np.append(at[1:], len(w.starts)))
    first = np.searchsorted(owner[at], np.arange(len(texts) + 1))
    order = np.lexsort((lines, owner[at]))
    twin = (lines[order][1:] == lines[order][:-1]) & (owner[at][order][1:] == owner[at][order][:-1])
    repeated = np.zeros(len(at))
    repeated[order[1:][twin]] = 1
    own = np.stack(
        [
            share((d - np.uint8(65)) < 26),
            share((d - np.uint8(48)) < 10),
            share(punctuation),
            share(d == 33),
            np.add.reduceat(same.astype(float), at) / words,
            repeated,
            np.log(chars / words),
            np.log(words) / 4,
        ],
        axis=1,
    )
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1][np.diff(first) > 0]] = 0
    after[first[1:][np.diff(first) > 0] - 1] = 0
    return Lines(first, chars, np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1))


def forward_backward(scores: np.ndarray, steps: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the two labels for each line, and of label pairs (line before, line) summed over all.

    ``scores`` are log factors of lines and labels, ``steps`` those of label pairs.
    All chains advance together, one line at a time.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, (sizes.max() if len(sizes) else 0) + 1), "right")
    local, moves = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(steps)
    ahead, back = local.copy(), np.ones_like(local)
    for t, n in enumerate(active):
        here = starts[:n] + t
        if t:
            ahead[here] *= ahead[here - 1] @ moves
        ahead[here] /= ahead[here].sum(axis=1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        here = starts[: active[t + 1]] + t
        back[here] = (local[here + 1] * back[here + 1]) @ moves.T
        back[here] /= back[here].sum(axis=1, keepdims=True)
    lines = ahead * back
    lines /= lines.sum(axis=1, keepdims=True)
    inner = np.setdiff1d(np.arange(len(scores)), first[:-1])
    pairs = ahead[inner - 1][:, :, None] * moves * (local[inner] * back[inner])[:, None, :]
    return lines, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class LineModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # features x labels
    steps: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def share_good(self, lines: Lines) -> np.ndarray:
        """Length-weighted mean probability of a good line per text; -1 without lines."""
        sizes = np.diff(lines.first)
        out = np.full(len(sizes), -1.0)
        if len(lines.chars):
            good = forward_backward(((lines.features - self.centre) / self.spread) @ self.weights, self.steps, lines.first)[0][:, 1]
            full = sizes > 0
            at = lines.first[:-1][full]
            out[full] = np.add.reduceat(good * lines.chars, at) / np.add.reduceat(lines.chars, at)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        share = self.share_good(line_features(texts))
        return np.where(share < 0, 0.0, 1 / (1 + np.exp(-(self.curve[0] * share + self.curve[1]))))


def fit(texts: list[str], labels: list[int], rounds: int = 150, rate: float = 0.1) -> LineModel:
    """Maximise the likelihood of the line labels by gradient steps, then fit the document curve."""
    lines = line_features(pa.array(texts, pa.string()))
    goal = np.repeat(np.array(labels, int), np.diff(lines.first))
    x = lines.features
    centre, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    centre[-1], spread[-1] = 0, 1
    model = LineModel(centre, spread, np.zeros((x.shape[1], 2)), np.zeros((2, 2)))
    x = (x - centre) / spread
    inner = np.setdiff1d(np.arange(len(goal)), lines.first[:-1])
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (goal[inner - 1], goal[inner]), 1)
    speed = [np.full_like(model.weights, 1e-8), np.full_like(model.steps, 1e-8)]
    for _ in range(rounds):
        found, moves = forward_backward(x @ model.weights, model.steps, lines.first)
        slopes = [x.T @ (np.eye(2)[goal] - found) / len(x) - 1e-4 * model.weights, (pairs - moves) / len(x) - 1e-4 * model.steps]
        for value, slope, seen in zip((model.weights, model.steps), slopes, speed):
            seen += slope**2
            value += rate * slope / np.sqrt(seen)
    share, wanted = model.share_good(lines), np.array(labels, float)
    share, wanted = share[share >= 0], wanted[share >= 0]
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps on the logistic curve, slightly damped towards zero
        p = 1 / (1 + np.exp(-(a * share + b)))
        d = p * (1 - p)
        h = np.array([[(d * share**2).sum() + 0.1, (d * share).sum()], [(d * share).sum(), d.sum() + 0.1]])
        a, b = np.array([a, b]) - np.linalg.solve(h, [((p - wanted) * share).sum() + 0.1 * a, (p - wanted).sum() + 0.1 * b])
    model.curve = (float(a), float(b))
    return model


def train_line_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_PER_LABEL) -> LineModel | None:
    """Fit on at most about ``sample`` documents of each quality, each of at most SAMPLE_CHARS characters."""
    # The sample is bounded, so it goes to the texts and not the texts to it.
    known = bounded_sample(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id", "quality", sample)
    rows = docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS).join(F.broadcast(known), "doc_id").orderBy("doc_id", "text").collect()
    rows = [r for r in rows if r["text"].strip()]
    return fit([r["text"] for r in rows], [r["quality"] for r in rows]) if rows else None


def score_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """doc_id and the probability that the document is good."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = model.scores(part.column("text")) if model else np.zeros(part.num_rows)
            yield pa.record_batch([part.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def classify_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of all documents by a model that never saw labels of the held-out fold."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    model = train_line_model(docs, labels.where(fold("doc_id", FOLDS) != HELD_OUT))
    held_out = (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
