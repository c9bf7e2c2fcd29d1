"""Language identification from averaged hashed subword embeddings and a linear softmax.

Every three-byte piece of a text, in lower case with non-letters as spaces, is
hashed to one of BUCKETS embeddings. Their average goes through a linear layer
and a softmax. Embeddings and layer are trained together by stochastic gradient
descent on a bounded sample. A part of that sample is kept back to calibrate
the probabilities and to find the score below which a prediction is rejected.

A prediction needs no embedding arithmetic: averaging and the linear layer
commute, so each bucket has one number per language, and a text's result is
their mean over its pieces.

Defined cases: a text that is null or has no letter gets ``und`` with score 0
and is rejected; ties go to the language that sorts first; with no labelled row
to learn from every text gets ``und``; very long texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.sampling import bounded_sample, fold
from learnlytics.llm.words import lower_ascii, slices, text_bytes
from learnlytics.sources.tables import read_table

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
SIZE = 8
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 20_000
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"


def piece_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that start at each byte."""
    data = lower_ascii(data)
    letter = ((data - np.uint8(97)) < 26) | (data >= 128)
    data = np.where(letter, data, np.uint8(32)).astype(np.uint32)
    data = np.concatenate([data, np.full(2, 32, np.uint32)])
    joined = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # BUCKETS x languages
    bias: np.ndarray
    sharpness: float
    least_score: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of each language for each text."""
        data, offsets = text_bytes(texts)
        out = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(np.diff(offsets))
        if len(full):
            pieces = self.weights[piece_buckets(data)]
            out[full] = np.add.reduceat(pieces, offsets[full], axis=0, dtype=np.float64)
            out[full] /= np.diff(offsets)[full][:, None]
        return softmax((out + self.bias) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(piece_buckets(np.frombuffer(text.encode(), np.uint8)), return_counts=True)
    return found, (counts / max(counts.sum(), 1)).astype(np.float32)


def fit(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 16, rate: float = 0.5) -> LanguageModel:
    """Train on labelled texts; each fifth one only calibrates."""
    languages = sorted(set(labels))
    wanted = np.array([languages.index(x) for x in labels])
    bags = [_bag(x) for x in texts]
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.1, (BUCKETS, SIZE)).astype(np.float32)
    layer = rng.normal(0, 0.1, (SIZE, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    test = np.arange(len(bags)) % 5 == 4
    train = np.flatnonzero(~test)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(train)
        for at in range(0, len(train), batch):
            some = train[at : at + batch]
            ids = np.concatenate([bags[i][0] for i in some])
            shares = np.concatenate([bags[i][1] for i in some])[:, None]
            owner = np.repeat(np.arange(len(some)), [len(bags[i][0]) for i in some])
            mean = np.zeros((len(some), SIZE), np.float32)
            np.add.at(mean, owner, embeddings[ids] * shares)
            error = softmax(mean @ layer + bias)
            error[np.arange(len(some)), wanted[some]] -= 1
            back = error @ layer.T
            layer -= step * mean.T @ error
            bias -= step * error.mean(axis=0)
            # A piece is a small share of a text, so its embedding takes larger steps.
            np.add.at(embeddings, ids, -20 * step * shares * back[owner])
    model = LanguageModel(languages, (embeddings @ layer).astype(np.float32), bias, 1.0, 0.0)
    return _calibrated(model, [texts[i] for i in np.flatnonzero(test)], wanted[test]) if test.any() else model


def _calibrated(model: LanguageModel, texts: list[str], wanted: np.ndarray, accuracy: float = 0.99) -> LanguageModel:
    """Choose the sharpness of least loss and the lowest score at which accepted texts reach ``accuracy``."""
    rows = np.arange(len(texts))
    raw = np.log(np.maximum(model.scores(pa.array(texts)), 1e-300))
    losses = {s: -np.log(np.maximum(softmax(raw * s)[rows, wanted], 1e-9)).mean() for s in 2.0 ** np.arange(-3, 6.5, 0.5)}
    model.sharpness = min(losses, key=losses.get)
    found = softmax(raw * model.sharpness)
    order = np.argsort(-found.max(axis=1), kind="stable")
    right = np.cumsum((found.argmax(axis=1) == wanted)[order]) / (rows + 1)
    good = np.flatnonzero(right >= accuracy)
    model.least_score = float(found.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def train_language_model(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most about ``sample`` documents per language, each of at most SAMPLE_CHARS characters."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") <= SAMPLE_CHARS)).select("doc_id", "text", "lang")
    rows = bounded_sample(known, "doc_id", "lang", sample).orderBy("doc_id", "text").collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def _has_letter(text: str | None) -> bool:
    return text is not None and (any(map(str.isalpha, text[:64])) or any(map(str.isalpha, text)))


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred, score and accepted (the score reaches the calibrated limit)."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column("text")
            lettered = np.array([_has_letter(x) for x in texts.to_pylist()], bool)
            if model is None:
                names, best = [UNKNOWN] * len(texts), np.zeros(len(texts))
            else:
                scores = model.scores(texts)
                names = [model.languages[i] if ok else UNKNOWN for i, ok in zip(scores.argmax(axis=1), lettered)]
                best = np.where(lettered, scores.max(axis=1), 0.0)
            accepted = lettered & (best >= (model.least_score if model else 2.0))
            yield pa.record_batch([part.column("doc_id"), pa.array(names), pa.array(best), pa.array(accepted)], ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def identify_languages(spark: SparkSession, base: str) -> DataFrame:
    """Languages of all documents by a model that never saw the held-out fold."""
    docs = read_table(spark, base, "documents")
    model = train_language_model(docs.where(fold("doc_id", FOLDS) != HELD_OUT))
    found = predict_language(docs, model)
    return found.select("doc_id", (fold("doc_id", FOLDS) == HELD_OUT).alias("held_out"), "lang_pred", "score", "accepted")
