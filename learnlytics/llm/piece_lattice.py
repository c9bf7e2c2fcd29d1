"""N-best SentencePiece segmentation, encoding and decoding.

A text's pieces form a lattice. Viterbi's forward pass gives the best score from
the start to every position. Those scores are the exact cost still to come for
an A* search that runs backward from the end, so it meets the segmentations in
order of their score, and stops after the N best.

No piece holds a word and a space after it, so the lattice narrows to one point
before each space, and around line ends and tabs if no piece holds them. The best
ids of each stretch between such points are kept for its next occurrence, in a few
arrays where 64-bit hashes stand for the stretches, so that every worker process has
room for many. A text's N best differ only in the stretches that lose least by it; A* searches those, and
the others of the N best are given as what they change there.

Piece scores are log probabilities by Zipf's law over the vocabulary's merge
order. Characters without a piece are spelled in byte pieces.

Defined cases: a null text is empty; an empty text has no piece, one
segmentation and score 0; ties go to the longer last piece; the visible
space character U+2581 reads back as a space; very long texts are encoded whole;
repeated rows give repeated results, other columns are ignored, and an empty
table gives an empty result.
"""

from __future__ import annotations

import heapq
import itertools
import math
import operator
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from learnlytics.llm.forward_pass import PieceTree
from learnlytics.llm.words import runs, slices
from learnlytics.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
N_BEST = 3
SPACE = "▁"
#: Characters of all stretches that a worker keeps, so that long ones cannot fill its memory.
KEPT = 6_000_000
#: Longer stretches are searched one by one, shorter ones so many at once that their arrays stay in the processor's cache.
SHORT, AT_ONCE = 60, 5_000
#: Text cut into stretches at once; as strings these take some ten times its size.
SLICE_BYTES = 1 << 19
CHANGES = pa.list_(pa.list_(pa.struct([("first", pa.int32()), ("size", pa.int32()), ("ids", pa.list_(pa.int32()))])))

_by_score = operator.itemgetter(0)


class Numbers:
    """Numbers texts from 0 in the order they come, and finds them by their hashes."""

    def __init__(self) -> None:
        self.hashes, self.numbers = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.new = array("q")

    def add(self, texts: Iterable[str]) -> None:
        self.new.extend(map(hash, texts))

    def find(self, texts: list[str]) -> np.ndarray:
        """The number of each text, -1 for those not added."""
        if self.new:
            new = np.array(self.new)
            order = np.argsort(new)
            at = np.searchsorted(self.hashes, new[order])
            self.numbers = np.insert(self.numbers, at, len(self.numbers) + order)
            self.hashes = np.insert(self.hashes, at, new[order])
            self.new = array("q")
        if not len(self.hashes):
            return np.full(len(texts), -1)
        wanted = np.fromiter(map(hash, texts), np.int64, len(texts))
        order = np.argsort(wanted)  # searching in order takes less time
        wanted = wanted[order]
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        found = np.empty(len(texts), np.int64)
        found[order] = np.where(self.hashes[at] == wanted, self.numbers[at], -1)
        return found

    def __getitem__(self, text: str) -> int:
        return int(self.find([text])[0])


class IdLists:
    """Many short lists of ids, one after the other in one array."""

    def __init__(self) -> None:
        self.flat, self.ends = array("i"), array("q", [0])

    def add(self, ids: bytes) -> None:
        self.flat.frombytes(ids)
        self.ends.append(len(self.flat))

    def __getitem__(self, number: int) -> list[int]:
        return self.flat[self.ends[number] : self.ends[number + 1]].tolist()

    def join(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all these lists, and where each list ends among them."""
        ends = np.frombuffer(self.ends, np.int64)
        starts = ends[numbers]
        sizes = ends[numbers + 1] - starts
        return np.frombuffer(self.flat, np.int32)[np.repeat(starts, sizes) + runs(sizes)], np.cumsum(sizes)


@dataclass
class Pieces:
    """A vocabulary: pieces with id and score, the ids of the 256 bytes, and what each id stands for."""

    known: dict[str, tuple[int, float]]
    bytes_at: list[int]
    byte_score: float
    spelled: list[bytes]
    longest: int

    def __post_init__(self) -> None:
        self.steps: dict[str, tuple] = {piece[:n]: () for piece in self.known for n in range(1, len(piece))}
        self.steps |= {piece: ((number,), score) for piece, (number, score) in self.known.items()}
        self.tree = PieceTree(self.known)
        alone = "".join(c for c in "\n\t" if not any(c in piece for piece in self.known))
        self.cut = re.compile(f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self._forget()

    def _forget(self) -> None:
        """Start anew with no stretch kept."""
        self.held = 0
        self.number, self.ids = Numbers(), IdLists()
        self.scores, self.losses = array("d"), array("d")

    def forward(self, text: str) -> tuple[list[float], list[list[tuple]]]:
        """The best score up to every position, and the pieces that end there as (score up to its end, start, ids)."""
        get, size = self.steps.get, len(text)
        best, into = [0.0] + [-math.inf] * size, [[] for _ in range(size + 1)]
        for start, character in enumerate(text):
            so_far = best[start]
            if character not in self.known:
                spelled = tuple([self.bytes_at[b] for b in character.encode()])
                total = so_far + self.byte_score * len(spelled)
                into[start + 1].append((total, start, spelled))
                if total > best[start + 1]:
                    best[start + 1] = total
            for end in range(start + 1, size + 1):
                piece = get(text[start:end])
                if piece is None:  # no piece begins like this
                    break
                if piece:
                    total = so_far + piece[1]
                    into[end].append((total, start, piece[0]))
                    if total > best[end]:
                        best[end] = total
        return best, into

    def search(self, text: str, most: int = N_BEST) -> list[tuple[float, tuple]]:
        """The ``most`` best segmentations as (score, ids), best first."""
        best, into = self.forward(text)
        open_ends, out = [(0.0, len(text), ())], []
        while open_ends and len(out) < most:
            loss, at, after = heapq.heappop(open_ends)
            if not at:
                ids = []
                while after:
                    ids.extend(after[0])
                    after = after[1]
                out.append((best[-1] - loss, tuple(ids)))
                continue
            for total, start, ids in into[at]:
                heapq.heappush(open_ends, (loss + best[at] - total, start, (ids, after)))
        return out

    def split(self, texts: list[str]) -> list[list[str]]:
        """The stretches of each text, all of which are kept from now on."""
        return self._split(texts)[0]

    def _split(self, texts: list[str]) -> tuple[list[list[str]], dict[str, int]]:
        """The stretches of each text, and the number of every stretch among the kept ones."""
        if self.held > KEPT:
            self._forget()
        parts = [self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        every = list(set().union(*parts))
        numbers = self.number.find(every)
        missing = numbers < 0
        new = list(itertools.compress(every, missing))
        for part in new:
            if len(part) > SHORT:
                self._keep(part)
        # Strings of like length take the same number of steps.
        short = sorted((x for x in new if len(x) <= SHORT), key=len)
        for first in range(0, len(short), AT_ONCE):
            self._keep_many(short[first : first + AT_ONCE])
        numbers[missing] = self.number.find(new)
        return parts, dict(zip(every, numbers.tolist()))

    def _keep_many(self, texts: list[str]) -> None:
        """``_keep`` for many short stretches."""
        ids, scores, losses, odd = self.tree.best_ways(texts)
        if odd:
            left_out = set(odd)
            texts = [x for x in texts if x not in left_out]
        self.number.add(texts)
        self.held += sum(map(len, texts))
        for found in ids:
            self.ids.add(found)
        self.scores.frombytes(scores.tobytes())
        self.losses.frombytes(losses.tobytes())
        for text in odd:
            self._keep(text)

    def _keep(self, text: str) -> None:
        """Keep the best ids of a stretch, their score, and what the second best loses.

        The second best leaves the best way at one place, so the losses beside that way tell it.
        """
        best, into = self.forward(text)
        at, ids, loss = len(text), [], math.inf
        while at:
            top = max(into[at], key=_by_score) if len(into[at]) > 1 else into[at][0]
            for edge in into[at]:
                if edge is not top and best[at] - edge[0] < loss:
                    loss = best[at] - edge[0]
            ids.append(top[2])
            at = top[1]
        self.number.add([text])
        self.held += len(text)
        self.ids.add(array("i", itertools.chain.from_iterable(reversed(ids))).tobytes())
        self.scores.append(best[-1])
        self.losses.append(loss)

    def encode(self, text: str, most: int = N_BEST) -> tuple[np.ndarray, list[float], list[list[tuple]]]:
        return self.encode_all([text], most)[0]

    def encode_all(self, texts: list[str], most: int = N_BEST) -> list[tuple[np.ndarray, list[float], list[list[tuple]]]]:
        """Per text the ids of the best segmentation, and the scores and changes of the ``most`` best.

        Changes (first, size, ids) say which ids of the best one to replace; see ``with_changes``.
        """
        cut, number = self._split(texts)
        return [self._n_best(parts, np.fromiter(map(number.__getitem__, parts), np.int64, len(parts)), most) for parts in cut]

    def _n_best(self, parts: list[str], at: np.ndarray, most: int) -> tuple[np.ndarray, list[float], list[list[tuple]]]:
        if not parts:
            return np.zeros(0, np.int32), [0.0], [[]]
        total, losses = float(np.frombuffer(self.scores)[at].sum()), np.frombuffer(self.losses)[at]
        # Only the stretches whose second best loses least can differ among the N best.
        close = np.argpartition(losses, most - 2)[: most - 1] if 1 < most <= len(at) else range(len(at))
        ids_of_best, ends = self.ids.join(at)
        least: list[tuple[float, list]] = [(0.0, [])]
        for part in sorted(close) if most > 1 else []:
            best = tuple(self.ids[at[part]])
            first = int(ends[part]) - len(best)
            found = self.search(parts[part], most)
            # Of equally good ones, the kept one is the best.
            others = [(found[0][0] - s, [(first, len(best), ids)]) for s, ids in found if ids != best]
            ways = [(0.0, []), *others[: most - 1]]
            least = heapq.nsmallest(most, ((a + b, x + y) for (a, x), (b, y) in itertools.product(least, ways)), key=_by_score)
        return ids_of_best, [total - x for x, _ in least], [x for _, x in least]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text.replace(SPACE, " ")[1:]


def with_changes(ids: list[int], changes: list[tuple]) -> list[int]:
    """The ids of another segmentation, from those of the best one and its changes (first, size, ids)."""
    out, at = [], 0
    for first, size, new in changes:
        out += [*ids[at:first], *new]
        at = first + size
    return [*out, *ids[at:]]


def load_pieces(model: bytes) -> Pieces:
    """Read a vocabulary with byte pieces from the content of a SentencePiece model file."""
    from sentencepiece import SentencePieceProcessor

    p = SentencePieceProcessor(model_proto=model)
    known, at, spelled = {}, [0] * 256, []
    for i in range(len(p)):
        piece = p.id_to_piece(i)
        if p.is_byte(i):
            at[int(piece[3:5], 16)] = i
            spelled.append(bytes([int(piece[3:5], 16)]))
        elif p.is_control(i) or p.is_unknown(i):
            spelled.append(b"")
        else:
            known[piece] = i, -math.log(2 - p.get_score(i))
            spelled.append(piece.encode())
    return Pieces(known, at, -math.log(2 + len(p)), spelled, max(map(len, known)))


_loaded: dict[int, Pieces] = {}


def _pieces(model: bytes) -> Pieces:
    """The vocabulary, loaded once per worker process with what it has kept."""
    key = hash(model)
    if key not in _loaded:
        _loaded[key] = load_pieces(model)
    return _loaded[key]


def encode_texts(docs: DataFrame, model_file: str, most: int = N_BEST) -> DataFrame:
    """doc_id, ids, n_ids, scores and changes of the ``most`` best segmentations, and whether the ids read back as the text.

    ``ids`` is the best segmentation; ``with_changes`` gives the ids of the others.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for part in slices(batches, most=SLICE_BYTES):
            texts = [x or "" for x in part.column("text").to_pylist()]
            found = pieces.encode_all(texts, most)
            sizes = np.array([len(ids) for ids, *_ in found])
            ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), np.concatenate([x for x, *_ in found]))
            restored = [pieces.decode(x.tolist()) == text.replace(SPACE, " ") for (x, *_), text in zip(found, texts)]
            scores, changes = pa.array([s for _, s, _ in found], pa.list_(pa.float64())), pa.array([c for *_, c in found], CHANGES)
            columns = [part.column("doc_id"), ids, pa.array(sizes, pa.int64()), scores, changes, pa.array(restored)]
            yield pa.record_batch(columns, ["doc_id", "ids", "n_ids", "scores", "changes", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    changes = "array<array<struct<first: int, size: int, ids: array<int>>>>"
    schema = f"doc_id {kind}, ids array<int>, n_ids long, scores array<double>, changes {changes}, restored boolean"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the text that ``ids`` stand for."""
    with open(model_file, "rb") as file:
        model = file.read()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_pieces(model).decode(x or []) for x in batch.column("ids").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encode_documents(spark: SparkSession, base: str) -> DataFrame:
    """Pieces and N-best scores of all documents."""
    return encode_texts(read_table(spark, base, "documents"), default_model())
