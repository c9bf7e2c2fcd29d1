"""Katz backoff language model over words, trained and applied at corpus size.

The probability of a word after two others is its discounted relative frequency
if the triple was seen, and else its probability after the nearer one times the
backoff weight of the two; pairs back off to single words in the same way.
Counts up to CUT are discounted by Good-Turing. The weights make the
probabilities after any words sum to exactly one. A text's last token is its
end; the first word follows two ends. Words never seen in training share the
probability that discounting takes from single words.

Documents lie in compressed blocks (``blocks.py``). Counts of words,
then of pairs, then of triples, are exchanged in arrays by key range, and every
range returns the totals to the blocks that hold them. A pair that stands in one
block only has all its triples there, so these are counted in the block and never
sent. The totals are stored as a
table with one partition of rows per range, from which the blocks are scored;
no task holds the vocabulary, and the driver gets a few sums only.

Defined cases: A-Z and a-z are the same; a null text is empty and consists of an end alone; repeated
documents count as often as they stand; with no training text, base_score and
score treat every token as unknown; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlytics.llm.blocks import expand, range_count, split_keys, squeeze, unpack, word_hashes, write_blocks
from learnlytics.llm.sampling import fold
from learnlytics.llm.words import distinct, mix
from learnlytics.session import brief_shuffles, run_folder
from learnlytics.sources.tables import read_table

CUT = 5
END = np.uint64(0x5851F42D4C957F2D)
FOLDS, HELD_OUT = 5, 1
BLOCK_BYTES = 12 << 20
LEVEL = 9  # of compression; texts and answers are stored and sent at once
FOLLOWER_BYTES = 5
HEAD_BITS = np.uint64(2**64 - 2**8)  # 56 bits tell the first two words of triples apart


@dataclass
class Grams:
    """Distinct pairs or triples of a block, ordered by their head, which is all but the last word."""

    heads: np.ndarray  # sorted hashes
    head: np.ndarray  # of each gram
    word: np.ndarray  # the last one of each gram
    token: np.ndarray  # one that ends each gram
    at: np.ndarray  # the gram that each token ends
    counts: np.ndarray  # how often each gram stands in the block's training texts

    def first(self) -> np.ndarray:
        """The first gram of each head, and the number of grams."""
        return np.searchsorted(self.head, np.arange(len(self.heads) + 1))


class Tokens:
    """The tokens of a block: per token its word, the two words before and the text it belongs to."""

    def __init__(self, part: pa.RecordBatch):
        hashes, first = word_hashes(part, lower=True)
        ends = first[1:] + np.arange(part.num_rows)
        values = np.zeros(len(hashes) + part.num_rows, np.uint64)
        is_word = np.ones(len(values), bool)
        is_word[ends] = False
        values[is_word], values[ends] = hashes, END
        self.words, self.at = distinct(values)
        self.before = np.append(self.at[ends[-1:]], self.at[:-1])  # an end stands before the first word
        self.starts = np.append(0, ends[:-1] + 1)
        self.earlier = np.append(self.at[ends[-1:]], self.before[:-1])
        self.earlier[self.starts] = self.at[ends[-1]]
        self.sizes = np.diff(np.append(self.starts, len(values)))
        self.learn = np.repeat(part.column("learn").to_numpy(zero_copy_only=False).astype(bool), self.sizes)
        self.ends = ends

    def _grams(self, heads: np.ndarray, head_at: np.ndarray) -> Grams:
        found, at = distinct(head_at.astype(np.int64) * len(self.words) + self.at)
        token = np.zeros(len(found), np.int64)
        token[at] = np.arange(len(at))
        return Grams(heads, *np.divmod(found, len(self.words)), token, at, np.bincount(at[self.learn], minlength=len(found)))

    def pairs(self) -> Grams:
        return self._grams(self.words, self.before)

    def triples(self) -> Grams:
        heads = mix(mix(self.words)[self.earlier] + self.words[self.before]) & HEAD_BITS
        return self._grams(*distinct(heads))

    def may_stand_elsewhere(self, triples: Grams, pairs: Grams, shared: np.ndarray) -> np.ndarray:
        """Which heads of triples other blocks can hold: pairs that do, and the two ends before each text."""
        of_token = np.append(True, shared[pairs.at[:-1]])
        of_token[self.starts] = True
        return of_token[triples.token[triples.first()[:-1]]]


def squeeze_sorted(keys: np.ndarray) -> bytes:
    """Sorted hashes as compressed distances."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def expand_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(expand(data).view(np.uint64), dtype=np.uint64)


def tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, ... CUT + 1."""
    return np.bincount(counts[(counts > 0) & (counts <= CUT + 1)], minlength=CUT + 2)[1:].tolist()


def _send_words(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, data in zip(batch.column("block").to_pylist(), batch.column("data")):
            tokens = Tokens(unpack(data.as_py()))
            counts = np.bincount(tokens.at[tokens.learn], minlength=len(tokens.words))
            rows = [(r, block, squeeze_sorted(tokens.words[s]), squeeze(counts[s])) for r, s in split_keys(tokens.words, ranges)]
            yield pa.record_batch([pa.array(x) for x in zip(*rows)], ["range", "block", "words", "counts"])


def _add_words(table: pa.Table) -> pa.Table:
    keys = [expand_sorted(x) for x in table.column("words").to_pylist()]
    counts = np.concatenate([expand(x) for x in table.column("counts").to_pylist()])
    words, at = distinct(np.concatenate(keys))
    total = np.zeros(len(words), np.int64)
    np.add.at(total, at, counts)
    answers = np.split(total[at], np.cumsum([len(x) for x in keys])[:-1])
    return pa.table({"range": table.column("range"), "block": table.column("block"), "counts": pa.array([squeeze(x) for x in answers])})


def _parts(table: pa.Table, column: str) -> Iterator[np.ndarray]:
    """The answers of each range to a block, in the order of its sorted words or heads."""
    return (expand(x) for _, x in sorted(zip(table.column("range").to_pylist(), table.column(column).to_pylist())))


def _in_order(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([*_parts(table, column)])


def _send_grams(tokens: Tokens, block: int, grams: Grams, next_counts: np.ndarray, sent: np.ndarray, ranges: int) -> pa.Table:
    """The grams of the ``sent`` heads by range, and the tally of the others.

    ``next_counts`` has the total of each gram without its first word.
    """
    of_sent, sizes = sent[grams.head], np.diff(grams.first())[sent]
    first = np.append(0, sizes.cumsum())
    heads, word, counts, next_counts = grams.heads[sent], grams.word[of_sent], grams.counts[of_sent], next_counts[of_sent]
    # Followers of one head are told apart by the upper FOLLOWER_BYTES of their hash.
    short = tokens.words.view(np.uint8).reshape(-1, 8)[:, -FOLLOWER_BYTES:]
    rows = []
    for r, s in [*split_keys(heads, ranges)] or [(block % ranges, slice(0, 0))]:
        p = slice(first[s.start], first[s.stop])
        rows.append((r, block, squeeze_sorted(heads[s]), squeeze(sizes[s]), short[word[p]].tobytes(), squeeze(counts[p], LEVEL), squeeze(next_counts[p], LEVEL)))
    table = pa.table([pa.array(x) for x in zip(*rows)], ["range", "block", "words", "followers", "next", "counts", "next_counts"])
    alone = [tally(grams.counts[~of_sent])] + [None] * (len(rows) - 1)
    return table.append_column("alone", pa.array(alone, pa.list_(pa.int64())))


def _send_pairs(left: pa.Table, right: pa.Table, ranges: int) -> pa.Table:
    tokens = Tokens(unpack(left.column("data")[0].as_py()))
    pairs = tokens.pairs()
    every = np.ones(len(pairs.heads), bool)
    return _send_grams(tokens, left.column("block")[0].as_py(), pairs, _in_order(right, "counts")[pairs.word], every, ranges)


def _send_triples(left: pa.Table, right: pa.Table, ranges: int) -> pa.Table:
    tokens = Tokens(unpack(left.column("data")[0].as_py()))
    triples, pairs = tokens.triples(), tokens.pairs()
    found, shared = _totals(_in_order(right, "gram_counts"), pairs.counts)
    sent = tokens.may_stand_elsewhere(triples, pairs, shared)
    return _send_grams(tokens, left.column("block")[0].as_py(), triples, found[pairs.at[triples.token]], sent, ranges)


def _totals(answers: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The total of each gram, and whether several blocks hold it.

    An answer has the count in the other blocks, which is mostly 0 and so takes little room.
    """
    return own + (answers >> 1), (answers & 1).astype(bool)


def _add_grams(table: pa.Table) -> pa.Table:
    """Totals of a range: for each pair or triple its count, for each head sums over its followers (see ``_sums``)."""
    read = lambda column, get: [get(x) for x in table.column(column).to_pylist()]
    heads, counts = read("words", expand_sorted), read("counts", expand)
    words, head_at = distinct(np.concatenate(heads))
    owners = np.repeat(head_at, np.concatenate(read("followers", expand)))
    raw = np.concatenate(read("next", lambda x: np.frombuffer(x, np.uint8))).reshape(-1, FOLLOWER_BYTES)
    grams = np.zeros((len(raw), 8), np.uint8)
    grams[:, :FOLLOWER_BYTES] = raw
    grams = grams.view(np.uint64)[:, 0] | owners.astype(np.uint64) << np.uint64(8 * FOLLOWER_BYTES)
    del raw
    found, at = distinct(grams)
    del grams
    total = np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)
    shared = np.bincount(at, minlength=len(found)) > 1
    owner, next_counts = np.zeros((2, len(found)), np.int64)
    owner[at], next_counts[at] = owners, np.concatenate(read("next_counts", expand))
    sums = _sums(owner, total, next_counts, len(words))
    elsewhere = total[at] - np.concatenate(counts)
    gram_answers = np.split(elsewhere * 2 + shared[at], np.cumsum([len(x) for x in counts])[:-1])
    head_answers = np.split(sums[head_at], np.cumsum([len(x) for x in heads])[:-1])
    alone = np.sum([x for x in table.column("alone").to_pylist() if x] or [[0] * (CUT + 1)], axis=0)
    overall = tally(sums[:, 0]) + (tally(total) + alone).tolist() + [int(sums[:, 0].sum()), int((sums[:, 0] > 0).sum())]
    n = table.num_rows
    return pa.table(
        {
            "range": table.column("range"),
            "block": table.column("block"),
            "gram_counts": pa.array([squeeze(x, LEVEL) for x in gram_answers]),
            "head_sums": pa.array([squeeze(x.T[1:], LEVEL) for x in head_answers]),  # the count follows from the others
            "overall": pa.array([overall] + [None] * (n - 1), pa.list_(pa.int64())),
        }
    )


def _sums(owner: np.ndarray, total: np.ndarray, next_counts: np.ndarray, words: int) -> np.ndarray:
    """Per head: its count; how many followers occur 1..CUT times with it, and the sum of larger
    counts; how many of its followers occur 1..CUT times after one word less, and the sum of larger counts."""
    seen = total > 0
    owner, total, next_counts = owner[seen], total[seen], next_counts[seen]
    out = np.zeros((words, 3 + 2 * CUT), np.int64)
    out[:, 0] = np.bincount(owner, total, words)
    for start, values in ((1, total), (2 + CUT, next_counts)):
        for r in range(1, CUT + 1):
            out[:, start + r - 1] = np.bincount(owner[values == r], minlength=words)
        high = values > CUT
        out[:, start + CUT] = np.bincount(owner[high], values[high], words)
    return out


def _with_count(answer: np.ndarray) -> np.ndarray:
    """The sums of heads as a range sent them, and their counts put first again."""
    sums = answer.reshape(2 + 2 * CUT, -1)
    return np.vstack([np.arange(1, CUT + 1) @ sums[:CUT] + sums[CUT], sums]).T


def good_turing(found: list[int]) -> np.ndarray:
    """Factors for counts 1..CUT from how many items occur 1..CUT+1 times.

    Where the numbers are too few for the estimate to lie between 0 and 1, half a count is taken off.
    """
    n = np.array(found, float)
    r = np.arange(1, CUT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = (CUT + 1) * n[CUT] / n[0]
        factors = ((r + 1) * n[1:] / n[:-1] / r - rest) / (1 - rest)
    return np.where((factors > 0) & (factors < 1), factors, (r - 0.5) / r)


class Katz:
    """Probabilities from totals.

    ``overall`` holds the counts of counts of words and pairs, all tokens and all words; ``triples`` the counts of
    counts of triples.
    """

    def __init__(self, overall: list[int], triples: list[int] | None = None):
        self.triples = good_turing(triples or [0] * (CUT + 1))
        self.words, self.pairs = good_turing(overall[: CUT + 1]), good_turing(overall[CUT + 1 : 2 * CUT + 2])
        self.tokens, self.vocabulary = overall[-2:]
        r = np.arange(1, CUT + 1)
        taken = float((np.array(overall[:CUT]) * r * (1 - self.words)).sum())
        # Without a rare word to learn from, one more token is counted as unknown.
        self.total = self.tokens if taken else self.tokens + 1
        self.unknown = (taken or 1.0) / self.total

    @staticmethod
    def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return counts * np.append(np.append(0, factors), 1)[np.minimum(counts, CUT + 1)]

    def word(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.discounted(counts, self.words) / self.total, self.unknown)

    @staticmethod
    def _weights(sums: np.ndarray, factors: np.ndarray, lower: np.ndarray, total: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        r = np.arange(1, CUT + 1)
        count = sums[:, 0].astype(float)
        kept = sums[:, 1 : 1 + CUT] @ (r * factors) + sums[:, 1 + CUT]
        divisor = np.where(kept < count, count, count + 1)
        divisor[count == 0] = 1
        followers = (sums[:, 2 + CUT : 2 + 2 * CUT] @ (r * lower) + sums[:, 2 + 2 * CUT]) / total
        return divisor, np.where(count > 0, (1 - kept / divisor) / (1 - followers), 1.0)

    def before(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Divisor of pair counts and backoff weight of each word; 1 and 1 for unseen words."""
        return self._weights(sums, self.pairs, self.words, self.total)

    def before_two(self, sums: np.ndarray, divisor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same of two words for triples, given the divisor of the second one."""
        return self._weights(sums, self.triples, self.pairs, divisor)


def _score(left: pa.Table, right: pa.Table, overall: list[int], triple_counts: list[int]) -> pa.Table:
    part = unpack(left.column("data")[0].as_py())
    tokens, model = Tokens(part), Katz(overall, triple_counts)

    of_pairs, of_triples = (right.filter(pc.equal(right.column("size"), size)) for size in (2, 3))

    pairs = tokens.pairs()
    found, shared = _totals(_in_order(of_pairs, "gram_counts"), pairs.counts)
    sums = np.concatenate([_with_count(x) for x in _parts(of_pairs, "head_sums")])
    counts = sums[:, 0].copy()
    divisor, weight = model.before(sums)
    del sums
    chance = np.where(found > 0, model.discounted(found, model.pairs) / divisor[pairs.head], weight[pairs.head] * model.word(counts)[pairs.word])

    triples = tokens.triples()
    sent = tokens.may_stand_elsewhere(triples, pairs, shared)
    alone, place = ~sent[triples.head], np.cumsum(~sent) - 1
    second = divisor[tokens.before[triples.token[triples.first()[:-1]]]]
    divisor, weight = np.ones((2, len(triples.heads)))
    sums = _sums(place[triples.head[alone]], triples.counts[alone], found[pairs.at[triples.token[alone]]], int((~sent).sum()))
    divisor[~sent], weight[~sent] = model.before_two(sums, second[~sent])
    del sums
    heads = np.flatnonzero(sent)
    for answer in _parts(of_triples, "head_sums"):  # one range at a time, since the sums of all heads are large
        sums = _with_count(answer)
        at, heads = heads[: len(sums)], heads[len(sums) :]
        divisor[at], weight[at] = model.before_two(sums, second[at])
    found = triples.counts
    found[~alone] = _totals(_in_order(of_triples, "gram_counts"), found[~alone])[0]
    backed_off = weight[triples.head] * chance[pairs.at[triples.token]]
    chance = np.where(found > 0, model.discounted(found, model.triples) / divisor[triples.head], backed_off)
    base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))
    add = lambda values: np.add.reduceat(values, tokens.starts)
    return pa.table(
        {
            "doc_id": part.column("doc_id"),
            "learn": part.column("learn"),
            "n_tokens": pa.array(tokens.sizes),
            "n_known": pa.array(add((counts > 0)[tokens.at].astype(np.int64))),
            "train_tokens": pa.array(np.full(part.num_rows, model.tokens)),
            "base_score": pa.array(add(base[tokens.at])),
            "score": pa.array(add(np.log10(chance)[triples.at])),
        }
    )


def score_texts(spark: SparkSession, docs: DataFrame, learn: Column) -> DataFrame:
    """Train on the documents where ``learn`` holds and score all: one row per document."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = write_blocks(spark, rows, "backoff_model", BLOCK_BYTES, LEVEL)
    ranges = range_count(blocks)
    words = blocks.mapInArrow(lambda batches: _send_words(batches, ranges), "range long, block long, words binary, counts binary")
    words = words.groupBy("range").applyInArrow(_add_words, "range long, block long, counts binary")
    folder = run_folder(spark, "backoff_model")

    def totals(send: Callable[[pa.Table, pa.Table, int], pa.Table], lower: DataFrame, size: int) -> tuple[DataFrame, list[int]]:
        """The stored answers to all blocks for grams of ``size`` words, and their sums over all ranges."""
        sent = blocks.groupBy("block").cogroup(lower.groupBy("block")).applyInArrow(
            lambda left, right: send(left, right, ranges),
            "range long, block long, words binary, followers binary, next binary, counts binary, next_counts binary, alone array<long>",
        )
        added = sent.groupBy("range").applyInArrow(_add_grams, "range long, block long, gram_counts binary, head_sums binary, overall array<long>")
        with brief_shuffles(spark):
            added.write.option("compression", "none").parquet(f"{folder}/{size}")
        stored = spark.read.parquet(f"{folder}/{size}")
        sums = stored.select(*[F.coalesce(F.sum(F.get("overall", F.lit(i))), F.lit(0)) for i in range(2 * CUT + 4)]).first()
        return stored.drop("overall").withColumn("size", F.lit(size)), [int(x) for x in sums]

    pairs, overall = totals(_send_pairs, words, 2)
    triples, of_triples = totals(_send_triples, pairs.select("range", "block", "gram_counts"), 3)
    triple_counts = of_triples[CUT + 1 : 2 * CUT + 2]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(pairs.union(triples).groupBy("block")).applyInArrow(
        lambda left, right: _score(left, right, overall, triple_counts),
        f"doc_id {kind}, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log10 probabilities of all documents; the held-out fold is not learned from."""
    scored = score_texts(spark, read_table(spark, base, "documents"), fold("doc_id", FOLDS) != HELD_OUT)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
