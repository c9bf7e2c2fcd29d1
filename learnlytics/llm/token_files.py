"""Token ids of a corpus as compressed segments, in document order.

Documents are sorted by doc_id over all partitions and encoded, an end id after
each. Every row of the stored table is one segment: the ids of neighbouring
documents, range-coded in independent, checksummed blocks (``range_coder.py``),
with the documents' ids and lengths beside it. ``part`` and ``segment`` give
the order, so readers find any document's place from the lengths alone.

Where a tokenizer drops white space, a word's ids don't depend on the words
around it. A word is then encoded once and its ids are kept for later texts.
Where it also encodes letters apart from punctuation, words are cut between
them, so that fewer differ. With other tokenizers, each distinct text of a
segment is encoded.

Defined cases: a null text is empty and has the end id alone; a null doc_id
sorts first; rows with the same doc_id follow each other by text; an empty
table gives an empty result.
"""

from __future__ import annotations

import functools
import itertools
import os
import string
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlytics.llm.range_coder import decode_all, encode_all
from learnlytics.llm.words import Words, distinct, find_words, slices, span_hashes, text_bytes
from learnlytics.session import run_folder
from learnlytics.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END = 2
SEGMENT_BYTES = 2 << 20
AT_ONCE = 5000
#: Words and ids that a process keeps at most, before it starts anew.
KEPT = 6_000_000
#: Segments coded at the same time.
SIDE_BY_SIDE = 2
#: Words encoded as one text, and the word that stands between them.
JOINED, MARK = 64, "|"
#: Letters and punctuation between which words may be cut, and what each byte of a text is.
MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
LETTERS = {*string.ascii_letters, *map(chr, range(0xC0, 0x100))} - {"\xd7", "\xf7"}
SPACE, OTHER, LETTER, MARKED = 0, 1, 8, 32
KINDS = np.full(256, OTHER, np.uint8)
KINDS[[32, *range(9, 14)]], KINDS[[*string.ascii_letters.encode()]], KINDS[[*MARKS.encode()]] = SPACE, LETTER, MARKED


def drops_space(tokenizer) -> bool:
    """Whether words are encoded alike with and without white space and other words beside them."""
    ids = [tokenizer.encode(x, add_special_tokens=False).ids for x in ("a \t\n b", "a", "b")]
    return ids[0] == ids[1] + ids[2]


def encode_alone(tokenizer, texts: list[str]) -> list[bytes]:
    """The ids of each text."""
    return [np.array(made.ids, np.int32).tobytes() for made in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encode_words(tokenizer, words: list[str]) -> list[bytes]:
    """The ids of each word, for tokenizers that drop white space.

    A call costs more than a word, so many words are encoded as one text with a mark between them.
    Words are encoded alone if one of them has the mark's id too.
    """
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    if len(mark) != 1:
        return encode_alone(tokenizer, words)
    groups, out = list(itertools.batched(words, JOINED)), []
    joined = encode_alone(tokenizer, [f" {MARK} ".join(x) for x in groups])
    for group, data in zip(groups, joined):
        marks = np.flatnonzero(np.frombuffer(data, np.int32) == mark[0]) * 4
        if len(marks) == len(group) - 1:
            at = marks.tolist()
            out += [data[a:b] for a, b in zip([0, *(x + 4 for x in at)], [*at, len(data)])]
        else:
            out += encode_alone(tokenizer, list(group))
    return out


def letter_model(tokenizer) -> tuple | None:
    """For tokenizers that encode letters and the MARKS beside them apart, and capitals like small letters.

    A tokenizer with the same model for words of small letters alone, and which ids end a word.
    All that is left out for it is what doesn't change such words: normalising them and looking for places to cut them.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not (suffix and tokenizer.normalizer and tokenizer.pre_tokenizer):
        return None
    if any(set(x.content) <= LETTERS or set(x.content) & set(MARKS) for x in tokenizer.get_added_tokens_decoder().values()):
        return None
    cut, small = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False), "".join(sorted(x for x in LETTERS if x.islower()))
    split = lambda text: [x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text))]
    if split(small) != [x for x, _ in cut.pre_tokenize_str(small)] or any(tokenizer.normalizer.normalize_str(x) != x.lower() for x in LETTERS):
        return None
    if any(split(a + x + b) != split(a) + split(x) + split(b) for x in MARKS for y in LETTERS for a, b in ((y, "s"), (small, y))):
        return None
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), cut])
    vocabulary = tokenizer.get_vocab()
    closing = np.zeros(max(vocabulary.values()) + 1, bool)
    closing[[number for piece, number in vocabulary.items() if piece.endswith(suffix)]] = True
    return plain, closing


def encode_letters(plain, closing: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
    """The ids of words of small letters one after the other, and how many each has; None if a word has no last id."""
    made = plain.encode_batch_fast([" ".join(x) for x in itertools.batched(words, JOINED)], add_special_tokens=False)
    ids = np.concatenate([np.array(x.ids, np.int32) for x in made])
    ends = np.flatnonzero(closing[ids]) + 1
    return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else None


def find_parts(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of all texts, cut between letters and MARKS, and which of them are letters alone; these are turned into small letters."""
    data, offsets = text_bytes(texts)
    kinds = KINDS.take(data)
    lead = np.flatnonzero(data == 0xC3)  # of the letters from U+00C0 to U+00FF
    lead = lead[(data[lead + 1] & 0xDF) != 0x97]  # not the signs for times and divided by
    kinds[lead] = kinds[lead + 1] = LETTER
    inside = np.zeros(len(data) + 1, bool)
    np.not_equal(kinds, SPACE, out=inside[:-1])
    cut = np.ones(len(data) + 1, bool)  # whether a part ends before this byte, if one does
    np.equal(kinds[1:] + kinds[:-1], LETTER + MARKED, out=cut[1:-1])
    cut[offsets] = True
    begins, stops = inside.copy(), inside[:-1].copy()
    begins[1:] &= cut[1:] | ~inside[:-1]
    stops &= cut[1:] | ~inside[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    others = np.append(0, np.cumsum(kinds != LETTER, dtype=np.int32))
    letters = others[starts] == others[ends]
    accented = lead[data[lead + 1] < 0x9F] + 1
    capital = np.concatenate([np.flatnonzero((data - np.uint8(65)) < 26), accented])
    data = data.copy()
    data[capital[letters[np.searchsorted(starts, capital, "right") - 1]]] += 32
    hashes = span_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes), letters


class WordIds:
    """The ids of words met so far, found by the words' hashes."""

    def __init__(self, tokenizer):
        self.tokenizer, self.letters = tokenizer, letter_model(tokenizer)
        self.clear()

    def clear(self) -> None:
        self.hashes, self.starts, self.sizes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def add(self, hashes: np.ndarray, words: list[str], letters: bool) -> None:
        """Encode words that are not known yet; their hashes ascend."""
        flat, sizes = [self.ids], [np.zeros(0, np.int32)]
        for part in itertools.batched(words, AT_ONCE):  # results take far more memory than the ids
            found = encode_letters(*self.letters, part) if letters else None
            if found is None:
                alone = encode_words(self.tokenizer, list(part))
                found = np.frombuffer(b"".join(alone), np.int32), np.array([len(x) // 4 for x in alone])
            flat.append(found[0])
            sizes.append(found[1].astype(np.int32))
        sizes, at = np.concatenate(sizes), np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.hashes, self.sizes = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate(flat)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words with the start and size of each, the word at each place, and each text's first place."""
        if len(self.hashes) + len(self.ids) > KEPT:
            self.clear()
        w, letters = find_parts(texts) if self.letters else (find_words(texts), None)
        hashes, unit = distinct(w.hashes)
        new = np.ones(len(hashes), bool)
        if len(self.hashes):
            new = self.hashes.take(np.searchsorted(self.hashes, hashes), mode="clip") != hashes
        at = np.empty(len(hashes), np.int64)
        at[unit] = np.arange(len(unit))
        plain, data = letters[at] if self.letters else np.zeros(len(at), bool), w.data.tobytes()
        for some, kind in ((new & plain, True), (new & ~plain, False)):
            self.add(hashes[some], [data[a:b].decode() for a, b in zip(w.starts[at[some]].tolist(), w.ends[at[some]].tolist())], kind)
        at = np.searchsorted(self.hashes, hashes)
        return self.ids, self.starts[at], self.sizes[at], unit, w.first


def text_ids(tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like ``WordIds.of``, with whole texts in place of words."""
    coded, found = texts.dictionary_encode(), []
    for part in itertools.batched(coded.dictionary.to_pylist(), AT_ONCE):
        found += encode_alone(tokenizer, list(part))
    sizes = np.array([len(x) // 4 for x in found], np.int64)
    return np.frombuffer(b"".join(found), np.int32), np.cumsum(sizes) - sizes, sizes, coded.indices.to_numpy(), np.arange(len(texts) + 1)


@functools.lru_cache(1)
def id_finder(definition: str) -> Callable:
    """Finds the ids of texts; kept for the next task of the same process, with the words it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    return WordIds(tokenizer).of if drops_space(tokenizer) else functools.partial(text_ids, tokenizer)


def token_ids(find: Callable, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, each followed by ``end``, and the number of ids of each text."""
    known, starts, sizes, unit, first = find(texts)
    counts = sizes.take(unit).astype(np.int64)
    before = np.append(0, np.cumsum(counts))
    ids = known.take(np.repeat(starts.take(unit) - before[:-1], counts) + np.arange(before[-1]))
    stops = before[first[1:]]
    return np.insert(ids, stops, end), np.diff(stops, prepend=0) + 1


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end: int = END) -> None:
    """Encode all texts with the tokenizer in ``vocabulary`` and store them below ``path``.

    The tokenizer's definition is read here and sent along, so tasks need no file.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, part, number = id_finder(definition), TaskContext.get().partitionId(), itertools.count()
        for group in itertools.batched(slices(batches, most=SEGMENT_BYTES), SIDE_BY_SIDE):
            found = [token_ids(find, rows.column("text"), end) for rows in group]
            for rows, (_, lengths), data in zip(group, found, encode_all([ids for ids, _ in found])):
                columns = [
                    pa.array([part]),
                    pa.array([next(number)]),
                    pa.array([rows.column("doc_id").to_pylist()], pa.list_(rows.schema.field("doc_id").type)),
                    pa.array([lengths], pa.list_(pa.int64())),
                    pa.array([data], pa.binary()),
                ]
                yield pa.record_batch(columns, ["part", "segment", "doc_ids", "lengths", "data"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = ordered.mapInArrow(write, f"part long, segment long, doc_ids array<{kind}>, lengths array<long>, data binary")
    segments.write.option("compression", "none").parquet(path)


def segment_starts(segments: DataFrame) -> DataFrame:
    """Each segment with ``start``, the number of ids before it in the whole corpus."""
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, x: total + x)
    sized = segments.select("part", "segment", size.alias("size"))
    parts = sized.groupBy("part").agg(F.sum("size").alias("part_size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one small row per partition
    parts = parts.select(F.col("part").alias("of"), F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, F.col("part") == F.col("of"))
    starts = starts.select("part", "segment", (F.col("part_start") + F.col("inner")).alias("start"))
    return segments.join(starts, ["part", "segment"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a stored corpus: doc_id, start, n_tokens, ids."""
    segments = segment_starts(spark.read.parquet(path))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
        for group in itertools.batched(rows, SIDE_BY_SIDE):
            for row, ids in zip(group, decode_all([x.column("data")[0].as_py() for x in group])):
                lengths = row.column("lengths")[0].values
                ends = np.append(0, np.cumsum(lengths.to_numpy()))
                starts = row.column("start")[0].as_py() + ends[:-1]
                yield pa.record_batch(
                    [row.column("doc_ids")[0].values, pa.array(starts), lengths, pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(ids, pa.int32()))],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    kind = segments.schema["doc_ids"].dataType.elementType.simpleString()
    return segments.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids array<int>")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit numbers."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in batch.column("ids")]
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, start long, n_tokens long, ids_crc32 long")


def store_and_check_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Store the ids of all documents and describe them from the files read back."""
    path = f"{run_folder(spark, 'token_files')}/segments"
    write_tokens(read_table(spark, base, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return token_checksums(read_tokens(spark, path))
