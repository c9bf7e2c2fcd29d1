"""Exact copies, the manifest and spelling variants against brute force, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from learnlytics.llm import exact_copies, merkle, spelling

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, digest long, kept array<int>"


@pytest.fixture(scope="module")
def rows():
    """Copies that differ in white space, ties, repeated rows, nulls, a very long text and clashing column names."""
    rng = random.Random(8)
    base = [" ".join(rng.choice(["alpha", "beta", "gämma", "漢字"]) for _ in range(rng.randrange(1, 30))) for _ in range(40)]
    texts = [None, "", " \n", "x " * 20_000] + [rng.choice([t, t.replace(" ", "\n"), t + " ", t.replace(" ", "")]) for t in base for _ in range(rng.randrange(1, 9))]
    out = [(i, t, None if i % 7 == 0 else "en", [None, "", "a", "b", "hot", "hot", "hot"][rng.randrange(7)], len(t or "") or None, "k", i, [i]) for i, t in enumerate(texts)]
    return out + [out[9], (None, "of no number", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("room", [exact_copies.TABLE_BYTES, 5000])
def test_exact_copies(spark, docs, rows, room):
    """With little room for texts, many of them go through several levels of partitions."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[plain(text)].append((-len(text or ""), -1 if doc_id is None else doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        members = groups[plain(text)]
        keep = min(members)[1]
        expected[doc_id, None if keep < 0 else keep, len(members), sha256(plain(text).encode()).hexdigest()] += 1
    found = exact_copies.copy_groups(spark, docs, room).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_table_without_room_refuses_new_texts_only():
    table = exact_copies.TextTable(2 * exact_copies.ENTRY_BYTES + 10)
    assert [table.owner(1, b"aaa", 1), table.owner(1, b"bbb", 2), table.owner(1, b"ccccccccc", 3), table.owner(1, b"aaa", 4)] == [1, 2, None, 1]
    full = exact_copies.TextTable(1 << 30)
    assert [full.owner(i % 3000 % 7, str(i % 3000).encode(), i) for i in range(6000)] == [i % 3000 for i in range(6000)]


def test_copies_are_dropped(spark, docs, rows):
    left = exact_copies.drop_copies(spark, docs)
    assert left.columns == docs.columns
    assert sorted(plain(r.text) for r in left.collect()) == sorted({plain(r[1]) for r in rows})


def h(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes, at):
    """The top over a list of nodes and the siblings of one of them."""
    others = []
    while len(nodes) > 1:
        first = at - at % 3
        others += [x for i, x in enumerate(nodes[first : first + 3], first) if i != at]
        nodes, at = [h("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)], at // 3
    return nodes[0], others


@pytest.mark.parametrize("steps", [1, 2, 5])
def test_manifest(spark, rows, steps):
    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaf = lambda r: h("".join(map(field, (r[0], r[3], r[2], r[4], r[1]))))
    rows = rows[:-2]
    trees = defaultdict(list)
    for r in rows:
        trees[(r[3] is not None, (r[3] or "").encode())].append((r[0], leaf(r)))
    order = sorted(trees)
    subroots = [climb([x for _, x in sorted(trees[t])], 0)[0] for t in order]
    root = climb(subroots, 0)[0]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = docs.where("doc_id <> 20").withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.translate("text", "\n", "")).otherwise(F.col("text")))
    manifest = merkle.build_manifest(spark, docs, steps=steps)
    found = {r.doc_id: r for r in merkle.verify_documents(manifest, changed).collect()}
    assert manifest.root() == root and set(found) == {r[0] for r in rows}
    for r in rows:
        tree = (r[3] is not None, (r[3] or "").encode())
        members = sorted(trees[tree])
        _, inner = climb([x for _, x in members], members.index((r[0], leaf(r))))
        _, outer = climb(subroots, order.index(tree))
        got = found[r[0]]
        same = r[0] != 20 and not (r[0] % 3 == 0 and "\n" in (r[1] or ""))
        assert (got.leaf, got.subroot, got.root) == (leaf(r), subroots[order.index(tree)], root)
        assert got.proof_sha256 == h("".join(inner + outer)) and got.verified == same
        assert (got.folded_root == root) == same and (got.folded_root is None) == (r[0] == 20)


def test_manifest_of_repeated_rows_and_nothing(spark, docs, rows):
    manifest = merkle.build_manifest(spark, docs)
    checked = merkle.verify_documents(manifest, docs)
    assert checked.count() == len(rows) and checked.where("not verified").isEmpty()
    empty = docs.limit(0)
    manifest = merkle.build_manifest(spark, empty)
    assert manifest.root() is None and merkle.verify_documents(manifest, docs).isEmpty()


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randrange(2, 8))): rng.randrange(1, 60) for _ in range(400)} | {"aaaaa": 9, "aaaaaa": 30, "aaaa": 100}
    found = {r.word: r for r in spelling.spelling_variants(spark, spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert set(found) == set(words)
    forms = {}
    for word, n in words.items():
        close = [x for x in words if near(word, x)]
        best = min(close, key=lambda x: (-words[x], x), default=None)
        forms[word] = best if best is not None and words[best] >= 2 * n else None
        got = found[word]
        assert (got.n, got.n_near, got.form, got.form_n) == (n, len(close), forms[word], words.get(forms[word]))
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_words_are_counted_in_whole_texts(spark):
    texts = [(1, "Hello, HELLO wörld_hello"), (1, "Hello, HELLO wörld_hello"), (2, None), (3, ""), (None, "hello×wörld ÀB " * 50_000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.word: r.n for r in spelling.count_words(spelling.word_occurrences(docs), 2, 2).collect()}
    assert found == {"hello": 6, "wörld": 2, "hello×wörld": 50_000, "Àb": 50_000}
    assert spelling.spelling_variants(spark, spelling.count_words(spelling.word_occurrences(docs.limit(0)))).isEmpty()
