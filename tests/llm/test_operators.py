"""Corpus operators against brute force on small texts made up for the tests, with odd rows among them."""

import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from learnlytics.llm import backoff_model, blocks, decontamination, hyperminhash, language, line_frequency, line_labels, long_repeats, near_copies, piece_lattice, range_coder, site_lines, token_files
from learnlytics.llm import words as word_arrays

WORDS = [a + b for a in ("ba", "ko", "tu", "mi", "re") for b in ("lan", "do", "", "s", "x.")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base, passage = sentence(rng, 90), sentence(rng, 30)
    near = base.split()
    near[40] = "other"
    return [
        None, "", " \t\n", "one", base, base, base.upper(), " ".join(near), sentence(rng, 60), sentence(rng, 25) + "\n" + passage + " " + sentence(rng, 25),
        passage, "same line here\n" * 6, "x " * 70, sentence(rng, 4000), "é ü 漢字 ▁ \U0001f600",
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, x, "en", "site" if i % 3 else None, len(x or ""), i, "k", [i]) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, line long, kept string, registers array<long>")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_copies(spark, docs, texts):
    sets = []
    for text in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets.append({tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = sorted(near_copies.near_copy_groups(spark, docs).collect())
    assert [tuple(r) for r in found] == [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def test_short_texts_become_candidates():
    """Sets of 5 to 12 shingles and the same sets with one or two more."""
    rng = np.random.default_rng(7)
    for percent, size, more in itertools.product((80, 85), range(5, 13), (1, 2)):
        if 100 * (size - more) >= percent * size:
            for _ in range(100):
                values = rng.integers(0, 1 << 64, size, dtype=np.uint64)
                a, b = (hyperminhash.sketch(np.sort(x)) for x in (values, values[more:]))
                assert hyperminhash.estimate(a, b) >= percent / 100 - near_copies.MARGIN
                assert (hyperminhash.band_keys(a) == hyperminhash.band_keys(b)).any()


@pytest.mark.parametrize("size", [5, 20])
def test_long_repeats(spark, docs, texts, size):
    split = [words(x) for x in texts]
    seen = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    for row in long_repeats.mark_repeats(spark, docs, size).collect():
        w, gone = split[row.doc_id], set()
        for i in range(len(w) - size + 1):
            if seen[tuple(w[i : i + size])] > 1:
                gone.update(range(i, i + size))
        assert (row.n_words, row.n_removed, row.kept_text) == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))


def test_backoff_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    size = 40
    pairs = np.minimum(rng.poisson(0.4, (size, size)) * rng.integers(0, 5, (size, size)), 30)
    pairs = np.minimum(pairs, pairs.T)  # so that a word occurs as often before others as after them
    counts = pairs.sum(axis=1)
    before, after = np.nonzero(pairs)
    sums = backoff_model._sums(before, pairs[before, after], counts[after], size)
    tally = lambda values: [int((values == r).sum()) for r in range(1, backoff_model.CUT + 2)]
    model = backoff_model.Katz(tally(counts) + tally(pairs) + [int(counts.sum()), int((counts > 0).sum())])
    single, (divisor, weight) = model.word(counts), model.before(sums)
    chance = np.where(pairs > 0, model.discounted(pairs, model.pairs) / divisor[:, None], weight[:, None] * single)[:, counts > 0]
    assert single[counts > 0].sum() + model.unknown == pytest.approx(1)
    assert chance.sum(axis=1) + weight * model.unknown == pytest.approx(np.ones(size))


def test_backoff_from_triples_sums_to_one():
    rng = np.random.default_rng(2)
    size = 12
    triples = np.minimum(rng.poisson(0.3, (size,) * 3) * rng.integers(0, 6, (size,) * 3), 30)
    pairs = triples.sum(axis=0)
    counts = pairs.sum(axis=1)
    tally = lambda values: [int((values == r).sum()) for r in range(1, backoff_model.CUT + 2)]
    model = backoff_model.Katz(tally(counts) + tally(pairs) + [int(counts.sum()), size], tally(triples))
    before, after = np.nonzero(pairs)
    divisor, weight = model.before(backoff_model._sums(before, pairs[before, after], counts[after], size))
    chance = np.where(pairs > 0, model.discounted(pairs, model.pairs) / divisor[:, None], weight[:, None] * model.word(counts))
    flat, second = triples.reshape(-1, size), np.tile(np.arange(size), size)
    head, after = np.nonzero(flat)
    sums = backoff_model._sums(head, flat[head, after], pairs[second[head], after], size * size)
    over, back = model.before_two(sums, divisor[second])
    found = np.where(flat > 0, model.discounted(flat, model.triples) / over[:, None], back[:, None] * chance[second])
    assert found.sum(axis=1) + back * weight[second] * model.unknown == pytest.approx(np.ones(size * size))


def test_backoff_knows_two_words_before(spark):
    rows = [(i, "a b c" if i % 2 else "x b d") for i in range(40)] + [(100, "a b c"), (101, "a b d")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in backoff_model.score_texts(spark, texts, F.col("doc_id") < 100).collect()}
    assert score[100] > score[101] + 0.5


def plain_backoff(learned, texts):
    """Log10 probabilities of texts by the model's definition, from plain dictionaries of followers."""
    after = [defaultdict(Counter) for _ in range(3)]
    tokens = lambda text: [None, None, *text.lower().split(), None]
    for text in map(tokens, learned):
        for i in range(2, len(text)):
            for size in range(3):
                after[size][tuple(text[i - size : i])][text[i]] += 1
    tallies = [Counter(n for found in grams.values() for n in found.values()) for grams in after]
    factors = [backoff_model.good_turing([t[r] for r in range(1, backoff_model.CUT + 2)]) for t in tallies]

    def chance(before, word):
        found, size = after[len(before)][before], len(before)
        if not found:
            return chance(before[1:], word)
        kept = {w: n * (factors[size][n - 1] if n <= backoff_model.CUT else 1) for w, n in found.items()}
        all_kept, count = sum(kept.values()), sum(found.values())
        whole = count if all_kept < count else count + 1
        if word in found:
            return kept[word] / whole
        rest = 1 - all_kept / whole
        return rest * chance(before[1:], word) / (1 - sum(chance(before[1:], w) for w in found)) if before else rest

    return [sum(math.log10(chance(tuple(t[i - 2 : i]), t[i])) for i in range(2, len(t))) for t in map(tokens, texts)]


def test_backoff_equals_plain_model(spark):
    """Capitals, an empty text, repeated texts, and words and pairs that one block, several or only unlearned texts hold."""
    rng = np.random.default_rng(8)
    made = [" ".join(rng.choice(list("aAbBcdefgh"), rng.integers(0, 12), p=np.array([9, 3, 6, 2, 5, 4, 3, 2, 1, 1]) / 36)) for _ in range(90)]
    made += ["own words here only own words"] * 2 + ["new own words"] + ["", "A"]
    texts = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(6)
    found = {r.doc_id: r.score for r in backoff_model.score_texts(spark, texts, F.col("doc_id") % 3 != 1).collect()}
    expected = plain_backoff([t for i, t in enumerate(made) if i % 3 != 1], made)
    assert [found[i] for i in range(len(made))] == pytest.approx(expected)


@pytest.mark.parametrize("top", [0, 1, 900, 1 << 45, (1 << 64) - 1])
def test_distinct_values_and_their_places(top):
    """Also where values share all bits that are sorted first."""
    rng = np.random.default_rng(6)
    for size in (0, 1, 2, 5000):
        made = rng.integers(0, top, size, dtype=np.uint64, endpoint=True)
        for values in (made, np.repeat(made, 2), (made & np.uint64(1)) << np.uint64(63) | made & np.uint64(255)):
            found, at = word_arrays.distinct(values)
            expected, places = np.unique(values, return_inverse=True)
            assert found.dtype == expected.dtype and found.tolist() == expected.tolist() and at.tolist() == places.tolist()


def test_ranges_store_only_what_a_block_lacks():
    """A block knows its own counts, and the count of a head follows from its followers."""
    text = "a b a b c " * 3 + "d " * 20
    tokens = backoff_model.Tokens(pa.record_batch({"text": [text], "learn": [True]}))
    pairs = tokens.pairs()
    sent = backoff_model._send_grams(tokens, 0, pairs, pairs.counts, np.ones(len(pairs.heads), bool), 1)
    answer = backoff_model._add_grams(sent)
    stored = blocks.expand(answer["gram_counts"][0].as_py())
    assert len(stored) == len(pairs.counts) and not stored.any()
    assert backoff_model._totals(stored, pairs.counts)[0].tolist() == pairs.counts.tolist()
    sums = blocks.expand(answer["head_sums"][0].as_py())
    assert len(sums) == len(pairs.heads) * (2 + 2 * backoff_model.CUT)
    assert backoff_model._with_count(sums)[:, 0].tolist() == np.bincount(pairs.head, pairs.counts).tolist()


def test_backoff_scores_every_document(spark, docs, texts):
    rows = sorted(backoff_model.score_texts(spark, docs, F.col("doc_id") % 2 == 0).collect())
    lower = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(t)]
    learned = Counter(x for i, t in enumerate(texts) if i % 2 == 0 for x in [*lower(t), None])
    total = sum(learned.values())
    for row, text in zip(rows, texts):
        tokens = [*lower(text), None]
        base = sum(math.log10((learned[x] + 0.5) / (total + 0.5 * (len(learned) + 1))) for x in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(learned[x] > 0 for x in tokens), total)
        assert row.base_score == pytest.approx(base) and -math.inf < row.score < 0


def test_range_coder_round_trip_and_damage():
    rng = np.random.default_rng(5)
    for ids in ([], [7], [3] * 2500, rng.integers(0, 1 << 20, 1500), np.minimum(rng.zipf(1.4, 5000), 40000)):
        assert range_coder.decode(range_coder.encode(np.array(ids, np.int64))).tolist() == list(ids)
    data = bytearray(range_coder.encode(np.arange(3000)))
    data[-40] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode(bytes(data))


def test_range_coder_keeps_its_file_format():
    """Segments stored earlier stay readable, and equal ids give equal files."""
    ids = np.arange(60000) ** 2 % 49000 * (np.arange(60000) % 7 > 2)
    data = range_coder.encode(ids)
    assert zlib.crc32(data) == 4060759967
    assert (range_coder.decode(data) == ids).all()


def test_token_files_keep_order(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    token_files.write_tokens(docs, str(tmp_path / "ids"), vocabulary)
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    for row, text in zip(sorted(token_files.read_tokens(spark, str(tmp_path / "ids")).collect()), texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)


def test_words_encoded_together_equal_single_words():
    """Invented words, some with the mark between words in them or without any id."""
    from tokenizers import Tokenizer

    tokenizer, calls = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)), []

    class Counted:
        encode = tokenizer.encode

        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    words = [*(a + b for a in WORDS for b in WORDS), "\xa0", "\u0301e", "it's", "漢字", "<|endoftext|>", "ΑΣ", "7,5"]
    odd = ["|", "a|b", "||", "x"]
    for some in (words, words + odd, odd, ["\xa0"], []):
        found = [np.frombuffer(x, np.int32).tolist() for x in token_files.encode_words(Counted(), some)]
        assert found == [tokenizer.encode(x, add_special_tokens=False).ids for x in some]
        if some is words:
            assert len(calls) < len(words) / 10


def test_token_ids_equal_whole_texts():
    """Texts made up of odd pieces, for tokenizers that cut at punctuation, at white space only, or keep white space."""
    from tokenizers import Tokenizer, pre_tokenizers

    rng = random.Random(11)
    pieces = [*"aZsé ÉßÞ×÷İΣ漢7'.,=|<>-_@", " ", "\n", "\t", "\xa0", "\u0301", "\u0338", "\u200d", "'s", "'RE", "The", "<|endoftext|>", "<|EndOfText|>", "</w>"]
    texts = ["", *("".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(3000))]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    cuts = [tokenizer.pre_tokenizer, pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), byte_level]), byte_level]
    for cut in cuts:
        tokenizer.pre_tokenizer = cut
        find = token_files.id_finder(tokenizer.to_str())
        for some in (texts[:1], texts[:2000], texts[1000:]):
            ids, lengths = token_files.token_ids(find, pa.array(some), 2)
            want = [[*x.ids, 2] for x in tokenizer.encode_batch(some, add_special_tokens=False)]
            assert lengths.tolist() == [len(x) for x in want] and ids.tolist() == list(itertools.chain(*want))


def test_words_differing_in_capitals_and_punctuation_are_encoded_once():
    from tokenizers import Tokenizer

    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY), encoding="utf-8").read()
    known = token_files.WordIds(Tokenizer.from_str(definition))
    known.of(pa.array(["Élan élan, (ÉLAN) élan.", "élan! Élan"]))
    assert len(known.hashes) == 6  # the word and , ( ) . !


def test_segments_coded_together_equal_single_ones():
    rng = np.random.default_rng(4)
    parts = [rng.integers(0, 1 << 20, 5000), np.zeros(0, np.int64), rng.integers(0, 3, 1024), np.array([1 << 19])]
    data = range_coder.encode_all(parts)
    assert data == [range_coder.encode(x) for x in parts]
    assert [x.tolist() for x in range_coder.decode_all(data)] == [x.tolist() for x in parts]


def test_n_best_equals_listing_all_segmentations(spark, docs, texts):
    pieces = piece_lattice.Pieces({c: (i, -1.0 - i / 7) for i, c in enumerate(["a", "b", "ab", "ba", "aba", "bb"])}, [0] * 256, -9.0, [], 3)

    def every(text):
        if not text:
            yield 0.0, ()
        for n in range(1, len(text) + 1):
            if text[:n] in pieces.known:
                for score, ids in every(text[n:]):
                    yield score + pieces.known[text[:n]][1], (pieces.known[text[:n]][0], *ids)

    for text in ("a", "abab", "ababbaba"):
        best = sorted(every(text), reverse=True)[:5]
        assert [s for s, _ in pieces.search(text, 5)] == pytest.approx([s for s, _ in best])
    rows = sorted(piece_lattice.encode_texts(docs, piece_lattice.default_model()).collect())
    assert all(r.restored and r.scores == sorted(r.scores, reverse=True) for r in rows)
    back = {r.doc_id: r.text for r in piece_lattice.decode_ids(spark.createDataFrame(rows), piece_lattice.default_model()).collect()}
    assert [back[i] for i in range(len(texts))] == [(x or "").replace("▁", " ") for x in texts]


def test_ids_of_all_n_best():
    pieces = piece_lattice.load_pieces(open(piece_lattice.default_model(), "rb").read())
    for text in ("one", "the cat sat", "banana bread\nand  tea", "é 漢字 aaaa"):
        for most in (1, 3, 6):
            ids, scores, changes = pieces.encode(text, most)
            ways = [piece_lattice.with_changes(ids.tolist(), x) for x in changes]
            whole = pieces.search(piece_lattice.SPACE + text.replace(" ", piece_lattice.SPACE), most)
            assert ways[0] == ids.tolist() and len(set(map(tuple, ways))) == len(ways) == len(scores)
            assert scores == pytest.approx([s for s, _ in whole]) and all(pieces.decode(x) == text for x in ways)
            every = {x: s for s, x in pieces.search(piece_lattice.SPACE + text.replace(" ", piece_lattice.SPACE), 40)}
            assert [every[tuple(x)] for x in ways] == pytest.approx(scores)


def test_stretches_searched_together_equal_single_searches():
    """Invented strings, with ties between pieces, a character without a piece, and a stretch too long for the joint search."""
    rng = random.Random(5)
    vocabulary = {c: (i, -1.0 - i % 3) for i, c in enumerate(["a", "b", "c", "ab", "ba", "aba", "bcb", "bb", "abcab", "▁", "▁a"])}
    together, single = (piece_lattice.Pieces(vocabulary, list(range(100, 356)), -9.0, [], 5) for _ in range(2))
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(3000)] + ["", "aéb", "a\0b", "ab" * 500, "a"]
    parts = together.split([*texts, " ".join(texts)])
    assert parts[texts.index("")] == [] and together.split([]) == []
    for part in set().union(*parts):
        single._keep(part)
        one, other = together.number[part], single.number[part]
        assert together.ids[one] == single.ids[other]
        assert (together.scores[one], together.losses[one]) == (single.scores[other], single.losses[other])


def test_kept_stretches_take_little_memory():
    pieces = piece_lattice.Pieces({c: (i, -1.0 - i) for i, c in enumerate("abcdefghij▁")}, list(range(100, 356)), -9.0, [], 1)
    texts = [" ".join(str(n).translate(str.maketrans("0123456789", "abcdefghij")) for n in range(k, k + 1000)) for k in range(10**6, 10**6 + 40_000, 1000)]
    pieces.encode_all(["a"])
    tracemalloc.start()
    try:
        for text in texts:
            pieces.encode_all([text])
        assert tracemalloc.get_traced_memory()[0] < 120 * 40_000
    finally:
        tracemalloc.stop()
    assert pieces.encode("b a")[0].tolist() == [10, 1, 10, 0]


def test_common_lines(spark, docs):
    rows = [(i, f"Welcome!\nown text {i} of this page\n", "a", 0) for i in range(30)] + [(99, "Welcome!", "b", 0), (100, None, None, 0)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    left = {r.doc_id: r.text for r in site_lines.drop_boilerplate(pages, ratio=0.5).collect()}
    assert left[3] == "own text 3 of this page\n" and left[99] == "Welcome!" and left[100] is None and len(left) == 32
    assert site_lines.drop_boilerplate(docs).columns == docs.columns and site_lines.drop_boilerplate(docs).count() == docs.count()
    full = pages.withColumn("text", F.when(F.col("doc_id") == 5, "Welcome!").otherwise(F.concat("text", F.repeat("text", 5))))
    judged = {r.doc_id: r for r in line_frequency.judge_documents(full, max_pages=20).collect()}
    assert judged[5].common_share > 0.7 and judged[3].common_share < 0.5 and not judged[100].kept


def test_documents_that_stand_twice_are_judged_as_once(spark):
    """Half of each page lies in a line that all pages share; one page stands twice, and one doc_id has two texts."""
    rng, shared = random.Random(11), " ".join(f"shared{k}" for k in range(16))
    rows = [(i, shared + "\n" + sentence(rng, 40), "a") for i in range(40)]
    rows += [rows[7], (8, sentence(rng, 30), "a"), (9, "short", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = line_frequency.judge_documents(docs).collect()
    assert len(judged) == len(rows) and max(r.common_share for r in judged) < 0.7
    assert [r.common_share for r in judged if r.doc_id == 7][0] == [r.common_share for r in judged if r.doc_id == 7][1] > 0.3
    assert sum(not r.kept for r in judged) == 1 and line_frequency.keep_good_documents(docs).count() == len(rows) - 1


def test_line_rules_equal_brute_force(spark):
    """Counts and verdicts of the fixed rules, and the lines dropped by their share of a site's pages."""
    rng, rows = random.Random(12), []
    menu = ["Home News About", "All rights reserved.", "read more"]
    for i in range(60):
        lines = [sentence(rng, rng.randrange(1, 14)) for _ in range(rng.randrange(1, 7))] + rng.sample(menu, rng.randrange(3))
        rows.append((i, "\n".join(lines + lines[:1] * (i % 3)), f"site{i % 2}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    pages = Counter((s, x) for _, t, s in rows for x in {y.strip().lower() for y in t.split("\n")})
    left = {r.doc_id: r.text for r in site_lines.drop_boilerplate(docs, ratio=0.2, min_pages=3).collect()}
    for i, text, site in rows:
        assert left[i] == "\n".join(x for x in text.split("\n") if not pages[site, x.strip().lower()] > 0.2 * 30)
    for r in line_frequency.judge_documents(docs).collect():
        w, lines = words(rows[r.doc_id][1]), [x for x in rows[r.doc_id][1].split("\n") if x.strip()]
        assert (r.n_symbols, r.n_dup_lines) == (sum(c in "#*$%&|<>" for c in rows[r.doc_id][1]), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * r.n_repeat_words > 30 * len(w)) and not (r.base_failed and r.kept)


@pytest.fixture(scope="module")
def copied(spark):
    """Made-up pages of one host: 60 of their own, and 30 near copies of one page with a word changed in each."""
    rng, rows = random.Random(4), []
    page = [sentence(rng, 12) for _ in range(10)]
    for i in range(90):
        lines = list(page) if i < 30 else [sentence(rng, 12) for _ in range(10)]
        lines[i % 10] += f" changed{i}"
        rows.append((i, "\n".join(["Welcome to this site", *lines]), "a"))
    return spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2)


def test_quality_rules_keep_near_copies(copied):
    kept = {r.doc_id: r.text for r in line_frequency.keep_good_documents(copied).collect()}
    assert len(kept) == 90 and all(x.count("\n") == 9 and "Welcome" not in x for x in kept.values())


def test_boilerplate_spares_near_copies(copied):
    left = {r.doc_id: r.text for r in site_lines.drop_boilerplate(copied).collect()}
    assert len(left) == 90 and all(x.count("\n") == 9 and "Welcome" not in x for x in left.values())


def test_repeated_words(spark, docs, texts):
    for row in line_frequency.text_statistics(docs).collect():
        w, gone = words(texts[row.doc_id]), set()
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        for i in range(len(w) - 7):
            if seen[tuple(w[i : i + 8])] > 1:
                gone.update(range(i, i + 8))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(w), sum(map(len, w)), len(gone))


def test_benchmark_items_are_found(spark, docs, texts):
    items = spark.createDataFrame([(1, texts[10].upper()), (2, None), (3, ""), (4, "never seen before in any of these texts at all")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_contamination(docs, items).collect()}
    assert found == {(9, 1): 1.0, (10, 1): 1.0}
    clean = decontamination.drop_contaminated(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {9, 10}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == len(texts)


def test_items_with_a_changed_word_are_found():
    """Made-up items of 49 to 53 words inside longer texts, with one word changed."""
    rng, items, texts, expected = random.Random(6), [], [], set()
    for i in range(400):
        item = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(49, 54))]
        changed = list(item)
        changed[rng.randrange(5, len(item) - 5)] = "changed"
        around = [[f"v{rng.randrange(10**6)}" for _ in range(30)] for _ in range(2)]
        items.append((i, " ".join(item)))
        texts.append(" ".join([*around[0], *changed, *around[1]]))
        a, b = ({tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in (item, changed))
        if len(a & b) >= 0.8 * len(a | b):
            expected.add((i, i))
    found = decontamination.find_items(pa.array(texts), decontamination.index_items(items))
    assert len(expected) > 200 and {(text, item) for text, item, *_ in found} == expected


def test_items_are_found_whatever_stands_beside_them():
    """Made-up documents that are exactly one item each, alone and side by side; items of several lengths share a window."""
    rng = random.Random(13)
    items = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))) for i, n in enumerate([50, 51, 52, 53, 54, 7, 4, 120, 126])]
    texts, index = [t for _, t in items], decontamination.index_items(items)
    together = [(t, item, start, words, same) for t, item, start, words, same in decontamination.find_items(pa.array(texts), index)]
    alone = [(i, *found[1:]) for i, t in enumerate(texts) for found in decontamination.find_items(pa.array([t]), index)]
    assert together == alone == [(i, i, 0, len(t.split()), 1.0) for i, t in enumerate(texts)]


def test_classifiers_handle_every_text(spark, docs, texts):
    rng = random.Random(1)
    good, other = [sentence(rng, 40) for _ in range(60)], ["zzyq " * 9 + sentence(rng, 3) + "!!\n" + "ZZ## " * 9 for _ in range(60)]
    model = language.fit([x for pair in zip(good, other) for x in pair], ["aa", "zz"] * 60)
    found = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    assert [i for i, r in found.items() if r.lang_pred == "und"] == [0, 1, 2] and found[8].lang_pred == "aa"
    lines = line_labels.fit([x for pair in zip(good, other) for x in pair], [1, 0] * 60)
    scores = lines.scores(pa.array(texts))
    assert scores[8] > 0.9 and lines.scores(pa.array(other[:1]))[0] < 0.1 and scores[:3].tolist() == [0, 0, 0]
