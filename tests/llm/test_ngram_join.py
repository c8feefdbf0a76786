import random
import re

from paysentry.operators.graph import components
from paysentry.llm.ngram_join import Shingler, drop_near_copies, near_copies
from paysentry.llm.words import PIECE

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text, k):
    w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return set()
    return {tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))}


def brute_groups(rows, k, percent):
    sets = [(d, shingle_set(t, k)) for d, t in rows]
    group = {d: d for d, _ in rows}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                lo, hi = sorted((root(a), root(b)))
                group[hi] = lo
    return {d: (len(s), root(d)) for d, s in sets}


def made_up_rows(seed=3):
    """Texts made up for the test: families of edited copies, a passage that most share, and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=30))
    texts = [None, "", "  \n", "One", "one", "two words", "Two\tWORDS", "a b c", "a b c", "ä Ä é", "ä ä é", "x" * 70_000]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(20, 300))
        for _ in range(rng.randint(1, 9)):
            t = list(base)
            for _ in range(rng.randint(0, 6)):
                t[rng.randrange(len(t))] = rng.choice(words)
            texts.append(" ".join(t) + (" " + passage if rng.random() < 0.6 else ""))
    rng.shuffle(texts)
    return list(zip(rng.sample(range(10_000), len(texts)), texts))


def test_groups_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, n string")
    for k, percent in ((3, 90), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, k, percent).collect()}
        assert got == brute_groups(rows, k, percent)


def test_large_dense_group_and_frequent_shingles(spark):
    rng = random.Random(5)
    base = [f"b{i}" for i in range(200)]
    rows = [(i, " ".join(base[:j] + [f"new{i}"] + base[j + 1:])) for i in range(150) for j in [rng.randrange(200)]]
    rows += [(1000 + i, " ".join(base[:60] + rng.choices(base, k=60))) for i in range(60)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()}
    assert got == brute_groups(rows, 3, 90)


def test_one_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"t{i}" for i in range(40))
    docs = spark.createDataFrame([(4, text, None), (2, text + " end", "s"), (9, "other", "s"), (7, None, "s")],
                                 "doc_id long, text string, component string")
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {2, 9, 7}


def test_a_word_of_any_length_is_one_word():
    long = b"ab" * (PIECE + 5)
    hashes = Shingler(3).word_hashes
    for before in (b"", b"one ", b" " * (PIECE - 1), b"x" * PIECE + b" ", b"x" * (PIECE - 1) + b" "):
        got = hashes(before + long + b" two " + long)
        assert len(got) == len(before.split()) + 3 and got[-1] == got[-3] == hashes(long)[0] != hashes(long[:-1])[0]


def test_rows_without_an_id_stay(spark):
    rows = [(None, "of its own kind"), (None, "one two"), (None, None), (4, "one two"), (3, "One two")]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 2, None), (None, 1, None), (None, 0, None), (4, 1, 3), (3, 1, 3)]))


def test_no_rows(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    random.Random(2).shuffle(order)
    edges = spark.createDataFrame([(a, b) for a, b in zip(order, order[1:])] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    assert {(r.id, r.component) for r in components(edges).collect()} == {(i, 0) for i in range(60)} | {(100, 100), (101, 100)}
