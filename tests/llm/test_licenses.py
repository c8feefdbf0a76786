"""License scans against a plain version that compares every block with every notice; texts are made up for the test."""

import random
import re
from math import ceil

from paysentry.llm.licenses import NOTICES, PHRASES, document_licenses, scan_licenses

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "...", "MIT License", "the mit-license, MIT\nLICENSE mit", "Mit licenſe", "General Public License general public",
       "license mit", "é" * 9, "Licensed under CC BY-NC 4.0.", "w " * 70_000 + "apache license"]


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text, share):
    w = words(text)
    phrases = [(label, i) for p, label in PHRASES.items() for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
    notices = []
    for label, notice in NOTICES:
        n, known = len(notice.split()), set(notice.split())
        for i in range(0, len(w), n):
            both = len(known & set(w[i:i + 2 * n]))
            if both >= ceil(share * len(known)):
                notices.append((label, i, both / len(known)))
    return len(w), sorted(phrases), sorted(notices)


def made_up_texts(seed=6):
    rng = random.Random(seed)
    filler = [*"abcdefg", *(w for _, n in NOTICES for w in n.split())]
    for _ in range(60):
        notice = rng.choice(NOTICES)[1].split()
        for _ in range(rng.randint(0, 4)):
            notice[rng.randrange(len(notice))] = rng.choice(filler)
        around = [rng.choice(filler[:7] if rng.random() < 0.5 else filler) for _ in range(rng.randint(0, 90))]
        at = rng.randint(0, len(around))
        yield rng.choice([" ", "\n", ", "]).join([*around[:at], *notice, *around[at:]]).title()


def test_scan_equals_comparing_all_blocks(spark):
    texts = [*ODD, *made_up_texts(), "MIT License"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    for share in (0.9, 0.6):
        got = scan_licenses(docs.union(docs.limit(1)).repartition(3), share=share)
        assert got.columns == docs.columns and got.count() == len(texts) + 1
        for r in got.collect():
            found = r.licenses
            assert (found.n_words, sorted((p.label, p.at) for p in found.phrases),
                    sorted((n.label, n.at, n.share) for n in found.notices)) == plain_scan(texts[r.doc_id], share), texts[r.doc_id]


def test_summary_of_each_document(spark, scratch_dir):
    spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r[1:] for r in document_licenses(spark, scratch_dir).collect()}
    assert got[0] == got[1] == got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[4] == (6, 2, 1, 3, "mit", "mit", 1.0)
    assert got[9] == (7, 0, None, None, "", "cc", 1.0)
    assert got[10] == (70_002, 1, 70_000, 70_000, "apache", "apache", 1.0)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert scan_licenses(empty).count() == 0
