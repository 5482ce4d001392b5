"""The draw against its rules in plain Python, and the radix order against a sort."""

import hashlib
import math
import random
import zlib
from collections import Counter

from ledgerstack.llm.resample import radix_ranked, resample

from .helpers import alphanumeric_words


def plain(docs, target, longest, percent):
    def buckets(text):
        words = alphanumeric_words(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500
                for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(buckets(text))
    for text in target:
        wanted.update(buckets(text))
    s, t = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 500) / ((corpus[b] + 1) * (t + 500))))
    out, drawable = {}, []
    for doc, text in docs:
        found = buckets(text)
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(found), weight, score, None]
        if len(alphanumeric_words(text)) >= 5:
            drawable.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(drawable)[:percent * len(drawable) // 100], 1):
        out[doc][3] = rank
    return {(doc, *row) for doc, row in out.items()}


def test_draw(spark):
    rng = random.Random(4)
    names = [f"Wort{i}" for i in range(300)] + ["Überzug", "a", "x" * 50, "ÄÖ" * 20]
    docs = [(i * 7919, " ".join(rng.choice(names) for _ in range(rng.randrange(30)))) for i in range(400)]
    docs += [(-5, None), (-6, ""), (-7, " \n--- "), (-8, "b\x00c " * 9), (2 ** 60, "e-mail, Überzug! " * 400)]
    target = [" ".join(rng.choice(names[:40]) for _ in range(50)) for _ in range(9)] + [None, ""]
    df = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, weight string")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        got = resample(df, wanted, 25, 5, 7, longest, 500).collect()
        assert len(got) == len(docs)
        assert {tuple(r) for r in got} == plain(docs, target, longest, 25)
    assert resample(df.limit(0), wanted).count() == 0
    assert resample(df.union(df), wanted.limit(0), 100, 0).filter("rank IS NOT NULL").count() == 2 * len(docs)
    assert resample(df.selectExpr("CAST(NULL AS long) doc_id", "text"), wanted, 100, 0).count() == len(docs)


def test_radix_order(spark):
    rng = random.Random(5)
    pick = lambda: rng.choice([rng.randrange(-9, 9), rng.randrange(-2 ** 63, 2 ** 63), 2 ** 63 - 1, -2 ** 63])
    keys = [(pick(), pick()) for _ in range(3000)]
    df = spark.createDataFrame(keys, "a long, b long").repartition(7)
    ranked = sorted(radix_ranked(df, ["a", "b"]).collect(), key=lambda r: r.place)
    assert [r.place for r in ranked] == list(range(len(keys)))
    assert [(r.a, r.b) for r in ranked] == sorted(keys)
