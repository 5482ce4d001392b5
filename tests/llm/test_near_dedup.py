"""Classes against all pairs compared one by one, and the registers' agreement against its expectation."""

import random
from collections import Counter

import numpy as np

from ledgerstack.llm.near_dedup import near_duplicates, one_of_each, probability_jaccard, signatures

from .helpers import space_words


def shingle_counts(text):
    words = space_words(text)
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def plain_similarity(one, two):
    """Probability Jaccard as it is defined: over all common i, 1 / sum of max(x_j / x_i, y_j / y_i)."""
    everything = one.keys() | two.keys()
    return sum(1 / sum(max(one[j] / one[i], two[j] / two[i]) for j in everything) for i in one.keys() & two.keys())


def plain_classes(docs):
    counts = [shingle_counts(text) for _, text in docs]
    of = list(range(len(docs)))
    for i in range(len(docs)):
        for j in range(i):
            common = len(counts[i].keys() & counts[j].keys())
            if counts[i] == counts[j] or (common > 0.5 * len(counts[i]) and plain_similarity(counts[i], counts[j]) >= 0.8):
                old, new = of[i], of[j]
                of = [new if c == old else c for c in of]
    return {doc: min(d for (d, _), c in zip(docs, of, strict=True) if c == of[i]) for i, (doc, _) in enumerate(docs)}


def test_classes(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(2000)]
    docs = []
    for group in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60, 400))]
        for _ in range(rng.randrange(1, 8)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            docs.append((len(docs), " ".join(copy)))
    shared = " ".join(rng.choice(vocabulary) for _ in range(60))  # a passage that makes no near-duplicates
    docs += [(1000 + i, shared + " " + " ".join(rng.choice(vocabulary) for _ in range(60))) for i in range(20)]
    docs += [(2000, None), (2001, ""), (2002, " \n"), (2003, "a b"), (2004, "A  b"), (2005, "a b c"),
             (2006, "same " * 30_000), (2007, "same " * 29_999)]
    df = spark.createDataFrame([(d, t, 0, 0) for d, t in docs], "doc_id long, text string, node int, kept_id int")
    rows = near_duplicates(df).collect()
    assert len(rows) == len(docs)
    assert {r.doc_id: r.class_id for r in rows} == plain_classes(docs)
    kept = one_of_each(df).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(plain_classes(docs).values()))
    assert near_duplicates(df.limit(0)).count() == 0


def test_pairs_within_a_large_template_family(spark):
    rng = random.Random(2)
    new = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    template, docs = new(100), []
    for i in range(0, 3000, 2):  # the template makes all 0.75 similar, four more words make pairs 0.81 similar
        both = template + new(4)
        docs += [(i, " ".join(both + new(12))), (i + 1, " ".join(both + new(12)))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(df).collect()} == {i: i - i % 2 for i in range(3000)}


def test_repeated_passages_weigh_more(spark):
    rng = random.Random(6)
    new = lambda n: [f"w{rng.randrange(10 ** 9)}" for _ in range(n)]
    docs = []
    for i in range(0, 300, 3):
        text, block = new(140), new(30)
        # Nearly all of the first two is the block; the third has the text alone.
        docs += [(i, " ".join(text + block * 20)), (i + 1, " ".join(new(70) + text[70:] + block * 20)), (i + 2, " ".join(text))]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    assert found == {i: i - (i % 3 == 1) for i in range(300)}


def test_versions_of_one_text(spark):
    rng = random.Random(8)
    source, docs = [f"w{rng.randrange(10 ** 9)}" for _ in range(120)], []
    for i in range(900):  # each has one to eight changed words, so many versions are only linked through others
        words = list(source)
        for at in rng.sample(range(120), 1 + i % 8):
            words[at] = f"v{rng.randrange(10 ** 9)}"
        docs.append((i, " ".join(words)))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates(df).collect()}
    sets = [set(shingle_counts(text)) for _, text in docs]
    linked = [(i, j) for i in range(0, 900, 10) for j in range(900)
              if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert sum(found[i] == found[j] for i, j in linked) >= 0.99 * len(linked)


def test_exact_similarity():
    rng = random.Random(1)
    for _ in range(50):
        one, two = ([rng.randrange(12) for _ in range(rng.randrange(1, 40))] for _ in range(2))
        assert abs(probability_jaccard(np.array(one), np.array(two)) - plain_similarity(Counter(one), Counter(two))) < 1e-9


def test_registers_agree_by_probability_jaccard():
    rng = np.random.default_rng(3)
    names = rng.integers(1, 1 << 62, 60).astype(np.uint64)
    one, two = rng.integers(1, 5, 60).astype(float), rng.integers(1, 5, 60).astype(float)
    one[:10], two[50:] = 0, 0
    both = [signatures(np.zeros((w > 0).sum(), np.int64), names[w > 0], w[w > 0], 1, 20_000)[0] for w in (one, two)]
    want = sum(1 / np.maximum(one / one[i], two / two[i]).sum() for i in np.flatnonzero((one > 0) & (two > 0)))
    assert abs((both[0] == both[1]).mean() - want) < 0.03
