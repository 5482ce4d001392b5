"""Fingerprints and components against plain Python, and the guarantee of the masks."""

import itertools
import random

from xxhash import xxh64_intdigest

from ledgerstack.llm.simhash import close_pairs, covering_masks, similar_documents

from .helpers import space_words


def plain_print(text):
    words = space_words(text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Least id linked to each id, for {id: fingerprint}."""
    of = {i: i for i in prints}
    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3 and of[a] != of[b]:
            low, high = sorted((of[a], of[b]))
            of = {i: low if c == high else c for i, c in of.items()}
    return of


def test_masks_leave_out_any_three_bits():
    for choice in range(2):
        masks = covering_masks(3, choice)
        assert all(any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks)
                   for a, b, c in itertools.combinations(range(64), 3))


def test_documents(spark):
    rng = random.Random(3)
    names = [f"W{i}" for i in range(500)] + ["Größe", "\x00"]
    docs = []
    for _ in range(60):
        words = [rng.choice(names) for _ in range(rng.randrange(3, 300))]
        for _ in range(rng.randrange(1, 6)):
            docs.append(rng.choice(["  ", " ", "\n"]).join(words))
            words[rng.randrange(len(words))] = rng.choice(names)
    docs += [None, "", " \t", "a b", "A  b", "a b c", "long " * 70_000]
    prints = {i: plain_print(text) for i, text in enumerate(docs)}
    components = plain_components(prints)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, part int")
    got = similar_documents(df).collect()
    assert sorted(tuple(r) for r in got) == [(i, f"{p:016x}", components[i]) for i, p in prints.items()]
    assert similar_documents(df.limit(0)).count() == 0
    assert similar_documents(df.union(df)).count() == 2 * len(docs)


def test_crowded_buckets_are_split(spark):
    rng = random.Random(8)
    prints = {0, 2 ** 64 - 1}
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(150):
            prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))))
    prints = sorted(prints)
    signed = lambda p: p - 2 ** 64 if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "p long")
    links = [(r.a, r.b) for r in close_pairs(df, 3, 40).collect()]
    number = {signed(p): i for i, p in enumerate(prints)}
    of = list(range(len(prints)))
    for a, b in links:
        low, high = sorted((of[number[a]], of[number[b]]))
        of = [low if c == high else c for c in of]
    want = plain_components(dict(enumerate(prints)))
    assert of == [want[i] for i in range(len(prints))]
