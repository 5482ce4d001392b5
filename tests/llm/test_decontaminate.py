"""Benchmark passages in documents against a direct search for every window."""

import random

from ledgerstack.llm.decontaminate import covered_words, find_passages, without_benchmark_passages

from .helpers import alphanumeric_words

DOCS = "doc_id long, text string, n_words string, around int"


def direct(docs, items, window=10):
    windows = {}
    for item, text in items:
        words = alphanumeric_words(text)
        if words:
            for i in range(max(1, len(words) - window + 1)):
                windows.setdefault(tuple(words[i:i + window]), set()).add(item)
    out = {}
    for doc, text in docs:
        words, hit, found = alphanumeric_words(text), set(), set()
        for w, ids in windows.items():
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i:i + len(w)]) == w:
                    hit |= set(range(i, i + len(w)))
                    found |= ids
        out[doc] = (len(words), len(hit), sorted(found))
    return out


def random_rows(seed=3):
    rng = random.Random(seed)
    vocabulary = ["a", "Bé", "c3", "dd", "été", "漢字", "x" * 300]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "\n", ", ", "--"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([25, 14, 10, 9, 3, 2, 30])] + [(7, None), (8, ""), (9, "?!")]
    items.append((10, items[0][1]))
    docs = [(i, text(rng.randrange(60))) for i in range(40)]
    docs += [(100 + i, text(20) + t.upper() + text(5)) for i, (_, t) in enumerate(items[:3])]
    docs += [(200, items[1][1]), (201, None), (202, ""), (203, " \n"), (204, "a " * 30_000)]
    return docs, items


def test_every_window_is_found(spark):
    docs, items = random_rows()
    found = find_passages(spark.createDataFrame([(d, t, "own", 1) for d, t in docs], DOCS),
                          spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, n int"))
    rows = found.select("doc_id", "n_words", covered_words("spans").alias("n_hit"), "item_ids").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r.item_ids)) for r in rows} == direct(docs, items)
    assert len(rows) == len(docs)


def test_empty_tables_and_missing_ids(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, passage, "a", 0), (None, passage, "b", 0), (2, "clean", "c", 0)], DOCS)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert [r.n_words for r in without_benchmark_passages(docs, items).collect()] == ["c"]
    assert without_benchmark_passages(docs, items.limit(0)).count() == 3
    assert find_passages(docs.limit(0), items).count() == 0
