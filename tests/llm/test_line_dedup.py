"""Repeated lines against a plain pass over all documents, and the perfect hash on its own."""

import random

import numpy as np

from ledgerstack.llm.line_dedup import LineShard, PerfectHash, drop_repeated_lines

from .helpers import LOWER

WHITE = " \t\n\x0b\x0c\r"


def plain(docs):
    key = lambda line: line.strip(WHITE).translate(LOWER)
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    out = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc]
        out[doc] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_documents_keep_their_own_lines(spark):
    rng = random.Random(2)
    lines = ["Hello World!", " hello world! ", "HELLO world!\r", "é" * 9, "é" * 10, "É" * 10, "short", "", "  ",
             "x" * 5000, "\x0b ten chars.", "ten chars.", "ten chars", "漢字" * 5, "same \x85 line here"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(8)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "\n" * 50_000), (-5, "Hello World!\nonly once here")]
    df = spark.createDataFrame([(d, t, "own", i) for i, (d, t) in enumerate(docs)],
                               "doc_id long, text string, lines string, n_lines int")
    rows = drop_repeated_lines(df).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows} == plain(docs)
    assert {r.lines for r in rows} == {"own"}
    assert drop_repeated_lines(df.limit(0)).count() == 0


def test_missing_and_repeated_ids(spark):
    line = "a line that repeats"
    df = spark.createDataFrame([(None, line), (None, line), (4, line), (4, line), (7, line)],
                               "doc_id long, text string")
    assert sorted((str(r.doc_id), r.text) for r in drop_repeated_lines(df).collect()) == [
        ("4", line), ("4", line), ("7", ""), ("None", ""), ("None", "")]


def test_clashing_column_names(spark):
    row = (1, "a line that repeats", 7, 8, 9, 10)
    df = spark.createDataFrame([row, (2, *row[1:])], "doc_id long, text string, line_doc int, Dropped_Lines int, "
                                                     "n_lines int, key int")
    assert sorted(map(tuple, drop_repeated_lines(df, counts=False).collect())) == [row, (2, "", *row[2:])]
    assert drop_repeated_lines(df).select("line_doc", "Dropped_Lines", "n_lines", "key").distinct().collect() == [
        (7, 8, 1, 10)]


def test_lines_with_equal_keys():
    keys, prints = np.array([5, 5, 7, 5], dtype=np.int64), np.array([1, 2, 3, 4], dtype=np.int64)
    shard = LineShard.from_bytes(LineShard.build(keys, prints, np.full(4, 2), prints * 10).to_bytes())
    known, first = shard.first_documents(np.array([5, 5, 5, 7, 5, 7, 9]), np.array([4, 2, 1, 3, 3, 1, 1]))
    assert known.tolist() == [True] * 4 + [False] * 3 and first.tolist() == [40, 20, 10, 30]


def test_perfect_hash():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    numbers = PerfectHash.build(keys).numbers(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))
    marks = np.arange(len(keys))
    shard = LineShard.build(keys.view(np.int64), marks, marks, marks)
    again = LineShard.from_bytes(shard.to_bytes())
    known, first = again.first_documents(keys.view(np.int64), marks)
    assert known.all() and (first == marks).all()
    assert not again.first_documents(keys.view(np.int64), marks + 1)[0].any()
