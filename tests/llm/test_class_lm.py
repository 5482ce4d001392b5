"""Word frequencies against plain counting; classes help to predict texts that weren't seen."""

import collections
import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerstack.llm import class_lm
from ledgerstack.llm.class_lm import learn, score_texts
from ledgerstack.llm.words import BY_SPACE, split_words

from .helpers import space_words


def test_scores(spark):
    rng = random.Random(12)
    groups = [[f"{c}{i}" for i in range(40)] for c in "XyZ"]  # words of one group follow those of another
    docs = [(i, " ".join(rng.choice(groups[j % 3]) for j in range(rng.randrange(1, 90)))) for i in range(500)]
    docs += [(900, None), (901, ""), (902, "unseen words é"), (903, "X1 " * 40_000), (904, "rare"), (None, "X1 y2")]
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, count int")
    hidden = lambda doc: doc is not None and (doc % 7 == 0 or doc == 902)
    rows = score_texts(df, F.coalesce((F.col("doc_id") % 7 == 0) | (F.col("doc_id") == 902), F.lit(False))).collect()
    tokens = {doc: [*space_words(text), None] for doc, text in docs}
    counts = collections.Counter(t for doc, some in tokens.items() if not hidden(doc) for t in some)
    n, gain = sum(counts.values()), 0.0
    assert len(rows) == len(docs)
    for r in rows:
        some = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            hidden(r.doc_id), len(some), sum(t in counts for t in some), n)
        base = sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (len(counts) + 1))) for t in some)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        gain += (r.score - r.base_score) * (r.held_out and r.doc_id < 500)
    assert gain > 0.2 * sum(len(t) for d, t in tokens.items() if hidden(d) and d < 500)


def test_nothing_learnt(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in score_texts(df, F.lit(True)).collect()] == [(3, 0, 0)]
    assert score_texts(df.limit(0)).count() == 0


@pytest.mark.parametrize("lookup", [1 << 20, 50])
def test_scores_follow_from_classes(spark, monkeypatch, lookup):
    """Scores equal a plain sum over tokens; words beyond the clustered ones have a class that suits them."""
    monkeypatch.setattr(class_lm, "CLUSTERED", 60)
    monkeypatch.setattr(class_lm, "LOOKUP_WORDS", lookup)
    rng = random.Random(3)
    groups = [[f"{c}{i}" for i in range(50)] for c in "abc"]
    pick = lambda group: group[min(int(rng.expovariate(0.08)), 49)]
    docs = [(i, " ".join(pick(groups[j % 3]) for j in range(rng.randrange(60))), i % 5 == 0) for i in range(300)]
    docs += [(1000, "a1 never seen b2", True), (1001, None, False)]
    model, classified = learn(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean"))

    tokens = {doc: [*space_words(text), None] for doc, text, _ in docs}
    train = [tokens[doc] for doc, _, hidden in docs if not hidden]
    counts = collections.Counter(t for some in train for t in some)
    seen = [t for t in counts if t]
    hashes = dict(zip(seen, split_words(pa.array(seen), BY_SPACE).hashes.view("int64").tolist(), strict=True))
    of = {r["word"]: r["class"] for r in model.others.collect()}
    of |= {int(model.by_number[i]): int(model.classes[i]) for i in range(model.clustered)}
    end, unseen = class_lm.CLASSES + 1, class_lm.CLASSES
    class_of = lambda t: end if t is None else of[hashes[t]] if t in counts else unseen
    assert len(of) == len(counts) - 1  # every word has a class

    n, words = sum(counts.values()), len(counts)
    sizes, members, follows = collections.Counter(), collections.Counter(), collections.Counter()
    for t, count in counts.items():
        sizes[class_of(t)] += count
        members[class_of(t)] += 1
    for some in train:
        for one, two in zip([None, *some], some):
            follows[class_of(one), class_of(two)] += 1
    def part(before, after):
        if before == unseen:
            row = {c: sum(follows[b, c] + 0.1 for b in range(end + 1)) for c in members}
        else:
            row = {c: follows[before, c] + 0.1 for c in members}
        return row[after] / sum(row.values())

    plain = n + 0.1 * (words + 1)
    def chance(before, t):
        if t not in counts:
            return 0.1 / plain
        c = class_of(t)
        in_class = part(class_of(before), c) * (counts[t] + 0.1) / (sizes[c] + 0.1 * members[c])
        return 0.9 * (1 - 0.1 / plain) * in_class + 0.1 * (counts[t] + 0.1) / plain

    assert sum(chance("a1", t) for t in counts) + 0.1 / plain == pytest.approx(1)
    for r in model.score(classified).collect():
        some = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip([None, *some], some)), rel=1e-9)
    # Rarer words of one group mostly share classes with the frequent ones of that group.
    kind = collections.defaultdict(collections.Counter)
    for t, count in counts.items():
        if t:
            kind[class_of(t)][t[0]] += count
    assert sum(max(k.values()) for k in kind.values()) > 0.9 * sum(sum(k.values()) for k in kind.values())
