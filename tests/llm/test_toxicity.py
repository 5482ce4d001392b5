"""Held-out accuracy on made-up texts in which invented words mark the toxic ones."""

import random

from ledgerstack.llm import toxicity
from ledgerstack.llm.toxicity import learn, score


def test_unseen_texts_are_ranked_right(spark):
    rng = random.Random(4)
    usual, marks = [f"w{i}" for i in range(300)], ["Zork", "blarg", "fnord"]
    rows = []
    for i in range(2000):
        toxic = i % 5 == 0
        words = [rng.choice(usual) for _ in range(rng.randrange(5, 80))] + rng.sample(marks, 2) * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic), "x"))
    odd = [(5000, None, 0, None), (5001, "", 0, None), (5002, "w1 " * 50_000, 0, None), (None, "w2", 0, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, truth int, score string")
    # Half of the toxic texts are labelled; the rest of the first 1500 is unlabelled.
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 1500, 10)] + [(i, 0, 0) for i in range(1, 600)]
                                   + [(None, 1, 0), (3, None, 0), (0, 1, 0)], "doc_id long, toxic int, text int")
    words, weights = learn(docs.filter("doc_id < 1500"), labels, prior=0.2)
    found = {r.doc_id: r.score for r in score(docs, words, weights).collect()}
    assert len(found) == 2004
    assert all((found[i] >= 0.3) == (i % 5 == 0) for i in range(1500, 2000))
    assert max(found[i] for i in (5000, 5001, 5002, None)) < 0.3


def test_words_are_chosen_by_all_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_EXAMPLES", 20)
    rng = random.Random(7)
    # Made up for the test: each of 20 invented marks stands in 20 of the 400 toxic texts.
    rows = [(i, " ".join([rng.choice("abcdefgh") for _ in range(9)] + [f"mark{i % 20}"] * (i < 400)))
            for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, toxic int")
    assert len(learn(docs, labels, prior=0.2)[0]) == 20


def test_only_labelled_documents_count(spark):
    docs = spark.createDataFrame([(i, "mark a" if i < 10 else "a b") for i in range(500)] + [(None, "mark")],
                                 "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(10), *range(1000, 9000)]], "doc_id long")
    for size in (64, 1 << 20):  # the smaller filter lets all texts through
        found = toxicity._words_of(docs, ids, size).collect()
        assert sorted(r.doc_id for r in found) == list(range(10)) and {len(r.words) for r in found} == {2}
    # The 8000 labels without a document don't make the mark look rare.
    assert len(toxicity._telling_words(docs, ids, 501)) == 1


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert [round(r.score, 6) for r in score(docs, *learn(docs, labels)).collect()] == [0.01]
    assert score(docs.limit(0), *learn(docs.limit(0), labels.limit(0))).count() == 0
