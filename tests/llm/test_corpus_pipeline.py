"""The stages on a small corpus that has one case for each of them."""

import random

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_its_cases(spark, tmp_path):
    rng = random.Random(11)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    # "zork" and "blarg" are invented words that stand for abuse.
    docs = {i: text(80) + (" zork blarg" if i < 60 else "") for i in range(400)}
    near = docs[100].split()
    near[40] = "changed"
    passage = text(15)
    docs |= {500: " ".join(near), 501: docs[101], 502: f"{text(30)} {passage} {text(30)}",
             503: f"{text(60)}\n{docs[102]}", 504: None, 505: ""}
    folder = str(tmp_path)
    tables = {"documents": ([(i, t, "en", None, len(t or "")) for i, t in docs.items()], SCHEMA),
              "labels": ([(i, 1, int(i < 60)) for i in range(200)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, passage)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    left, ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for i, (name, stage) in enumerate(STAGES[:-1]):
        stage(spark, left, folder).write.parquet(f"{folder}/{i}")
        left = spark.read.parquet(f"{folder}/{i}")
        assert left.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        ids[name] = {r.doc_id for r in left.select("doc_id").collect()}
    everything = set(docs)
    assert everything - ids["toxicity"] == set(range(60))
    assert ids["line dedup"] == ids["toxicity"]
    # Document 501 lost its only line, so it is empty like 504 and 505; of these the first stays.
    assert ids["line dedup"] - ids["near-duplicates"] == {500, 504, 505}
    assert ids["near-duplicates"] - ids["benchmark decontamination"] == {502}
    assert {r.doc_id for r in run(spark, folder).collect()} == ids["benchmark decontamination"]
