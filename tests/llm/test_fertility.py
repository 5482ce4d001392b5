"""Counts against plain loops, and bands that keep ordinary text and reject noise."""

import collections
import math
import random
import re

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerstack.llm.fertility import VOCABULARIES, judge, measure, text_counts
from ledgerstack.llm.tokens import vocabulary

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts, repeated = collections.Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            repeated |= set(range(i, i + 5))
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_counts_of_odd_texts():
    rng = random.Random(5)
    parts = ["a", "A", "é#", "<b>", "\n", "\n", "\n ", "\t", "漢", "\x00", "\x0b", "z" * 2000, "a b c d e f "]
    texts = ["", " ", "\n\n", "a b c d e a b c d e"]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(80)))
              for _ in range(300)]
    found = text_counts(pa.array([None, *texts]))
    rows = list(zip(*(found[c].tolist() for c in
                      ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), strict=True))
    assert rows[0] == (0, 0, 0, 0, 0)
    assert rows[1:] == [plain_counts(t) for t in texts]


def test_noise_is_told_from_text(spark):
    rng = random.Random(8)
    words = "the of and to in that is was for on as with his they at be this from have or by one had not".split()
    plain = [(i, " ".join(rng.choice(words) for _ in range(180)), "en", "x") for i in range(300)]
    odd = [(1000, "THE!! OF!! " * 40, "en", "x"), (1001, " ".join(f"{w}%%%" for w in words * 2), None, "x"),
           (1002, "the " * 180, "xx", "x"), (1003, None, "en", None), (1004, "", None, None)]
    docs = spark.createDataFrame(plain + odd, "doc_id long, text string, lang string, n_tokens string")
    typical = {r.doc_id: r.typical for r in judge(docs).collect()}
    assert len(typical) == 305
    assert sum(typical[i] for i in range(300)) >= 297
    assert [i for i in range(1000, 1005) if typical[i]] == []
    assert judge(docs.limit(0)).count() == 0


def test_figures_of_both_vocabularies(spark):
    texts = ["plain words here and here", "漢字 かな 漢字", "\u1234\u1235 x", "", None, "a\u00a0b"]
    paths = [vocabulary(name) for name in VOCABULARIES]
    pieces, sequences = sentencepiece.SentencePieceProcessor(model_file=paths[0]), Tokenizer.from_file(paths[1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("lang", F.lit("x"))
    for row in measure(docs, paths).collect():
        words = (texts[row.doc_id] or "").split()
        first = [i for w in words for i in pieces.encode(w)]
        second = [i for w in words for i in sequences.encode(f" {w}", add_special_tokens=False).ids]
        for ids, end, is_byte in ((first, "", pieces.is_byte), (second, "_2", lambda i: "\ufffd" in sequences.decode([i]))):
            counts = collections.Counter(ids)
            assert row[f"n_tokens{end}"] == len(ids)
            assert row[f"byte_share{end}"] == pytest.approx(sum(map(is_byte, ids)) / max(len(ids), 1))
            assert row[f"token_entropy{end}"] == pytest.approx(
                -sum(n / len(ids) * math.log2(n / len(ids)) for n in counts.values()), abs=1e-9)
            assert row[f"chars_per_token{end}"] == pytest.approx(row.word_chars / max(len(ids), 1))


def test_lone_long_noise_is_judged_by_its_language(spark):
    """A text that is alone at its length does not set what is typical there."""
    rng = random.Random(4)
    words = "the of and to in that is was for on as with his they at be this from have or by one had not".split()
    plain = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(100, 400))), "en") for i in range(200)]
    docs = spark.createDataFrame([*plain, (900, "%$ #! " * 3000, "en")], "doc_id long, text string, lang string")
    typical = {r.doc_id: r.typical for r in judge(docs).collect()}
    assert not typical[900] and sum(typical[i] for i in range(200)) >= 196
