"""Remembered parts give the ids that the tokenizer gives for whole texts."""

import random

import pytest
from tokenizers import Tokenizer

from ledgerstack.llm.tokens import TextEncoder, vocabulary

PARTS = ["a", "don't", "'s", "été", "É", "漢字", "\n", "\n\n", "\t", " ", "  ", "   ", "42", "!?", "Σ", "ς", "\x01",
         "\x1c", " ", " ", "🙂", "x" * 50, "<|endoftext|>", "\r\n", "word", "the", ","]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_odd_texts(name):
    rng = random.Random(1)
    texts = ["", " ", "  ", "a ", " a", "a  ", "a  \nb", "a \nb", "\x01 \x01"]
    texts += ["".join(rng.choice(PARTS) + rng.choice(["", " "]) for _ in range(rng.randrange(30)))
              for _ in range(3000)]
    plain, encoder = Tokenizer.from_file(vocabulary(name)), TextEncoder(vocabulary(name), memory=500)
    for i in range(0, len(texts), 100):
        ids, counts = encoder.encode(texts[i:i + 100])
        for text, n, end in zip(texts[i:i + 100], counts, counts.cumsum(), strict=True):
            assert ids[end - n:end].tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_at_cuts(name):
    texts = ["a \u3000b", "a \xa0", "a \x85b", "a \u2028", "say \u201chello\u201d", " \u1ebf", "end.\nNext",
             "end\n\n Next", "a\n", "don't!", "x's.", "ab<|endoftext|>cd, e", "e\u0301, e \u0301", "A,B;C", "a_b c_",
             "\u03a3\u03a3, \u03a3", "a ,", None, "", "a,"]
    plain, encoder = Tokenizer.from_file(vocabulary(name)), TextEncoder(vocabulary(name))
    for _ in range(2):
        ids, counts = encoder.encode(texts)
        for text, n, end in zip(texts, counts, counts.cumsum(), strict=True):
            assert ids[end - n:end].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_punctuation_makes_no_new_part_of_a_known_word(name, monkeypatch):
    encoder, new = TextEncoder(vocabulary(name)), []
    encoder.encode(["a word and one, two."])
    monkeypatch.setattr(encoder._parts, "_encode", new.extend)
    encoder.encode(["a word, and two, one."])
    assert not new


def test_no_texts():
    ids, counts = TextEncoder(vocabulary("byte_bpe_50k.json")).encode([])
    assert not len(ids) and not len(counts)
