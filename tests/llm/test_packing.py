"""Packed sequences are gapless, hold every piece once, and are about as few as can be."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerstack.llm.packing import pack, plan
from ledgerstack.llm.tokens import vocabulary


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), max_size=40))
def test_plan_places_every_piece(lengths):
    counts = np.zeros(65, dtype=np.int64)
    for length, n in lengths.items():
        counts[length] = n
    placed = np.zeros_like(counts)
    for group in plan(counts, 64):
        assert group.bins > 0 and group.gap == 64 - sum(n * times for n, times in group.content) >= 0
        for n, times in group.content:
            placed[n] += times * group.bins
    assert (placed == counts).all()


@pytest.mark.parametrize("seed", range(3))
def test_few_sequences(seed):
    counts = np.bincount(np.random.default_rng(seed).geometric(0.002, 30_000).clip(max=4096), minlength=4097)
    tokens = int((counts * np.arange(4097)).sum())
    assert sum(g.bins for g in plan(counts)) <= -(-tokens // 4096) + 2


def test_documents(spark):
    texts = [(i, "word " * (i % 37)) for i in range(300)] + [(500, None), (501, ""), (502, "long text " * 2000),
                                                             (None, "no id"), (7, "word")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts], "doc_id long, text string, length int")
    rows = pack(docs, capacity=64).collect()
    plain, sequences, found = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), {}, []
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        found.append((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32))
    want = []
    for doc, text in texts:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(str(doc), i // 64, i, len(ids[i:i + 64]), zlib.crc32(np.array(ids[i:i + 64], "<u4").tobytes()))
                 for i in range(0, len(ids), 64)]
    assert sorted(found) == sorted(want)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= -(-sum(w[3] for w in want) // 64) + 1
    assert pack(docs.limit(0)).count() == 0
