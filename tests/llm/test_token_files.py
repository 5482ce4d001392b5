"""Exact round trips of token ids through blocks and files."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerstack.llm.storage import new_folder
from ledgerstack.llm.token_files import _BLOCK, decode_block, encode_block, read_tokens, write_tokens
from ledgerstack.llm.tokens import vocabulary

PATH = vocabulary("byte_bpe_50k.json")


def test_blocks_come_back():
    rng = np.random.default_rng(7)
    for n in (1, 2, 255, 256, 257, 2049, 70_001):
        for ids in (np.zeros(n), rng.integers(0, 50_257, n), np.arange(n) % 7, rng.zipf(1.3, n) % 50_000):
            block = encode_block(ids.astype(np.uint32))
            assert (decode_block(block[:_BLOCK.size], block[_BLOCK.size:]) == ids).all()
    with pytest.raises(ValueError):
        decode_block(block[:_BLOCK.size], block[_BLOCK.size:-40] + bytes(40))


def test_files_come_back(spark):
    texts = [(7, "Hello # world"), (3, None), (-2, ""), (9, "long " * 300_000), (5, "é漢 ###"), (4, " a"), (3, "x")]
    docs = spark.createDataFrame([(d, t, 0) for d, t in texts], "doc_id long, text string, start int")
    folder = new_folder(spark, "tokens-test")
    files = write_tokens(docs, folder, PATH)
    rows = sorted(read_tokens(files, folder).collect(), key=lambda r: r.start)
    plain, place = Tokenizer.from_file(PATH), 0
    want = {(d, t or ""): [*plain.encode(t or "", add_special_tokens=False).ids, 2] for d, t in texts}
    assert [r.doc_id for r in rows] == sorted(d for d, _ in texts)
    for r in rows:
        assert r.ids in [ids for (d, _), ids in want.items() if d == r.doc_id]
        assert (r.start, r.n_tokens) == (place, len(r.ids))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        place += r.n_tokens
    assert read_tokens(write_tokens(docs.limit(0), folder, PATH), folder).count() == 0
