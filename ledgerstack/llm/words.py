"""Words and word hashes of whole text columns, computed on Arrow buffers with numpy.

A text column arrives in tasks as one byte buffer with row offsets.  Word
borders, word hashes and shingle hashes are computed for all rows of a batch at
once, so the cost is a few array operations per byte and no Python loop runs
per document or word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text worked on at once; the arrays below take about 30 times as much.
PIECE_BYTES = 1 << 19

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WHITE = b" \t\n\x0b\x0c\r"


def _table(word_byte, lower: bool = True) -> np.ndarray:
    """Byte map: 0 for separators, else the byte that counts in a word; 255, never in UTF-8, stands for NUL."""
    low = [b + 32 if lower and 65 <= b <= 90 else b for b in range(256)]
    return np.array([(b or 255) if word_byte(b) else 0 for b in low], dtype=np.uint8)


#: Words are runs without ASCII white space.
BY_SPACE = _table(lambda b: b not in _WHITE)
#: The same, with upper and lower case told apart.
BY_SPACE_CASED = _table(lambda b: b not in _WHITE, lower=False)
#: "Words" are lines that aren't empty.
LINES = _table(lambda b: b != 10, lower=False)
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


@dataclass
class Words:
    """Words of consecutive rows: hashes, byte spans in ``data`` and the first word of each row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than rows: words of row i are first[i]:first[i + 1]
    data: np.ndarray  # bytes as mapped by the table, 0 where no word is
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Row number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[slice]:
    """Row ranges whose texts have about ``limit`` bytes together; a longer text stands alone."""
    _, at = text_buffer(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield slice(row, end)
        row = end


def split_words(texts: pa.Array, table: np.ndarray) -> Words:
    raw, offsets = text_buffer(texts)
    data = table[raw]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    finishes = np.zeros(len(data) + 1, dtype=bool)
    finishes[1:] = inside
    finishes[1:-1] &= ~inside[1:]
    finishes[borders] |= inside[borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    first = np.searchsorted(starts, offsets)
    return Words(_hash_spans(data, inside, starts, ends), starts, ends, first, data, offsets)


def _hash_spans(data, inside, starts, ends) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    powers = np.full(int(lengths.max()), _FACTOR, dtype=np.uint64)
    np.multiply.accumulate(powers, out=powers)
    begin = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(begin, lengths)
    return mix(np.add.reduceat(data[inside] * powers[place], begin))


def shingles(words: Words, width: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words of a row, and each one's first word.

    With ``short``, a row of fewer words, but not none, has one shingle of all its words.
    """
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    room = np.maximum(counts - width + 1, 0)
    at = np.arange(int(room.sum())) + np.repeat(first[:-1] - np.cumsum(room) + room, room)
    out = np.zeros(len(at), dtype=np.uint64)
    for i in range(width):
        out = out * _FACTOR + hashes[at + i]
    if short and (few := np.flatnonzero((counts > 0) & (counts < width))).size:
        extra = np.zeros(len(few), dtype=np.uint64)
        for i in range(width - 1):
            has = counts[few] > i
            extra[has] = extra[has] * _FACTOR + hashes[first[few[has]] + i]
        at, out = np.concatenate([at, first[few]]), np.concatenate([out, extra])
        order = np.argsort(at, kind="stable")
        at, out = at[order], out[order]
    return mix(out), at


def lower_ascii(text: str) -> str:
    """A-Z lower-cased, all other characters kept."""
    return text.translate(_LOWER)


_LOWER = {i: i + 32 for i in range(65, 91)}
