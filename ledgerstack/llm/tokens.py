"""Tokenize whole texts through a memory of text parts already seen.

Byte-pair encoders cut a text at white space before they merge anything, so a part that begins at a
space gets the same ids in every text.  Most also cut it where a word meets punctuation, so "word," is no new
part if "word" and "," are known.  Each worker keeps the ids of the parts it has seen and runs the tokenizer over
new parts only; the ids of a text are then gathered with numpy.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from .words import text_buffer

#: Bytes of text to encode at once; a part is looked up once in them, however often it occurs.
ENCODED_BYTES = 1 << 20
#: Parts remembered by a worker; beyond that it forgets those used only once.
MEMORY_PARTS = 600_000
#: Stands between parts that are encoded together if ids don't show where spaces were; parts that contain it
#: are encoded alone.
_MARK = "\x01"
#: A space at the front of a token, as byte-level vocabularies write it.
_SPACE = "\u0120"
_TOGETHER = 64
_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
#: First bytes of characters that are no white space, but for those in ``_WIDE_SPACES``.
_VISIBLE = np.arange(256) > 0x20
_VISIBLE[0x7F] = False
#: White space beyond ASCII in UTF-8, by number of bytes.
_WIDE_SPACES = {n: [int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x10000))
                    if c.isspace() and len(c.encode()) == n] for n in (2, 3)}


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Codes(dict):
    """Numbers parts in the order of their first use."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self[part] = code = len(self)
        self.new.append(part)
        return code


class PartMemory:
    """Remembers the ids of text parts; ``encode`` gives the ids of each of a list of new ones."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]], memory: int = MEMORY_PARTS):
        self._encode, self._memory = encode, memory
        self._codes = _Codes()
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)
        self._uses = np.zeros(0, dtype=np.int64)

    def _forget(self) -> None:
        """Keep only parts used more than once, and none if those are too many as well."""
        keep = np.flatnonzero(self._uses > 1)
        if len(keep) > self._memory // 2:
            keep = keep[:0]
        parts, codes = list(self._codes), _Codes()
        codes.update((parts[old], new) for new, old in enumerate(keep.tolist()))
        begins, sizes = self._ends[keep], self._ends[keep + 1] - self._ends[keep]
        self._ends = np.concatenate([[0], np.cumsum(sizes)])
        self._ids = self._ids[np.arange(int(self._ends[-1])) + np.repeat(begins - self._ends[:-1], sizes)]
        self._codes, self._uses = codes, np.ones(len(keep), dtype=np.int64)

    def _learn(self) -> None:
        new, self._codes.new = self._codes.new, []
        encoded = self._encode(new)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        used, more = int(self._ends[-1]), int(sizes.sum())
        if used + more > len(self._ids):
            self._ids = np.concatenate([self._ids[:used], np.zeros(used + 2 * more, np.uint32)])
        self._ids[used:used + more] = np.concatenate(encoded)
        self._ends = np.concatenate([self._ends, used + np.cumsum(sizes)])

    def lookup(self, parts: list[str], uses: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A pool of ids, and where in it the ids of each part begin and how many they are.

        With ``uses``, numbers of parts in the list, the answer is for each of these uses.
        """
        if len(self._codes) > self._memory:
            self._forget()
        codes = np.fromiter(map(self._codes.__getitem__, parts), np.int64, len(parts))
        if self._codes.new:
            self._learn()
        if uses is not None:
            codes = codes[uses]
        counts = np.bincount(codes, minlength=len(self._codes))
        counts[:len(self._uses)] += self._uses
        self._uses = counts
        return self._ids, self._ends[codes], self._ends[codes + 1] - self._ends[codes]


def gather(pool: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``pool[begin:begin + size]`` one after the other."""
    ends = np.cumsum(sizes)
    return pool[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)]


def _before_words(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which bytes are spaces that a character other than white space follows in the same text."""
    spaces = np.flatnonzero(raw[:-1] == 0x20)
    spaces = spaces[_VISIBLE[raw[spaces + 1]]]
    wide = spaces[raw[spaces + 1] >= 0x80]
    first, second, third = (np.append(raw, np.zeros(2, np.uint8))[wide + i].astype(np.int64) for i in (1, 2, 3))
    two = first << 8 | second
    found = np.zeros(len(raw), dtype=bool)
    found[spaces] = True
    found[wide[np.isin(two, _WIDE_SPACES[2]) | np.isin(two << 8 | third, _WIDE_SPACES[3])]] = False
    found[offsets[1:][np.diff(offsets) > 0] - 1] = False
    return found


class TextEncoder:
    """Ids of whole texts, equal to those of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, path: str, memory: int = MEMORY_PARTS):
        self._tokenizer = Tokenizer.from_file(path)
        self._parts = PartMemory(self._encode_new, memory)
        mark = self._encode([f" {_MARK}"])[0]
        self._mark, self._mark_length = mark[-1], len(mark)
        names = map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size()))
        opens = np.array([(name or "").startswith(_SPACE) for name in names])
        letter = self._encode([" a"])[0]
        self._opens, self._letter_length = opens if opens[letter[0]] else None, len(letter)
        self._stops = self._word_ends()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.asarray(e.ids, dtype=np.uint32)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ends(self) -> np.ndarray:
        """Bytes before which a text can be cut if an ASCII letter precedes them.

        Apostrophes are not among them, nor what follows a letter within a special token.
        """
        splitter = self._tokenizer.pre_tokenizer
        stops = {c for c in string.punctuation + "\n" if splitter and c != "'"
                 and splitter.pre_tokenize_str(f"a{c}")[0][0] == splitter.pre_tokenize_str("a")[0][0]}
        for token in self._tokenizer.get_added_tokens_decoder().values():
            stops -= {after for c, after in zip(token.content, token.content[1:]) if c in string.ascii_letters}
        return np.isin(np.arange(256), [ord(c) for c in stops])

    def _encode_new(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of parts that begin with a space or follow a letter."""
        ids = self._encode_parts([part[1:] if part[0] == " " else f"a{part}" for part in parts])
        return [x if part[0] == " " else x[self._letter_length:] for part, x in zip(parts, ids, strict=True)]

    def _encode_parts(self, parts: list[str]) -> list[np.ndarray]:
        """Ids of parts that follow a space, many encoded in one call.

        They are told apart by the ids that begin with a space or, if the vocabulary has none, by marks.
        """
        out: list[np.ndarray] = []
        for i in range(0, len(parts), _TOGETHER):
            some = parts[i:i + _TOGETHER]
            joined = " " + " ".join(some)
            if self._opens is not None and all(some) and joined.count(" ") == len(some):
                ids = self._encode([joined])[0]
                begins = np.flatnonzero(self._opens[ids]).tolist()
                out += [ids[b:e] for b, e in zip(begins, [*begins[1:], len(ids)], strict=True)]
                continue
            if any(_MARK in part for part in some):
                out += self._encode([f" {part}" for part in some])
                continue
            ids = self._encode([" " + f" {_MARK} ".join(some)])[0]
            marks = np.flatnonzero(ids == self._mark).tolist()
            begins = [0, *(m + 1 for m in marks)]
            ends = [*(m + 1 - self._mark_length for m in marks), len(ids)]
            out += [ids[b:e] for b, e in zip(begins, ends, strict=True)]
        return out

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text; NULL counts as empty."""
        raw, offsets = text_buffer(pa.array(texts, pa.large_string()))
        if not len(raw):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(texts), dtype=np.int64)
        cuts = _before_words(raw, offsets)
        heads = np.zeros(len(raw), dtype=bool)  # no space stands before these
        heads[offsets[:-1][np.diff(offsets) > 0]] = True
        heads &= ~cuts
        cuts[1:] |= _LETTER[raw[:-1]] & self._stops[raw[1:]]
        at = np.flatnonzero(cuts | heads)
        parts = pa.Array.from_buffers(pa.large_string(), len(at), [
            None, pa.py_buffer(np.append(at, len(raw))), pa.py_buffer(np.ascontiguousarray(raw))])
        head = heads[at]
        known = parts.filter(pa.array(~head)).dictionary_encode()
        begins, sizes = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        pool, begins[~head], sizes[~head] = self._parts.lookup(known.dictionary.to_numpy(False).tolist(),
                                                                 known.indices.to_numpy())
        first = self._encode(parts.filter(pa.array(head)).to_pylist())
        sizes[head] = first_sizes = np.fromiter(map(len, first), np.int64, len(first))
        begins[head] = len(pool) + np.cumsum(first_sizes) - first_sizes
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(at, offsets)]
        return gather(np.concatenate([pool, *first]), begins, sizes), np.diff(ends)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


def text_list(texts: pa.Array) -> list[str]:
    """A string column as Python texts; NULL counts as empty."""
    return texts.fill_null("").to_pylist()
