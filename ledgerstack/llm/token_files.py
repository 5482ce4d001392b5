"""Compact files of token ids: adaptive context mixing drives a range coder.

A file holds documents in order of their id: an index of document ids and lengths, then blocks of token
ids.  Blocks start from nothing and carry a checksum, so each can be read, checked and lost on its own.

Within a block the ids are cut into lanes that are coded side by side, one id of every lane per step; all
lanes learn from all ids coded in earlier steps.  Three predictions are mixed for each id: its frequency in
the block so far (order 0), the id that last followed the one before it (order 1), and the id that last
followed the two before it (order 2).  How much orders 1 and 2 count depends on how often such predictions
came true.  The mixed distribution sets the interval of a 64-bit range coder, which writes 32-bit words.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import new_folder, open_folder, stored
from .tokens import ENCODED_BYTES, text_encoder, vocabulary
from .words import pieces

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: Ids in a block, and the most lanes it has.
BLOCK_IDS = 1 << 22
LANES = 8192
#: Steps that a lane has at least, so that small blocks have few lanes.
LEAST_STEPS = 256

_FREQUENCY_BITS = 20  # of order 0
_WEIGHT_BITS = 8  # of the mix
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_TABLE_BITS = 18  # slots for pairs of ids
_SURE = 7  # highest confidence in a prediction
_WORD = np.uint64(1) << np.uint64(32)
_LOW = _WORD - np.uint64(1)
_MAGIC = b"TOKENS1\n"
_BLOCK = struct.Struct("<IIIII")  # ids, largest id, bytes, lanes, checksum


#: New confidence after a wrong guess (first half) and a right one, and whether the guess is kept.
_NEXT_TRUST = np.array([t >> 1 for t in range(_SURE + 1)] + [min(t + 1, _SURE) for t in range(_SURE + 1)], np.int32)
_KEEPS = np.array([t > 1 for t in range(_SURE + 1)] + [True] * (_SURE + 1))


class _Model:
    """Predictions of a block; coder and decoder update it alike.

    A guess is stored as ``id * 8 + confidence``.  Ids and intervals fit in 32 bits, which halves the memory that
    each step goes through.
    """

    def __init__(self, lanes: int, symbols: int):
        self.symbols = symbols
        self.counts = np.zeros(symbols, dtype=np.int64)
        self.seen, self.next_build, self.fresh = 0, 0, []
        self.last = self.earlier = np.full(lanes, symbols, dtype=np.int32)
        self.tables = np.zeros(symbols + 1, np.int32), np.zeros(1 << _TABLE_BITS, np.int32)
        # Per pair of confidences, and whether both guesses agree: how often order 2 was right, else order 1,
        # else neither.
        self.right = np.tile(np.array([1.0, 1.0, 2.0]), (2 * (_SURE + 1) ** 2, 1))

    def _build(self) -> None:
        """Order-0 intervals: every id has at least 1, the rest goes by counts."""
        if self.fresh:
            self.counts += np.bincount(np.concatenate(self.fresh), minlength=self.symbols)
            self.fresh = []
        room = (1 << _FREQUENCY_BITS) - self.symbols
        self.sizes = (1 + self.counts * room // max(self.seen, 1)).astype(np.int32)
        self.sizes[-1] += (1 << _FREQUENCY_BITS) - int(self.sizes.sum())
        self.starts = np.cumsum(self.sizes, dtype=np.int32) - self.sizes
        self.owners = None
        self.next_build = self.seen + max(self.seen // 4, 1)

    def predict(self) -> None:
        """Guesses of orders 1 and 2 for every lane, and the weights of all orders."""
        if self.seen >= self.next_build:
            self._build()
        last, earlier = self.last.view(np.uint32), self.earlier.view(np.uint32)
        pair = last * np.uint32(0x9E3779B1) + earlier * np.uint32(0x85EBCA77)
        self.slots = self.last.astype(np.intp), (pair >> 13 & ((1 << _TABLE_BITS) - 1)).astype(np.intp)
        one, two = self.stored = [table.take(slots, mode="clip") for table, slots in zip(self.tables, self.slots, strict=True)]
        self.trusts = one & _SURE, two & _SURE
        self.one, self.two = one >> 3, two >> 3
        self.state = ((self.trusts[1] << 4 | self.trusts[0] << 1) + (self.one == self.two)).astype(np.intp)
        share = self.right[:, :2] / self.right.sum(axis=1, keepdims=True)
        weights = (share * ((1 << _WEIGHT_BITS) - 2)).astype(np.int32)
        self.room_two, self.room_one, self.weight_zero = (x.take(self.state, mode="clip") for x in (
            weights[:, 0] << _FREQUENCY_BITS, weights[:, 1] << _FREQUENCY_BITS,
            (1 << _WEIGHT_BITS) - weights.sum(axis=1, dtype=np.int32)))

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each lane's id in the mixed distribution."""
        at = ids.astype(np.intp)
        start = (self.weight_zero * self.starts.take(at, mode="clip") + self.room_one * (self.one < ids)
                 + self.room_two * (self.two < ids))
        return start, (self.weight_zero * self.sizes.take(at, mode="clip") + self.room_one * (self.one == ids)
                       + self.room_two * (self.two == ids))

    def find(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids in whose intervals the places lie, with these intervals."""
        start, size = self.interval(self.one)
        start_two, size_two = self.interval(self.two)
        past, past_two = at >= start + size, at >= start_two + size_two
        is_two = (at >= start_two) & ~past_two
        neither = np.flatnonzero(~is_two & ((at < start) | past))
        ids = np.where(is_two, self.two, self.one)
        np.copyto(start, start_two, where=is_two)
        np.copyto(size, size_two, where=is_two)
        if self.owners is None:
            self.owners = np.repeat(np.arange(self.symbols, dtype=np.int32), self.sizes)
        # All other ids have their order-0 intervals, moved by the room of the guesses below them.
        below = (self.room_one * past + self.room_two * past_two)[neither]
        weight = self.weight_zero[neither]
        found = self.owners[(at[neither] - below) // weight]
        ids[neither] = found
        start[neither] = weight * self.starts[found] + below
        size[neither] = weight * self.sizes[found]
        return ids, start, size

    def update(self, ids: np.ndarray) -> None:
        hits = self.one == ids, self.two == ids
        outcome = self.state * 3 + (2 - hits[0].view(np.int8)) * ~hits[1]
        self.right += np.bincount(outcome, minlength=self.right.size).reshape(self.right.shape)
        new = ids << 3
        for table, slots, old, trust, hit in zip(self.tables, self.slots, self.stored, self.trusts, hits, strict=True):
            event = (trust + (_SURE + 1) * hit.view(np.int8)).astype(np.intp)
            table[slots] = np.where(_KEEPS[event], old - trust, new) + _NEXT_TRUST[event]
        self.fresh.append(ids)
        self.seen += len(ids)
        self.last, self.earlier = ids, self.last

    def narrow(self, lanes: int) -> None:
        """Only the first lanes have another id."""
        self.last, self.earlier = self.last[:lanes], self.earlier[:lanes]


def _shrink(low, span, start, size):
    part = span >> np.uint64(_TOTAL_BITS)
    return low + part * start.astype(np.uint64), part * size.astype(np.uint64)


def _settle(low, span) -> np.ndarray:
    """Lanes that give off their top word; their span is cut where it crosses into the next one."""
    out = np.flatnonzero(span < _WORD)
    begin, size = low[out], span[out]
    crosses = (begin ^ (begin + size - np.uint64(1))) >= _WORD
    span[out] = np.where(crosses, _WORD - (begin & _LOW), size) << np.uint64(32)
    return out


def _lanes(n: int) -> tuple[int, int]:
    """Lanes and steps for n ids."""
    steps = max(-(-n // LANES), min(n, LEAST_STEPS))
    return -(-n // steps), steps


def encode_block(ids: np.ndarray) -> bytes:
    """A self-contained block of ids (at least one)."""
    n, top = len(ids), int(ids.max())
    lanes, steps = _lanes(n)
    table = np.zeros(lanes * steps, dtype=np.int32)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)  # a row holds what is coded in one step
    model = _Model(lanes, top + 1)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    words, owners = [], []
    rest = n - (lanes - 1) * steps  # ids of the last lane
    for step in range(steps):
        if step == rest:
            model.narrow(lanes - 1)
        now = lanes - (step >= rest)
        column = table[step, :now]
        model.predict()
        low[:now], span[:now] = _shrink(low[:now], span[:now], *model.interval(column))
        out = _settle(low[:now], span[:now])
        words.append((low[out] >> np.uint64(32)).astype("<u4"))
        owners.append(out.astype(np.uint16))
        low[out] <<= np.uint64(32)
        model.update(column)
    for shift in (32, 0):  # what is left of each lane
        words.append(((low >> np.uint64(shift)) & _LOW).astype("<u4"))
        owners.append(np.arange(lanes, dtype=np.uint16))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    data = (np.bincount(owner, minlength=lanes).astype("<u4").tobytes()
            + np.concatenate(words)[order].tobytes())
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return _BLOCK.pack(n, top, len(data), lanes, check) + data


def decode_block(head: bytes, data: bytes) -> np.ndarray:
    """Ids of a block as uint32; raises ``ValueError`` if they don't have its checksum."""
    n, top, _, lanes, check = _BLOCK.unpack(head)
    steps = _lanes(n)[1]
    sizes = np.frombuffer(data, "<u4", lanes).astype(np.int64)
    words = np.append(np.frombuffer(data, "<u4", offset=4 * lanes), np.uint32(0)).astype(np.uint64)
    if lanes != _lanes(n)[0] or int(sizes.sum()) + 1 != len(words):
        raise ValueError("a block of token ids is damaged")
    at = np.cumsum(sizes) - sizes
    code = (words[at] << np.uint64(32)) | words[at + 1]
    at += 2
    table = np.zeros((steps, lanes), dtype=np.int32)
    model = _Model(lanes, top + 1)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    rest = n - (lanes - 1) * steps
    for step in range(steps):
        if step == rest:
            model.narrow(lanes - 1)
        now = lanes - (step >= rest)
        model.predict()
        part = span[:now] >> np.uint64(_TOTAL_BITS)
        place = np.minimum((code[:now] - low[:now]) // part, np.uint64((1 << _TOTAL_BITS) - 1)).astype(np.int32)
        column, *interval = model.find(place)
        low[:now], span[:now] = _shrink(low[:now], span[:now], *interval)
        out = _settle(low[:now], span[:now])
        low[out] <<= np.uint64(32)
        code[out] = (code[out] << np.uint64(32)) | words[np.minimum(at[out], len(words) - 1)]
        at[out] += 1
        table[step, :now] = column
        model.update(column)
    ids = table.T.reshape(-1)[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != check:
        raise ValueError("a block of token ids does not have its checksum")
    return ids


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of all documents to files in ascending order of ``doc_id``; returns ``path``,
    ``first_id``, ``n_tokens`` of each file.

    ``end_id`` closes each document.  A NULL text is empty.  Rows that share a ``doc_id`` follow each other,
    rows without one come first.  Files of lost attempts are not in the result.
    """
    def write(batches):
        system, top = open_folder(folder)
        system.create_dir(top, recursive=True)
        encoder, path = text_encoder(tokenizer), f"{top}/{uuid.uuid4().hex}.tokens"
        ids, lengths, waiting, held, out = [], [], [], 0, None
        with system.open_output_stream(path) as file:
            file.write(_MAGIC)

            def blocks(least: int) -> None:
                nonlocal waiting, held
                if held < least:
                    return
                every = np.concatenate(waiting)
                cut = held - held % BLOCK_IDS if least > 1 else held
                for i in range(0, cut, BLOCK_IDS):
                    file.write(encode_block(every[i:min(i + BLOCK_IDS, cut)]))
                waiting, held = [every[cut:]], held - cut

            for batch in batches:
                for piece in pieces(batch.column("text"), ENCODED_BYTES):
                    found, sizes = encoder.encode(batch.column("text")[piece])
                    waiting.append(np.insert(found, np.cumsum(sizes), end_id))
                    held += len(waiting[-1])
                    lengths.append(sizes + 1)
                    ids.append(batch.column("doc_id")[piece])
                    blocks(BLOCK_IDS)
            blocks(1)
            if ids:
                out = _write_index(file, pa.concat_arrays(ids), np.concatenate(lengths))
        if out:
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": [out[0]], "n_tokens": [out[1]]},
                                             pa.schema([("path", pa.string()), ("first_id", pa.int64()),
                                                        ("n_tokens", pa.int64())]))

    spark = docs.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = docs.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(write, "path string, first_id long, n_tokens long"), "token-files")


def _write_index(file, ids: pa.Array, lengths: np.ndarray) -> tuple[int | None, int]:
    """Close a file with its index: packed document ids and lengths, and where it begins."""
    begin = file.tell()
    table = pa.table({"doc_id": ids, "n_tokens": lengths})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    file.write(sink.getvalue())
    file.write(struct.pack("<Q", begin))
    return ids[0].as_py(), int(lengths.sum())


def read_blocks(file, end: int) -> Iterator[np.ndarray]:
    """Ids of the blocks one after the other, up to the index."""
    if file.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a file of token ids")
    while file.tell() < end:
        head = file.read(_BLOCK.size)
        yield decode_block(head, file.read(_BLOCK.unpack(head)[2]))


def read_tokens(files: DataFrame, folder: str, ids: bool = True) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens``,
    ``ids_crc32`` and, if wanted, the ``ids`` themselves."""
    before = _tokens_before(files)
    types = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                       ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def read(batches):
        system, _ = open_folder(folder)
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with system.open_input_file(path) as file:
                    file.seek(file.size() - 8)
                    end = struct.unpack("<Q", file.read(8))[0]
                    file.seek(end)
                    index = pa.ipc.open_stream(file.read(file.size() - 8 - end)).read_all()
                    file.seek(0)
                    yield from _documents(index, read_blocks(file, end), start, ids, types)

    return (before.repartitionByRange(max(before.count(), 1), "path")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"))


def _documents(index: pa.Table, blocks: Iterator[np.ndarray], start: int, with_ids: bool, types: pa.Schema):
    """Cut the ids of a file into its documents, a batch for each block."""
    doc_ids, lengths = index.column("doc_id").to_pylist(), index.column("n_tokens").to_pylist()
    rows, check, parts, missing, doc = [], 0, [], lengths[0], 0
    for block in blocks:
        at = 0
        while at < len(block):
            part = block[at:at + missing]
            check = zlib.crc32(part.tobytes(), check)
            if with_ids:
                parts.append(part)
            at, missing = at + len(part), missing - len(part)
            if not missing:
                rows.append((doc_ids[doc], start, lengths[doc], check,
                             np.concatenate(parts).astype(np.int32) if with_ids else None))
                start, doc, check, parts = start + lengths[doc], doc + 1, 0, []
                missing = lengths[doc] if doc < len(lengths) else -1
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(
            zip(*rows, strict=True) if rows else [[]] * len(types), types, strict=True)], types.names)
        rows = []
    if doc != len(lengths):
        raise ValueError("a file of token ids ends early")


def _tokens_before(files: DataFrame) -> DataFrame:
    """Adds the number of tokens in all files before each; there is one row per file."""
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents, read them back and return each document's place and checksum."""
    tokens = new_folder(spark, "tokens")
    files = write_tokens(read_table(spark, folder, "documents"), tokens, vocabulary(VOCABULARY))
    return read_tokens(files, tokens, ids=False).drop("ids")
