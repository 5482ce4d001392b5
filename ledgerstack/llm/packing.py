"""Pack tokenized documents into as few sequences of a fixed length as possible.

Only the number of pieces of each length matters for the plan, so it is made from a histogram of at most
``CAPACITY`` counts, whatever the size of the corpus.  For the longest pieces left, the plan looks up one,
two or three lengths that exactly fill the gap and uses the combination as often as the counts allow.
What has no exact complement goes, longest first, where it leaves the least room.  Pieces are then numbered
within their length and sent to their places in parallel.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import stored
from .tokens import ENCODED_BYTES, text_encoder, vocabulary
from .words import pieces as text_slices

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
END_ID = 1


@dataclass
class Group:
    """``bins`` sequences with equal content: (length, times) from front to back."""

    content: list[tuple[int, int]]
    bins: int
    gap: int


class _Lengths:
    """How many pieces of each length are left, and which sums two of them make."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self._pair_sums: np.ndarray | None = None

    def use(self, lengths: list[int], times: int) -> None:
        before = self.counts[lengths] > 0
        np.subtract.at(self.counts, lengths, times)
        if (before != (self.counts[lengths] > 0)).any():
            self._pair_sums = None

    def has(self, lengths: list[int]) -> int:
        """How often the combination can be taken."""
        return min(int(self.counts[x]) // lengths.count(x) for x in lengths)

    def pair_sums(self) -> np.ndarray:
        """Whether two lengths that are left make each sum; a lone piece may count twice."""
        if self._pair_sums is None:
            there = (self.counts > 0).astype(float)
            size = 2 * len(there)
            self._pair_sums = np.fft.irfft(np.fft.rfft(there, size) ** 2, size)[:len(there)] > 0.5
        return self._pair_sums

    def pair(self, total: int, besides: list[int]) -> list[int] | None:
        """Two lengths with this sum, as unequal as possible, that are left besides others."""
        small = np.arange(1, total // 2 + 1)
        for a in small[(self.counts[small] > 0) & (self.counts[total - small] > 0)].tolist():
            if self.has([*besides, a, total - a]):
                return [a, total - a]
        return None

    def filling(self, first: int, gap: int) -> list[int] | None:
        """One, two or three lengths that fill the gap beside a piece of length ``first``."""
        if self.has([first, gap]):
            return [gap]
        if self.pair_sums()[gap] and (found := self.pair(gap, [first])):
            return found
        third = np.arange(1, gap)
        for a in third[(self.counts[third] > 0) & self.pair_sums()[gap - third]][::-1].tolist():
            if self.has([first, a]) and (found := self.pair(gap - a, [first, a])):
                return [a, *found]
        return None


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[Group]:
    """Groups of sequences that hold all pieces; ``counts[n]`` is the number of pieces of length n."""
    left = _Lengths(counts.astype(np.int64).copy())
    groups: list[Group] = []
    for length in range(capacity, 0, -1):
        gap = capacity - length
        while left.counts[length]:
            more = left.filling(length, gap) if gap else []
            if more is None:
                break
            content = [length, *more]
            times = left.has(content)
            left.use(content, times)
            groups.append(Group([(x, 1) for x in content], times, 0))
    return groups + _best_fit(left.counts, capacity)


def _best_fit(counts: np.ndarray, capacity: int) -> list[Group]:
    """Longest first, each piece where it leaves the least room."""
    done: list[Group] = []
    by_gap: dict[int, list[Group]] = {}
    gaps = np.zeros(capacity + 1, dtype=bool)
    for length in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[length])
        while n:
            room = length + int(np.argmax(gaps[length:]))
            group = by_gap[room].pop() if gaps[room] else Group([], -(-n // (capacity // length)), capacity)
            if room in by_gap and not by_gap[room]:
                gaps[room] = False
            times = min(group.gap // length, n)
            bins = min(group.bins, n // times)
            if bins < group.bins:
                _open(Group(group.content, group.bins - bins, group.gap), by_gap, gaps, done)
            _open(Group([*group.content, (length, times)], bins, group.gap - length * times), by_gap, gaps, done)
            n -= bins * times
    return done + [g for some in by_gap.values() for g in some if g.content]


def _open(group: Group, by_gap: dict[int, list[Group]], gaps: np.ndarray, done: list[Group]) -> None:
    if not group.gap:
        done.append(group)
    elif group.content:
        by_gap.setdefault(group.gap, []).append(group)
        gaps[group.gap] = True


def _places(groups: list[Group]) -> np.ndarray:
    """Runs of places sorted by length and number: length, first number, times, sequence, offset."""
    rows, used, sequence = [], {}, 0
    for group in groups:
        offset = 0
        for length, times in group.content:
            number = used.get(length, 0)
            rows.append((length, number, times, sequence, offset))
            used[length] = number + group.bins * times
            offset += length * times
        sequence += group.bins
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    def cut(batches):
        for batch in batches:
            for rows in text_slices(batch.column("text"), ENCODED_BYTES):
                ids, sizes = text_encoder(tokenizer).encode(batch.column("text")[rows])
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                sizes = sizes + 1
                number = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), number)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(number) - number, number)
                start = piece * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                begin = (np.cumsum(sizes) - sizes)[doc] + start
                data = memoryview(ids.tobytes())
                crc = [zlib.crc32(data[4 * b:4 * (b + n)]) for b, n in zip(begin.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows].take(pa.array(doc)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place of every piece of every document: the columns of :func:`cut_documents`, ``sequence_id``, ``offset``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A NULL or empty text is its end id.
    Only documents longer than a sequence are cut.  Repeated rows are packed one by one.
    """
    pieces = stored(cut_documents(docs, tokenizer or vocabulary(VOCABULARY), capacity, end_id), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["count"]
    runs = _places(plan(counts, capacity))
    keys = runs[:, 0] << 48 | runs[:, 1]

    # Numbers within each length: first within a slice of the documents, then past the earlier slices.
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (sliced.groupBy("length", "slice").count()
              .select("length", "slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (sliced.withColumn("number", F.row_number().over(within) - 1).join(before, ["length", "slice"])
                .select(*pieces.columns, (F.col("number") + F.col("before")).alias("number")))

    def place(batches):
        text_encoder.cache_clear()  # all documents are cut: later steps get the memory of this worker's encoder
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = runs[np.searchsorted(keys, length << 48 | number, side="right") - 1]
            past = number - run[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(run[:, 3] + past // run[:, 2]),
                 pa.array(run[:, 4] + past % run[:, 2] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(place, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in the packed sequences."""
    return pack(read_table(spark, folder, "documents"))
