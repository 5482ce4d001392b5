"""Documents drawn so that their words resemble a target collection.

Words and word runs fall into a fixed number of buckets.  A bucket's gain says how much more frequent it is in
the target than in the corpus; a document weighs the sum of the gains of its words.  A weighted draw without
replacement keeps the highest scores, where a score is the weight plus random noise from the document's id.

The order comes from a radix sort in Spark.  Each pass looks at one digit of the sort key, lowest first.  Rows
are counted per digit and block of the present order; running sums of these counts say where each block's rows
with a digit start in the next order, and within a block they keep their order.  No task needs more than one
block, and after the last digit a row's place is its rank.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import stored
from .words import ALPHANUMERIC, Words, pieces, split_words

#: Buckets for words and word runs.
BUCKETS = 10_000
#: Words in the longest run that counts as a feature.
LONGEST_RUN = 1
#: Share of the documents that are drawn, in percent, and the words that a document needs to take part.
PERCENT, LEAST_WORDS = 10, 20
SEED = 2024
#: Bits of a digit of the sort key, and of the places in one block.
DIGIT_BITS, BLOCK_BITS = 16, 20
#: Bytes of a word that are taken for all words at once; the rest of longer ones is taken word by word.
_USUAL_WORD = 32


def _checksum_table() -> np.ndarray:
    """CRC-32 of every single byte, without the final inversion (reversed polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _checksum_table()


def checksums(before: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 values continued with the bytes of ``data`` from ``starts`` to ``ends``, for all spans at once."""
    state, on = ~before, np.arange(len(starts))
    for step in range(_USUAL_WORD):
        on = on[starts[on] + step < ends[on]]
        now = state[on]
        state[on] = _CRC[(now ^ data[starts[on] + step]) & 0xFF] ^ (now >> np.uint32(8))
    state = ~state
    for i in on:
        state[i] = zlib.crc32(data[starts[i] + _USUAL_WORD:ends[i]].tobytes(), int(state[i]))
    return state


def _features(words: Words, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every run of one to ``longest`` words."""
    row, at = words.rows(), np.arange(len(words.starts))
    space = np.frombuffer(b" ", dtype=np.uint8)
    values = checksums(np.zeros(len(at), np.uint32), words.data, words.starts, words.ends)
    rows, found = [row], [values % buckets]
    for length in range(2, longest + 1):
        inside = at + length - 1 < words.first[row[at] + 1]
        at, values = at[inside], values[inside]
        values = checksums(values, space, np.zeros(len(at), np.int64), np.ones(len(at), np.int64))
        last = at + length - 1
        values = checksums(values, words.data, words.starts[last], words.ends[last])
        rows.append(row[at])
        found.append(values % buckets)
    return np.concatenate(rows), np.concatenate(found).astype(np.int64)


def bucket_counts(docs: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = split_words(batch.column("text")[piece], ALPHANUMERIC)
                total += np.bincount(_features(words, longest, buckets)[1], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found, total = sums.toArrow(), np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share in the target over that in the corpus, smoothed by one."""
    t, s, n = target.astype(float), corpus.astype(float), len(target)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every text."""
    def weigh(batches):
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = split_words(batch.column("text")[piece], ALPHANUMERIC)
                rows, found = _features(words, longest, len(gains))
                n = len(words.first) - 1
                weight = np.zeros(n, np.int64)
                np.add.at(weight, rows, gains[found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[piece], pa.array(np.diff(words.first)),
                     pa.array(np.bincount(rows, minlength=n)), pa.array(weight)],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(doc_id: str, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _unsigned(value: int) -> int:
    """The 64 bits of a sort key as a number that keeps the order of signed values."""
    return (value & (1 << 64) - 1) ^ 1 << 63


def radix_ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with their place (from 0) in the ascending order of the ``long`` columns ``keys``, the first leading.

    Keys must not be NULL.  Rows with equal keys take neighbouring places.  Each pass writes its result to shared
    storage.  Leading bits that all values of a key have in common need no pass.
    """
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "radix-order")
    bounds = rows.agg(*(f(k) for k in keys for f in (F.min, F.max))).first()
    if bounds[0] is None:
        return rows
    blocks = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    digits = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    for number in reversed(range(len(keys))):
        bits = (_unsigned(bounds[2 * number]) ^ _unsigned(bounds[2 * number + 1])).bit_length()
        for shift in range(0, bits, DIGIT_BITS):
            # The sign bit is turned, so that negative numbers come first.
            digit = F.shiftrightunsigned(F.col(keys[number]).bitwiseXOR(F.lit(-1 << 63)), shift).bitwiseAND(
                F.lit((1 << DIGIT_BITS) - 1)).cast("int")
            now = rows.withColumn("digit", digit).withColumn("block", F.shiftright("place", BLOCK_BITS))
            counts = now.groupBy("digit", "block").agg(F.count("*").alias("n"))
            # At most one row per value of a digit.
            starts = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
                "digit", F.coalesce(F.sum("n").over(digits), F.lit(0)).alias("start"))
            offsets = counts.join(F.broadcast(starts), "digit").select(
                "digit", "block", (F.col("start") + F.coalesce(F.sum("n").over(blocks), F.lit(0))).alias("start"))
            within = F.row_number().over(Window.partitionBy("digit", "block").orderBy("place"))
            rows = stored(now.withColumn("within", within).join(offsets, ["digit", "block"]).select(
                *(c for c in rows.columns if c != "place"), (F.col("start") + F.col("within") - 1).alias("place")),
                "radix-order")
    return rows


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``rank`` counts the drawn documents from 1, highest score first, ties by smaller ``doc_id``; it is NULL for all
    others.  ``percent`` of the documents with at least ``least_words`` words are drawn.  ``docs`` has ``doc_id``
    and ``text``, ``target`` has ``text``; other columns are ignored.  NULL and empty texts have no features and
    weigh 0.  Repeated rows each take part with the same score.  Rows without ``doc_id`` share their noise and
    come last among ties.  An empty target prefers what the corpus has least of; empty ``docs`` give no rows.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.  A text takes about 40
    times its size in memory.
    """
    gains = bucket_gains(bucket_counts(target, longest, buckets), bucket_counts(docs, longest, buckets))
    scored = _weighed(docs, gains, longest).withColumn("score", F.col("weight") + _noise("doc_id", seed))
    scored = stored(scored, "weights")
    result = ["doc_id", "n_features", "weight", "score"]
    enough = F.col("n_words") >= least_words
    ranked = radix_ranked(scored.filter(enough).select(
        *result, F.bitwise_not("score").alias("falling"), F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id")),
        ["falling", "id"])
    drawn = percent * scored.filter(enough).count() // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return ranked.select(*result, rank.alias("rank")).union(
        scored.filter(~enough).select(*result, F.lit(None).cast("long").alias("rank")))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn towards the benchmark's words."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
