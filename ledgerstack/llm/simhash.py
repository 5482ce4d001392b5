"""Near-duplicates by SimHash fingerprints, found without loss by covering bit masks.

A text's fingerprint has 64 bits; each is what most hashes of its 3-word shingles have in that place, so similar
texts differ in few bits.  To find all pairs that differ in at most ``RADIUS`` bits, every bit gets a non-zero
vector of ``RADIUS + 1`` bits.  Each non-zero vector v then gives a mask: the bits whose vector has an odd
product with v.  The vectors of any ``RADIUS`` bits leave a v that has an even product with all of them, so two
fingerprints that differ only there agree under that mask and meet in its table.  No pair is missed by chance.

Within a bucket of a table all fingerprints are compared, but only enough links to connect them are returned.
Buckets too large for that are split again by masks over a new choice of vectors, which keeps the guarantee.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ..operators.components import connected_components
from ..sources.files import read_table
from .storage import stored
from .words import BY_SPACE, pieces, split_words

SHINGLE = 3
SEED = 42
#: Bits in which linked fingerprints differ at most.
RADIUS = 3
#: Fingerprints of a bucket that one task compares with each other; larger buckets are split by further masks.
LARGEST_BUCKET = 2048
#: Parts in which the documents of one fingerprint are named, as one may have very many.
PARTS = 8


def shingle_hashes(texts: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every run of ``width`` words joined by a space, and the first hash of each row and the end."""
    words = split_words(texts, BY_SPACE)
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1)
    joined = np.full(int(ends[-1]) if len(ends) else 0, 32, dtype=np.uint8)
    inside = np.ones(len(joined), dtype=bool)
    inside[ends - 1] = False
    joined[inside] = words.data[words.data != 0]
    joined[joined == 255] = 0  # the mark for NUL characters
    counts = np.diff(words.first)
    room = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(room)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], room)
    last = np.minimum(at + width, np.repeat(words.first[1:], room)) - 1
    starts, data = ends - lengths - 1, memoryview(joined.tobytes())
    found = (xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[at].tolist(), (ends[last] - 1).tolist()))
    return np.fromiter(found, dtype=np.uint64, count=len(at)), first


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row the bits that are set in over half of its hashes; 0 for a row without any."""
    set_bits = np.zeros((len(first), 64), dtype=np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        some = hashes[begin:begin + (1 << 16)]
        bits = np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        rows = np.searchsorted(first, np.arange(begin, begin + len(some)), side="right") - 1
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        set_bits[rows[starts]] += np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
    most = 2 * set_bits[:-1] > np.diff(first)[:, None]
    return np.packbits(most, axis=1, bitorder="little").view("<u8").reshape(-1)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as ``long``) of every row."""
    def prints(batches):
        for batch in batches:
            for piece in pieces(batch.column("text")):
                bits = majority_bits(*shingle_hashes(batch.column("text")[piece]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[piece], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(prints, "doc_id long, fingerprint long")


def covering_masks(radius: int = RADIUS, choice: int = 0) -> list[int]:
    """Masks of which, for any ``radius`` of the 64 bits, one has none of them.

    Bits get the non-zero vectors in turn, in an order that depends on ``choice``.
    """
    n = (1 << radius + 1) - 1
    order = np.random.default_rng(choice).permutation(64)
    vectors = {int(bit): 1 + i % n for i, bit in enumerate(order)}
    return [sum(1 << bit for bit, vector in vectors.items() if (vector & v).bit_count() % 2) for v in range(1, n + 1)]


def _connect(prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``radius`` in each group, at most one per fingerprint.

    ``groups`` says where each group of neighbouring fingerprints ends, one entry per fingerprint.
    """
    at, ones, twos = np.arange(len(prints)), [], []
    for apart in range(1, len(prints)):
        at = at[at + apart < groups[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + apart]) <= radius]
        ones.append(near)
        twos.append(near + apart)
    if not ones:
        return prints[:0], prints[:0]
    one, two, least = np.concatenate(ones), np.concatenate(twos), np.arange(len(prints))
    while True:  # everyone takes the least number around, then that one's own
        before = least.copy()
        np.minimum.at(least, two, before[one])
        np.minimum.at(least, one, before[two])
        least = least[least]
        if (least == before).all():
            break
    linked = np.flatnonzero(least != np.arange(len(prints)))
    return prints[linked], prints[least[linked]]


def _compare(batches, radius: int, largest: int):
    """Links within buckets of rows sorted by ``bucket``; rows of larger buckets come back with their bucket."""
    def batch_of(a, b, bucket):
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), bucket],
                                          ["a", "b", "bucket"])

    def links(buckets, prints):
        ends = np.flatnonzero(np.append(buckets[1:] != buckets[:-1], True)) + 1
        groups = np.repeat(ends, np.diff(ends, prepend=0))
        one, two = _connect(prints, groups, radius)
        return batch_of(one, two, pa.nulls(len(one), pa.int64()))

    held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    too_large = None
    for batch in batches:
        buckets = np.concatenate([held[0], batch.column("bucket").to_numpy()])
        prints = np.concatenate([held[1], batch.column("print").to_numpy().view(np.uint64)])
        if not len(buckets):
            continue
        starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
        sizes = np.diff(starts, append=len(buckets))
        large = sizes > largest
        large[0] |= buckets[0] == too_large
        apart = np.repeat(large, sizes)
        if apart.any():
            yield batch_of(prints[apart], prints[apart], pa.array(buckets[apart]))
        too_large = buckets[-1] if large[-1] else None
        rest = ~apart
        # The last bucket may go on in the next batch.
        ready = rest & (buckets != buckets[-1])
        held = (np.zeros(0, np.int64), np.zeros(0, np.uint64)) if large[-1] else (
            buckets[starts[-1]:], prints[starts[-1]:])
        if ready.any():
            yield links(buckets[ready], prints[ready])
    if len(held[0]):
        yield links(*held)


def close_pairs(prints: DataFrame, radius: int = RADIUS, largest: int = LARGEST_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints that differ in at most ``radius`` bits.

    ``prints`` has one ``long`` column.  Buckets over ``largest`` are split by the masks of the next choice, until
    none is left; each choice leaves fewer bits open in which the members of a bucket can differ.
    """
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, links, choice = prints.toDF("print").withColumn("within", F.lit(0).cast("long")), None, 0
    while True:
        masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius, choice)))
        tables = rows.select("print", "within", F.posexplode(masks).alias("table", "mask")).select(
            F.xxhash64("within", "table", F.col("print").bitwiseAND(F.col("mask"))).alias("bucket"), "print")
        found = stored(tables.repartition(partitions, "bucket").sortWithinPartitions("bucket", "print").mapInArrow(
            lambda batches: _compare(batches, radius, largest), "a long, b long, bucket long"), "close-prints")
        new = found.filter("bucket IS NULL").select("a", "b")
        links = new if links is None else links.union(new)
        rows, choice = found.filter("bucket IS NOT NULL").select(F.col("a").alias("print"),
                                                                 F.col("bucket").alias("within")), choice + 1
        if rows.isEmpty():
            return links


def similar_documents(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links of fingerprints at most ``radius`` bits apart lead to, the
    row itself included.  ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are separated by
    ASCII white space, with A-Z lower-cased.  A text of fewer than 3 words has one shingle; one without words, NULL
    included, has the fingerprint 0 and is linked like any other.  Repeated rows are copies of each other.  Rows
    without ``doc_id`` are compared too; a component of only such rows has no ``component_id``.  A text takes about 40
    times its size in memory.
    """
    documents = stored(fingerprints(docs), "fingerprints")
    least = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    linked = connected_components(close_pairs(least.select("fingerprint"), radius))
    named = least.join(linked.toDF("fingerprint", "component"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component"))
    named = stored(named, "components")
    ids = named.join(named.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    # One fingerprint may belong to very many documents, so these are spread over several parts.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    parts = F.explode(F.array(*(F.lit(i).cast("long") for i in range(PARTS))))
    return (documents.withColumn("part", part)
            .join(ids.select("fingerprint", "component_id", parts.alias("part")), ["fingerprint", "part"])
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return similar_documents(read_table(spark, folder, "documents"))
