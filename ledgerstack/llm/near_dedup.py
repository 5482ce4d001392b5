"""Classes of near-duplicate documents by ProbMinHash signatures, banding and exact verification.

A document is its 5-word shingles, each weighed by how often it occurs.  Every shingle arrives at random
registers after exponentially distributed times, the sooner the more it weighs; a register keeps the first to
arrive.  Two documents agree in a register with the chance of their probability Jaccard, by which they are
linked.  A shingle whose next arrival comes after all registers are taken is done, which ends most of them after
one draw.

Documents that agree in a band of registers are candidates.  In each band, a document is compared with the
bucket's leader and with its neighbour in the order of the next band.  Candidates are linked if their exact
probability Jaccard is at least ``LEAST_SIMILARITY``.  That joins most buckets into one class.

The members of other buckets come from one template or text that was changed in many ways.  There, what two of them
have in common beyond the rest shows in their rarest shingles.  Among those that share such a shingle, each is
compared with the one that has least of its own, since a text is most like the version nearest to the
common source, and with a neighbour.  So the comparisons grow with the texts, not with the pairs in a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.files import read_table
from .storage import stored
from .words import BY_SPACE, mix, pieces, shingles, split_words

SHINGLE = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 24, 5
#: Bands compared in turn; later ones only look for links between classes found so far.
ROUNDS = [(0, 3), (3, 10), (10, BANDS)]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(rows: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_rows: int, size: int) -> np.ndarray:
    """ProbMinHash registers of each row, whose elements are given by row number, hash and weight."""
    first = np.full(n_rows * size, np.inf)
    kept = np.zeros(n_rows * size, dtype=np.uint64)
    times, seed = np.zeros(len(rows)), hashes
    while len(rows):
        seed = seed + _STEP
        draw = mix(seed)
        times = times - np.log1p(-(draw >> np.uint64(20)).astype(float) / (1 << 44)) / weights
        register = rows * size + ((draw & np.uint64(0xFFFFF)) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, register, times)
        won = first[register] == times
        kept[register[won]] = hashes[won]
        last = first.reshape(n_rows, size).max(axis=1)
        on = times < last[rows]
        rows, hashes, weights, times, seed = rows[on], hashes[on], weights[on], times[on], seed[on]
    return kept.reshape(n_rows, size)


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document: ``node`` (a hash of its shingles), all its shingles in 32 bits, and a key per band."""
    def profile(batches):
        for batch in batches:
            for piece in pieces(batch.column("text")):
                words = split_words(batch.column("text")[piece], BY_SPACE)
                n = len(words.first) - 1
                hashes, at = shingles(words, SHINGLE, short=True)
                rows = np.searchsorted(words.first, at, side="right") - 1
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                new = np.ones(len(rows), dtype=bool)
                new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                weights = np.diff(np.flatnonzero(new), append=len(new)).astype(float)
                ends = np.searchsorted(rows, np.arange(n + 1))
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ _STEP))])
                node = mix(total[ends[1:]] - total[ends[:-1]] + np.diff(ends).astype(np.uint64))
                kept = signatures(rows[new], hashes[new], weights, n, BANDS * ROWS).reshape(n, BANDS, ROWS)
                bands = np.zeros((n, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    bands = mix(bands * _STEP + kept[:, :, i])
                small = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[piece], pa.array(node.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(small)),
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS),
                                              pa.array(bands.reshape(-1).view(np.int64)))],
                    ["doc_id", "node", "shingles", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, node long, shingles array<int>, bands array<long>")


def _buckets(members: DataFrame, order: Column | None = None) -> DataFrame:
    """The rows of ``members`` that share their ``key``, with the number ``n`` of these and their ``leader``.

    The leader is the first by ``order``, or else by chance.
    """
    chance = F.xxhash64("node", "key")
    leaders = members.groupBy("key").agg(
        F.count("*").alias("n"), F.min_by("node", chance if order is None else F.struct(order, chance)).alias("leader"))
    return members.join(leaders.filter("n > 1"), "key")


def _candidates(shared: DataFrame, partitions: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes to compare in each bucket: leaders and neighbours, at most two per row."""
    def neighbours(batches):
        last = None
        for batch in batches:
            keys, nodes = batch.column("key").to_numpy(), batch.column("node").to_numpy()
            if last is not None:
                keys, nodes = np.insert(keys, 0, last[0]), np.insert(nodes, 0, last[1])
            if len(keys):
                last = keys[-1], nodes[-1]
                same = keys[1:] == keys[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(nodes[:-1][same]), pa.array(nodes[1:][same])], ["a", "b"])

    ordered = shared.select("key", "next_key", "node").repartitionByRange(
        partitions, "key", "next_key", "node").sortWithinPartitions("key", "next_key", "node")
    pairs = shared.select(F.col("node").alias("a"), F.col("leader").alias("b")).union(
        ordered.mapInArrow(neighbours, "a long, b long"))
    return pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _unsettled(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` of the members of buckets that hold several classes and uncompared pairs."""
    crowded = shared.filter("n > 2").select("key", "node").join(classes, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    mixed = crowded.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter(
        "least != most").select("key")
    return crowded.join(mixed, "key", "left_semi").select("node").distinct()


def _by_rare_shingles(sets: DataFrame, least: float) -> DataFrame:
    """Buckets of nodes that share one of their rarest shingles, led by the one with least of its own.

    With the shingles of every set in one order, rarest first, two similar sets share one of the first few.
    """
    shingle = sets.select("node", F.explode(F.array_distinct("shingles")).alias("shingle"))
    frequent = shingle.groupBy("shingle").agg(F.count("*").alias("n")).filter("n > 1")
    ordered = shingle.join(frequent, "shingle").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    # Shingles of one set only come first; they take places but lead to no pair.
    size = F.size(F.array_distinct("shingles"))
    own = size - F.size("common")
    reach = size - F.ceil(least * size - 1e-6) + 1 - own
    members = sets.join(ordered, "node").filter(reach > 0).select(
        "node", (own / size).alias("own"), F.explode(F.slice("common", F.lit(1), reach.cast("int"))).alias("entry"))
    members = members.select("node", "own", F.col("entry.shingle").cast("long").alias("key"))
    return _buckets(members.withColumn("next_key", F.xxhash64("own", "node")), F.col("own"))


def probability_jaccard(one: np.ndarray, two: np.ndarray) -> float:
    """Similarity of two lists of shingles, each weighed by how often it occurs."""
    values, at = np.unique(np.concatenate([one, two]), return_inverse=True)
    x = np.bincount(at[:len(one)], minlength=len(values)).astype(float)
    y = np.bincount(at[len(one):], minlength=len(values)).astype(float)
    both = (x > 0) & (y > 0)
    if len(values) + both.sum() == len(one) + len(two):  # nothing is repeated
        return both.sum() / max(len(values), 1)
    # The sum over all j of max(x_j / x_i, y_j / y_i), for every common i, by the order of y / x.
    order = np.argsort(np.divide(y, x, out=np.full(len(x), np.inf), where=x > 0))
    x, y, both = x[order], y[order], both[order]
    before, after = np.cumsum(x)[both], (y.sum() - np.cumsum(y))[both]
    return float((1 / (before / x[both] + after / y[both])).sum())


def _verified(pairs: DataFrame, profiles: DataFrame, least: float) -> DataFrame:
    """The pairs that are similar enough."""
    def check(batches):
        for batch in batches:
            keep = [probability_jaccard(one.values.to_numpy(), two.values.to_numpy()) >= least - 1e-9
                    for one, two in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True)]
            yield batch.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    shingled = profiles.select("node", "shingles")
    return (pairs.join(shingled.toDF("a", "shingles_a"), "a").join(shingled.toDF("b", "shingles_b"), "b")
            .mapInArrow(check, "a long, b long"))


def near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: the smallest ``doc_id`` that near-duplicate links lead to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are separated by white space,
    with A-Z lower-cased.  A text of fewer than 5 words has one shingle, so it only equals its copies; texts
    without words, NULL included, are copies of each other.  A document without links is a class of its own.
    Rows without ``doc_id`` are compared too; a class of only such rows has no ``class_id``.
    """
    documents = stored(_profiles(docs), "profiles")
    # Copies are one node from here on.
    profiles = stored(documents.groupBy("node").agg(F.first("shingles").alias("shingles"),
                                                    F.first("bands").alias("bands")), "distinct-profiles")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links, classes, shared = None, None, None

    def between_classes(pairs: DataFrame) -> DataFrame:
        of = classes.select("node", "component")
        return (pairs.join(of.toDF("a", "class_a"), "a", "left").join(of.toDF("b", "class_b"), "b", "left")
                .filter(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b"))

    for begin, end in ROUNDS:
        bands = F.explode(F.transform(F.sequence(F.lit(begin), F.lit(end - 1)), lambda i: F.struct(
            F.col("bands")[i].alias("key"), F.col("bands")[(i + 1) % BANDS].alias("next_key"))))
        members = profiles.filter(F.size("shingles") > 0).select("node", bands.alias("band")).select("node", "band.*")
        buckets = stored(_buckets(members), "buckets")
        shared = buckets if shared is None else shared.union(buckets)
        pairs = _candidates(buckets, partitions)
        pairs = pairs if classes is None else between_classes(pairs)
        found = stored(_verified(pairs, profiles, least), "links")
        links = found if links is None else links.union(found)
        if end < BANDS:
            classes = stored(connected_components(links), "classes")
    unsettled = stored(_unsettled(shared, classes), "unsettled")
    alike = stored(_by_rare_shingles(profiles.select("node", "shingles").join(unsettled, "node"), least), "buckets")
    found = stored(_verified(between_classes(_candidates(alike, partitions)), profiles, least), "links")
    classes = stored(connected_components(links.union(found)), "classes")
    named = documents.select("doc_id", "node").join(classes, "node", "left").select(
        "doc_id", F.coalesce("component", "node").alias("component"))
    least_ids = named.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return named.join(least_ids, "component").select("doc_id", "class_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of every class, all columns kept.

    Of several rows with that id, one stays; rows without ``doc_id`` stay, since none can be told apart.
    """
    first = near_duplicates(docs).filter("doc_id = class_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id IS NULL"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
