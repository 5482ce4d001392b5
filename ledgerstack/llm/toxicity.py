"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Most toxic texts are unlabelled, so unlabelled text is no set of clean examples.  Non-negative
positive-unlabelled learning fits a classifier all the same: the risk on clean text is the risk on
unlabelled text less the part that toxic texts (``prior`` of all) have in it, and it is kept from
falling below zero, which would be fitting noise.

Texts are seen as sets of words.  Word frequencies over all learning texts pick the words that toxic
texts have far more often; the classifier, a logistic regression in numpy, weighs these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import stored
from .words import ALPHANUMERIC, mix, pieces, split_words

#: Words that the classifier weighs at most, those that tell toxic texts best.
MOST_WORDS = 4096
#: Such words are so many times as frequent in toxic texts as in all, by so many standard
#: errors, and in so many toxic texts at least.
LEAST_RATIO, LEAST_ERRORS, LEAST_TEXTS = 2.0, 6.0, 3
#: Texts of each kind that the fit uses at most: those with the smallest hash of their id.
MOST_EXAMPLES = 50_000
#: Size of the filter that finds labelled texts; more labels than a tenth of it only make it let more texts through.
FILTER_BITS = 1 << 25
PASSES, STEP, PENALTY = 1500, 0.05, 1e-5
TOXIC_FROM = 0.3


def held_out(doc_id: Column | str) -> Column:
    """A quarter of the documents, by the checksum of their id, whose labels are never learnt."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _text_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of each text as row numbers and word hashes."""
    words = split_words(texts, ALPHANUMERIC)
    rows, hashes = words.rows(), words.hashes
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new].view(np.int64)


def _is_toxic(doc_ids: pa.Array, toxic: np.ndarray) -> np.ndarray:
    """Which ids are among the sorted ids of toxic examples."""
    ids = doc_ids.fill_null(0).to_numpy(zero_copy_only=False)
    at = np.minimum(np.searchsorted(toxic, ids), len(toxic) - 1)
    return (toxic[at] == ids) & doc_ids.is_valid().to_numpy(zero_copy_only=False)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Per word the number ``n`` of texts that have it, added up for each batch of ``texts``."""
    def count(batches):
        for batch in batches:
            words = [np.zeros(0, np.int64)]
            for piece in pieces(batch.column("text")):
                words.append(_text_words(batch.column("text")[piece])[1])
            values, n = np.unique(np.concatenate(words), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long")


def _places(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells and bits of ids in a Bloom filter of ``size`` bits, two per id."""
    place = mix(ids)
    place = np.stack([place, place >> np.uint64(32)]) % np.uint64(size)
    return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def _words_of(docs: DataFrame, ids: DataFrame, size: int = FILTER_BITS) -> DataFrame:
    """``doc_id`` and the distinct ``words`` of the rows of ``docs`` whose ``doc_id`` is in ``ids``.

    A Bloom filter of ``size`` bits first drops most of the others where they are read, so few rows are shuffled.
    """
    def cells(batches):
        for batch in batches:
            cell, bit = _places(batch.column("doc_id").to_numpy(), size)
            yield pa.RecordBatch.from_arrays([pa.array(cell.reshape(-1)), pa.array(bit.reshape(-1).view(np.int64))],
                                             ["cell", "bit"])

    found = ids.mapInArrow(cells, "cell long, bit long").groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(size >> 6, np.uint64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def likely(batches):
        for batch in batches:
            cell, bit = _places(batch.column("doc_id").to_numpy(), size)
            batch = batch.filter(pa.array(((bits[cell] & bit) != 0).all(axis=0)))
            for piece in pieces(batch.column("text")):
                texts = batch.column("text")[piece]
                rows, words = _text_words(texts)
                ends = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[piece], pa.ListArray.from_arrays(pa.array(ends), pa.array(words))],
                    ["doc_id", "words"])

    return docs.select("doc_id", "text").filter("doc_id IS NOT NULL").mapInArrow(
        likely, "doc_id long, words array<long>").join(ids, "doc_id", "left_semi")


def _telling_words(docs: DataFrame, toxic_ids: DataFrame, n_all: int) -> np.ndarray:
    """Sorted hashes of the words that mark toxic texts, by all labelled ones."""
    n_toxic = max(1, docs.select("doc_id").join(toxic_ids, "doc_id", "left_semi").count())
    none = F.lit(0).cast("long")
    counts = (_word_counts(docs).select("word", F.col("n").alias("n_all"), none.alias("n_toxic"))
              .union(_words_of(docs, toxic_ids).select(F.explode("words"), none, F.lit(1).cast("long")))
              .groupBy("word").agg(F.sum("n_all").alias("n_all"), F.sum("n_toxic").alias("n_toxic")))
    toxic, usual = F.col("n_toxic") / n_toxic, (F.col("n_all") + 0.5) / (n_all + 1)
    errors = (toxic - usual) / F.sqrt(usual * (1 - F.least(usual, F.lit(0.999))) / n_toxic)
    best = (counts.filter((F.col("n_toxic") >= LEAST_TEXTS) & (toxic >= LEAST_RATIO * usual) & (errors >= LEAST_ERRORS))
            .select("word", errors.alias("errors")).orderBy(F.desc("errors"), "word").limit(MOST_WORDS))
    return np.sort(np.array([r.word for r in best.collect()], dtype=np.int64))


def _weighed_words(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and numbers of the weighed words that texts have."""
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rows, hashes = _text_words(texts)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    known = words[at] == hashes
    return rows[known], at[known]


def _features(docs: DataFrame, toxic: np.ndarray, words: np.ndarray) -> DataFrame:
    """The weighed words of every text, and whether it is a toxic example."""
    def numbers(batches):
        for batch in batches:
            for piece in pieces(batch.column("text")):
                ids, texts = batch.column("doc_id")[piece], batch.column("text")[piece]
                rows, at = _weighed_words(texts, words)
                ends = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(_is_toxic(ids, toxic)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(at.astype(np.int32)))],
                    ["doc_id", "toxic", "words"])

    return docs.select("doc_id", "text").mapInArrow(numbers, "doc_id long, toxic boolean, words array<int>")


def _some(features: DataFrame) -> list[np.ndarray]:
    rows = features.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES).select("words").toArrow()
    return [words.values.to_numpy().astype(np.int64) for words in rows["words"]]


def fit_weights(toxic: list[np.ndarray], unlabelled: list[np.ndarray], n_words: int, prior: float) -> np.ndarray:
    """Weights of the words, and last the constant, that minimise the non-negative risk."""
    def flat(texts):
        sizes = [len(t) for t in texts]
        return np.repeat(np.arange(len(texts)), sizes), np.concatenate([*texts, np.zeros(0, np.int64)]), len(texts)

    def scores(data, weights):
        rows, words, n = data
        return np.bincount(rows, weights=weights[words], minlength=n) + weights[-1]

    def slope(data, by_text):
        rows, words, n = data
        return np.append(np.bincount(words, weights=by_text[rows], minlength=n_words), by_text.sum()) / n

    chance = lambda s: 1 / (1 + np.exp(-np.clip(s, -50, 50)))
    known, other = flat(toxic), flat(unlabelled)
    weights, mean, square = np.zeros(n_words + 1), np.zeros(n_words + 1), np.zeros(n_words + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, PASSES + 1):
        p, u = scores(known, weights), scores(other, weights)
        clean_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        clean = slope(other, chance(u)) - prior * slope(known, chance(p))
        gradient = prior * slope(known, chance(p) - 1) + clean if clean_risk >= 0 else -clean
        gradient[:-1] += PENALTY * weights[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        weights -= STEP * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    low, high = -50.0, 50.0  # the constant at which the mean score of all texts is the prior
    for _ in range(60):
        middle = (low + high) / 2
        if chance(scores(other, weights) - weights[-1] + middle).mean() < prior:
            low = middle
        else:
            high = middle
    weights[-1] = low
    return weights


def learn(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and weights learnt from documents with ``toxic`` = 1 in ``labels``, and all documents.

    ``prior`` is the share of toxic texts among all, by default their share of the labelled ones.  At most
    ``MOST_EXAMPLES`` toxic documents enter the fit, those with the smallest hash of their id; the words are
    chosen by all of them.
    Without any, or without documents, nothing is learnt and every text gets the prior as its score, 0.01
    if that is unknown.  Labels without id or mark are ignored; of contradicting ones, toxic counts.
    """
    marks = (labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max((F.col("toxic") == 1).cast("int")).alias("mark")))
    labelled = marks.agg(F.avg("mark")).first()[0] or 0.0
    prior = min(max(prior or labelled, 0.01), 0.99)
    toxic_ids = marks.filter("mark = 1").select("doc_id")
    ids = toxic_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES).toArrow()
    toxic, n_all = np.sort(ids["doc_id"].to_numpy()), docs.count()
    nothing = np.zeros(0, np.int64), np.array([np.log(prior / (1 - prior))])
    if not len(toxic) or not n_all:
        return nothing
    words = _telling_words(docs, toxic_ids, n_all)
    features = stored(_features(docs, toxic, words), "word-features")
    examples = _some(features.filter("toxic"))
    return (words, fit_weights(examples, _some(features), len(words), prior)) if examples else nothing


def _scores(texts: pa.Array, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    found = [np.zeros(0)]
    for piece in pieces(texts):
        some = texts[piece]
        rows, at = _weighed_words(some, words)
        total = np.bincount(rows, weights=weights[at], minlength=len(some)) + weights[-1]
        found.append(1 / (1 + np.exp(-np.clip(total, -50, 50))))
    return np.concatenate(found)


def score(docs: DataFrame, words: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a text without weighed words has the constant's score.

    NULL and empty texts have no words.  Repeated rows each get the same score, rows without ``doc_id`` too, other
    columns are ignored, and an empty table gives no rows.  A text takes about 30 times its size in memory.
    """
    def scores(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_scores(batch.column("text"), words, weights))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns kept, whatever they are called.

    Rows are judged by their text alone, so repeated rows stay or go together, and so do rows without ``doc_id``.
    """
    words, weights = learn(docs, labels)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), words, weights) < threshold))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, learnt without the labels and texts of the held-out quarter."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    words, weights = learn(docs.filter(~held_out("doc_id")), labels.filter(~held_out("doc_id")))
    return score(docs, words, weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
