"""Score texts with a class-based bigram language model.

Exchange clustering sorts the most frequent words into classes: in every round each word moves to the class
that best explains the classes seen before and after it, given how classes followed each other so far.
Half of the words move at a time, so that neighbours don't swap for ever.  Every other word then gets the class
that best explains its own neighbours, counted over all training texts.

A token's chance is that of its class after the class before it, times that of the word in its class; a
small part of the plain word frequency is mixed in.  Words with a fair share of all tokens, a bounded number, are
looked up in the tasks; the rest are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.files import read_table
from .storage import stored
from .words import BY_SPACE, pieces, split_words

#: Tasks look up words that make at least one in so many tokens; there can't be more of them than that.
LOOKUP_WORDS = 1 << 20
#: Most frequent words that form the classes, number of classes, rounds of exchange.
CLUSTERED, CLASSES, ROUNDS = 8192, 64, 4
SMOOTHING = 0.1
#: Part of the plain word frequency in the mix.
PLAIN_PART = 0.1
_END = np.uint64(0)  # stands for the end of a text
_UNSEEN, _END_CLASS, _WIDTH = CLASSES, CLASSES + 1, CLASSES + 2
#: Neighbours weighed at once when words get their class.
_AT_ONCE = 1 << 15


def held_out(doc_id: Column | str) -> Column:
    """A tenth of the documents, by the checksum of their id, that the model never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 10 == 0, F.lit(False))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, an end after each, and the number of tokens of each text."""
    words = split_words(texts, BY_SPACE)
    return np.insert(words.hashes, words.first[1:], _END), np.diff(words.first) + 1


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``count`` of every token in the texts."""
    def count(batches):
        for batch in batches:
            found = [np.zeros(0, np.uint64), *(_tokens(batch.column(0)[p])[0] for p in pieces(batch.column(0)))]
            words, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(
        F.sum("count").alias("count"))


class ClassModel:
    """Word counts, the class of every word and how classes follow each other."""

    def __init__(self, counts: DataFrame):
        self.counts = counts
        total = counts.agg(F.sum("count").alias("n"), F.count("*").alias("words")).first()
        self.n, self.n_words = total.n or 0, total.words
        known = counts.filter((F.col("count") * LOOKUP_WORDS >= self.n) | (F.col("word") == 0)).toArrow()
        order = np.argsort(known["word"].to_numpy())
        self.words = known["word"].to_numpy()[order]
        self.word_counts = known["count"].to_numpy()[order]
        # Words looked up are numbered by frequency; then come all rarer words, and the end of a text.
        end = self.words == _END.view(np.int64)
        ranked = np.lexsort((self.words, np.where(end, 0, -self.word_counts)))[:len(known) - end.sum()]
        self.rare, self.end = len(ranked), len(ranked) + 1
        self.numbers = np.full(len(known), self.end, dtype=np.int32)
        self.numbers[ranked] = np.arange(len(ranked))
        self.by_number = np.append(self.words[ranked], [0, 0])
        self.clustered = min(CLUSTERED, len(ranked))
        self.classes = np.full(len(ranked) + 2, _UNSEEN)  # by number
        self.classes[:self.clustered] = np.arange(self.clustered) % CLASSES
        self.classes[self.end] = _END_CLASS
        self.follows = np.zeros((_WIDTH, _WIDTH))  # [class before, class]

    def encode(self, docs: DataFrame) -> DataFrame:
        """Per text: the ``numbers`` of its tokens, the log counts of those looked up, and ``rare`` words."""
        words, counts, numbers, other = self.words, self.word_counts, self.numbers, self.rare

        def encode(batches):
            for batch in batches:
                for piece in pieces(batch.column("text")):
                    tokens, sizes = _tokens(batch.column("text")[piece])
                    tokens = tokens.view(np.int64)
                    at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
                    known = words[at] == tokens if len(words) else np.zeros(len(tokens), dtype=bool)
                    logs, coded = np.zeros(len(tokens)), np.full(len(tokens), other, dtype=np.int32)
                    logs[known] = np.log10(counts[at[known]] + SMOOTHING)
                    coded[known] = numbers[at[known]]
                    begins, ends = np.cumsum(sizes) - sizes, np.append(0, np.cumsum(sizes)).astype(np.int32)
                    rare_ends = np.append(0, np.cumsum(~known))[ends].astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[piece], batch.column("held_out")[piece],
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(coded)),
                         pa.array(np.add.reduceat(logs, begins)),
                         pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(tokens[~known]))],
                        ["doc_id", "held_out", "numbers", "log_counts", "rare"])

        return docs.select("doc_id", "held_out", "text").mapInArrow(
            encode, "doc_id long, held_out boolean, numbers array<int>, log_counts double, rare array<long>")

    def _neighbours(self, encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """How often each class stands before, and after, each clustered word, all other words and the end."""
        classes, end, clustered = self.classes, self.end, self.clustered

        def count(batches):
            total = np.zeros(2 * (clustered + 2) * _WIDTH, dtype=np.int64)
            for batch in batches:
                numbers = batch.column(0).flatten().to_numpy()
                of = classes[numbers]
                rows = np.where(numbers < clustered, numbers, clustered + (numbers == end)).astype(np.int64)
                # Every text ends with an end, which also opens the next.
                total += np.bincount(np.concatenate([
                    rows * _WIDTH + np.append(_END_CLASS, of[:-1]),
                    (np.append(clustered + 1, rows[:-1]) + clustered + 2) * _WIDTH + of]), minlength=len(total))
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

        return tuple(_cells(encoded.select("numbers").mapInArrow(count, "cell long, n long"),
                            2 * (clustered + 2) * _WIDTH).reshape(2, clustered + 2, _WIDTH))

    def _gains(self) -> tuple[np.ndarray, np.ndarray]:
        """Log chance of a class after another, and log size of the classes."""
        smooth = self.follows + SMOOTHING
        return np.log(smooth / smooth.sum(axis=1, keepdims=True)), np.log(smooth.sum(axis=0))

    def cluster(self, encoded: DataFrame, rounds: int = ROUNDS) -> None:
        """Exchange the most frequent words between classes, then give every other word its class."""
        for turn in range(rounds + 1):
            before, after = self._neighbours(encoded)
            self.follows = np.zeros((_WIDTH, _WIDTH))
            np.add.at(self.follows.T, np.append(self.classes[:self.clustered], [_UNSEEN, _END_CLASS]), before)
            if turn == rounds:
                break
            forward, size = self._gains()
            gain = before @ forward + after @ forward.T - before.sum(axis=1, keepdims=True) * size
            best = gain[:self.clustered, :CLASSES].argmax(axis=1)
            moves = np.arange(self.clustered) % 2 == turn % 2
            self.classes[:self.clustered][moves] = best[moves]
        self._place_others(encoded)

    def _place_others(self, encoded: DataFrame) -> None:
        """Give each word that was not clustered the class that best explains its neighbours."""
        classes, end, rare, clustered, by_number = self.classes, self.end, self.rare, self.clustered, self.by_number
        forward, size = self._gains()
        # Looked-up words travel by their number, which packs better than a hash; one hash in 10^13 is as small as that.

        def steps(batches):
            for batch in batches:
                numbers = batch.column("numbers").flatten().to_numpy()
                words, of = numbers.astype(np.int64), classes[numbers]
                words[numbers == rare] = batch.column("rare").flatten().to_numpy()
                step = np.append(_END_CLASS, of[:-1]) * _WIDTH + np.append(of[1:], _END_CLASS)
                other = (numbers >= clustered) & (numbers != end)
                found = pa.table({"word": words[other], "step": step[other].astype(np.int32)}).group_by(
                    ["word", "step"]).aggregate([([], "count_all")])
                yield from found.rename_columns(["word", "step", "n"]).to_batches()

        def choose(batches):
            for batch in batches:
                lists = batch.column("steps")
                ends = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
                before, after = np.divmod(lists.flatten().field("step").to_numpy(), _WIDTH)
                n = lists.flatten().field("n").to_numpy()[:, None]
                best, row = np.zeros(len(lists), dtype=np.int32), 0
                while row < len(lists):
                    stop = max(row + 1, int(np.searchsorted(ends, ends[row] + _AT_ONCE, side="right")) - 1)
                    some = slice(ends[row], ends[stop])
                    gain = n[some] * (forward[before[some], :CLASSES] + forward[:CLASSES, after[some]].T - size[:CLASSES])
                    best[row:stop] = np.add.reduceat(gain, ends[row:stop] - ends[row]).argmax(axis=1)
                    row = stop
                words = batch.column("word").to_numpy()
                looked_up = (words >= 0) & (words < rare)
                words = np.where(looked_up, by_number[np.where(looked_up, words, 0)], words)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(best)], ["word", "class"])

        # No word here has more than one in CLUSTERED tokens, nor more neighbours than pairs of classes.
        around = (encoded.select("numbers", "rare").mapInArrow(steps, "word long, step int, n long").repartition("word")
                  .groupBy("word", "step").agg(F.sum("n").alias("n"))
                  .groupBy("word").agg(F.collect_list(F.struct("step", "n")).alias("steps")))
        self.others = stored(around.mapInArrow(choose, "word long, class int").join(self.counts, "word"), "word-classes")
        known = self.others.filter(F.col("count") * LOOKUP_WORDS >= self.n).select("word", "class").toArrow()
        self.classes[self.numbers[np.searchsorted(self.words, known["word"].to_numpy())]] = known["class"].to_numpy()

        of = self.classes[self.numbers]
        first = (self.numbers < self.clustered) | (self.numbers == self.end)
        self.class_tokens = np.bincount(of[first], weights=self.word_counts[first], minlength=_WIDTH)
        self.class_words = np.bincount(of[first], minlength=_WIDTH)
        for row in self.others.groupBy("class").agg(F.sum("count").alias("n"), F.count("*").alias("words")).collect():
            self.class_tokens[row["class"]] += row["n"]
            self.class_words[row["class"]] += row["words"]

    def classify(self, encoded: DataFrame) -> DataFrame:
        """``classes`` of the tokens of every encoded text, a byte each, their number, that of known ones and log counts."""
        place = F.col("place").cast("long") * 256 + F.coalesce("class", F.lit(_UNSEEN))
        rare = (encoded.select("row", F.posexplode("rare").alias("place", "word")).join(self.others, "word", "left")
                .select("row", place.alias("place"), "count")
                .groupBy("row").agg(F.sort_array(F.collect_list("place")).alias("rare_classes"),
                                    F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
                                    F.count("count").alias("rare_known")))
        classes = self.classes.astype(np.uint8)

        def look_up(batches):
            for batch in batches:
                lists = batch.column("numbers")
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], _as_bytes(classes[lists.flatten().to_numpy()], lists.value_lengths().to_numpy())],
                    [*batch.schema.names[:-1], "classes"])

        def fill(batches):
            for batch in batches:
                of, sizes = _from_bytes(batch.column("classes"))
                of[of == _UNSEEN] = batch.column("rare_classes").flatten().to_numpy() % 256  # only rare words had none
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], _as_bytes(of, sizes)],
                                                 [*batch.schema.names[:-2], "classes"])

        looked_up = encoded.select(
            "row", "doc_id", "held_out", F.size("numbers").cast("long").alias("n_tokens"), F.size("rare").alias("n_rare"),
            "log_counts", "numbers").mapInArrow(look_up, "row long, doc_id long, held_out boolean, n_tokens long, n_rare int,"
                                                         " log_counts double, classes binary")
        return looked_up.join(rare, "row", "left").select(
            "doc_id", "held_out", "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            (F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))).alias("log_counts"), "rare_classes", "classes",
        ).mapInArrow(fill, "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, classes binary")

    def count_steps(self, classified: DataFrame) -> None:
        """Count how the classes of all words follow each other."""
        def count(batches):
            total = np.zeros(_WIDTH * _WIDTH, dtype=np.int64)
            for batch in batches:
                of = _from_bytes(batch.column(0))[0].astype(np.int64)
                total += np.bincount(np.append(_END_CLASS, of[:-1])[:len(of)] * _WIDTH + of, minlength=len(total))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "n"])

        self.follows = _cells(classified.select("classes").mapInArrow(count, "cell long, n long"),
                              _WIDTH * _WIDTH).reshape(_WIDTH, _WIDTH)

    def step_logs(self) -> np.ndarray:
        """What a token of one class after another adds to the log chance, besides the log of its count."""
        used = self.class_words > 0
        smooth = (self.follows + SMOOTHING) * used
        smooth[_UNSEEN] = smooth.sum(axis=0)  # after an unseen word: how frequent the classes are
        part = smooth / np.maximum(smooth.sum(axis=1, keepdims=True), SMOOTHING)
        in_class = part / np.maximum(self.class_tokens + SMOOTHING * self.class_words, SMOOTHING)
        unseen = SMOOTHING / self.plain_total()  # chance of an unseen word, the same after any class
        return np.log10(np.where(used, (1 - PLAIN_PART) * (1 - unseen) * in_class + PLAIN_PART / self.plain_total(),
                                 1 / self.plain_total()))

    def plain_total(self) -> float:
        return self.n + SMOOTHING * (self.n_words + 1)

    def score(self, classified: DataFrame) -> DataFrame:
        """Tokens, known tokens and log10 chances of every text."""
        steps, total = self.step_logs(), float(np.log10(self.plain_total()))

        def add(batches):
            for batch in batches:
                of, sizes = _from_bytes(batch.column("classes"))
                logs = steps[np.append(_END_CLASS, of[:-1])[:len(of)], of]
                sums = np.add.reduceat(logs, np.cumsum(sizes) - sizes) if len(sizes) else np.zeros(0)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums)], [*batch.schema.names[:-1], "steps"])

        return classified.mapInArrow(add, "doc_id long, held_out boolean, n_tokens long, n_known long,"
                                          " log_counts double, steps double").select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(self.n).cast("long").alias("train_tokens"),
            (F.col("log_counts") - F.col("n_tokens") * total).alias("base_score"),
            (F.col("log_counts") + F.col("steps")).alias("score"))


def _as_bytes(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Binary values of the given sizes, one after the other."""
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _from_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = column.to_pylist()
    return np.frombuffer(bytearray().join(values), np.uint8), np.fromiter(map(len, values), np.int64, len(values))


def _cells(counts: DataFrame, size: int) -> np.ndarray:
    """Sums of ``n`` by ``cell``, of which there are at most ``size``."""
    rows = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return total


def learn(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all texts that aren't ``held_out``, and the classes of all texts' tokens."""
    model = ClassModel(stored(count_words(docs.filter(~F.col("held_out"))), "word-counts"))
    encoded = stored(model.encode(docs).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model.cluster(encoded.filter(~F.col("held_out")))
    classified = stored(model.classify(encoded), "classified-texts")
    model.count_steps(classified.filter(~F.col("held_out")))
    return model, classified


def score_texts(docs: DataFrame, unseen: Column | None = None) -> DataFrame:
    """Log10 chance of every text by plain word frequencies and by the class model, learnt from the texts.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Rows for which ``unseen`` holds are
    scored but not learnt from.  Words are separated by white space, with A-Z lower-cased; a NULL or empty
    text is just its end.  Repeated rows count each time.  With nothing to learn from, all words are unseen.
    """
    marked = docs.select("doc_id", "text", (F.lit(False) if unseen is None else unseen).alias("held_out"))
    model, classified = learn(marked)
    return model.score(classified)


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with models that never saw the held-out tenth."""
    return score_texts(read_table(spark, folder, "documents"), held_out("doc_id"))
