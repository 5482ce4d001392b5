"""Quality rules from tokenizer fertility: how well public vocabularies fit a text.

Natural text in a language has a typical number of characters per token, share of tokens that fall back
to single bytes, and token entropy for its length.  Shouting, symbol noise, word lists and endless
repeats need more tokens for the same text, or fewer different ones.  The typical values are measured
over all documents, per language, as smooth curves over the length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..sources.files import read_table
from .storage import stored
from .tokens import PartMemory, gather, text_list, vocabulary
from .words import BY_SPACE_CASED, LINES, mix, pieces, shingles, split_words

#: A vocabulary of word pieces and one of byte sequences.
VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_50k.json")
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
#: A document is rejected if it is worse than typical by so many times the usual deviation.
BAND = 3.0
#: Texts of twice or half the length count so much less for a typical value.
LENGTH_DECAY = 8.0
#: A length with so many texts has a quarter of their weight in typical values; with fewer ever less, with more up to all.
THIN_DOCS = 20.0
#: Texts of all languages count for a language's typical values like so many texts of its own.
COMMON_DOCS = 10.0
#: Least deviation that counts, so that a group of near-identical texts does not reject all others.
LEAST_SPREAD = {"chars_per_token": 0.03, "token_entropy": 0.06, "byte_share": 0.01}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class _Pieces:
    """Ids of words by a vocabulary, and which ids are bytes that make no character by themselves."""

    def __init__(self, path: str):
        if path.endswith(".json"):
            model = Tokenizer.from_file(path)
            texts = model.decode_batch([[i] for i in range(model.get_vocab_size())])
            self.is_byte = np.array(["\ufffd" in text for text in texts])
            self.memory = PartMemory(lambda words: [np.asarray(e.ids, dtype=np.uint32) for e in model.encode_batch_fast(
                [f" {word}" for word in words], add_special_tokens=False)])
        else:
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
            self.memory = PartMemory(lambda words: [np.asarray(x, dtype=np.uint32)
                                                    for x in model.encode(words, num_threads=1)])


@lru_cache(maxsize=2)
def _word_pieces(path: str) -> _Pieces:
    return _Pieces(path)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values, rows given by the place of their first one."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[first[1:]] - total[first[:-1]]


def _again(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their row, and which are not a row's first such value."""
    _, first, inverse, counts = np.unique(mix(hashes + mix(rows.astype(np.uint64))), return_index=True,
                                          return_inverse=True, return_counts=True)
    later = np.ones(len(hashes), dtype=bool)
    later[first] = False
    return counts[inverse] > 1, later


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, their characters, symbols, repeated lines and repeated words of each text."""
    words = split_words(texts, BY_SPACE_CASED)
    n = np.diff(words.first)
    inside, offsets = words.data, words.offsets
    characters = (inside != 0) & ((inside & 0xC0) != 0x80)
    symbols = np.zeros(256, dtype=bool)
    symbols[list(SYMBOLS)] = True

    hashes, at = shingles(words, REPEAT_WINDOW)
    rows = np.searchsorted(words.first, at, side="right") - 1
    repeated, _ = _again(hashes, rows)
    cover = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + REPEAT_WINDOW, -1)

    lines = split_words(texts, LINES)
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_rows = lines.rows()[has_word]
    _, later = _again(lines.hashes[has_word], line_rows)
    return {"n_words": n, "word_chars": _sums(characters, offsets), "n_symbols": _sums(symbols[inside], offsets),
            "n_dup_lines": np.bincount(line_rows[later], minlength=len(n)),
            "n_repeat_words": _sums(np.cumsum(cover[:-1]) > 0, words.first)}


def token_figures(split: list[list[str]], path: str) -> dict[str, np.ndarray]:
    """Tokens of each text, given as words, its share of byte tokens and the entropy of its tokens in bits."""
    model = _word_pieces(path)
    pool, begins, sizes = model.memory.lookup([word for words in split for word in words])
    ids = gather(pool, begins, sizes).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(words) for words in split], dtype=np.int64)])
    ends = np.concatenate([[0], np.cumsum(sizes)])[first]
    n = np.diff(ends)
    rows = np.repeat(np.arange(len(split)), n)
    pairs, counts = np.unique(rows * len(model.is_byte) + ids, return_counts=True)
    inner = np.bincount(pairs // len(model.is_byte), weights=counts * np.log2(counts), minlength=len(split))
    some = np.maximum(n, 1)
    return {"n_tokens": n, "byte_share": _sums(model.is_byte[ids], ends) / some,
            "token_entropy": np.log2(some) - inner / some}


def _figure(name: str, vocabulary_number: int) -> str:
    return f"{name}_{vocabulary_number + 1}" if vocabulary_number else name


def measure(docs: DataFrame, paths: list[str]) -> DataFrame:
    """Counts and fertility of every whole text, with ``doc_id`` and ``lang``.  NULL has no words.

    Figures by the second vocabulary end in ``_2``, and so on.
    """
    whole = [*COUNTS, *(_figure("n_tokens", i) for i in range(len(paths)))]
    real = [_figure(name, i) for i in range(len(paths)) for name in ("byte_share", "token_entropy")]

    def figures(batches):
        for batch in batches:
            for piece in pieces(batch.column("text")):
                texts = batch.column("text")[piece]
                found, split = text_counts(texts), [text.split() for text in text_list(texts)]
                for i, path in enumerate(paths):
                    found |= {_figure(name, i): values for name, values in token_figures(split, path).items()}
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[piece], batch.column("lang")[piece],
                     *(pa.array(found[c].astype(np.int64)) for c in whole), *(pa.array(found[c]) for c in real)],
                    ["doc_id", "lang", *whole, *real])

    return docs.select("doc_id", "lang", "text").mapInArrow(
        figures, "doc_id long, lang string, " + ", ".join(f"{c} long" for c in whole) + ", "
                 + ", ".join(f"{c} double" for c in real)).withColumns(
        {_figure("chars_per_token", i): F.col("word_chars") / F.greatest(_figure("n_tokens", i), F.lit(1))
         for i in range(len(paths))})


def _typical(figures: DataFrame, names: dict[str, float]) -> DataFrame:
    """Median and usual deviation (half the middle 68 %) of each figure at every ``language`` and ``length_class``.

    ``names`` gives the figures and their least deviations.  Medians follow a line through those of neighbouring
    lengths, each weighted by its texts and nearness, so that thin classes lean on fuller ones.
    """
    cuts = [F.percentile_approx(c, [0.16, 0.5, 0.84], 2000).alias(c) for c in names]
    groups = stored(figures.groupBy("language", "length_class").agg(F.count("*").alias("docs"), *cuts), "length-classes")
    x = F.col("near_class") - F.col("length_class")
    support = F.col("docs") * F.pow(F.col("docs") / (F.col("docs") + THIN_DOCS), F.lit(2.0))
    weight = support * F.pow(F.lit(LENGTH_DECAY), -F.abs(x))
    sums = (groups.select("language", "length_class").join(groups.withColumnRenamed("length_class", "near_class"), "language")
            .groupBy("language", "length_class").agg(
                F.sum(weight).alias("texts"), F.sum(weight * x).alias("x"), F.sum(weight * x * x).alias("xx"),
                *(F.sum(weight * F.col(c)[1]).alias(f"{c}_y") for c in names),
                *(F.sum(weight * x * F.col(c)[1]).alias(f"{c}_xy") for c in names),
                *(F.sum(weight * (F.col(c)[2] - F.col(c)[0]) / 2).alias(f"{c}_spread") for c in names)))
    xx = F.col("xx") + 1  # flattens lines that few texts support
    return sums.select("language", "length_class", "texts", *(
        F.struct(((xx * F.col(f"{c}_y") - F.col("x") * F.col(f"{c}_xy")) / (F.col("texts") * xx - F.col("x") * F.col("x")))
                 .alias("middle"), F.greatest(F.col(f"{c}_spread") / F.col("texts"), F.lit(least)).alias("spread")).alias(c)
        for c, least in names.items()))


def judge(docs: DataFrame, paths: list[str] | None = None, band: float = BAND) -> DataFrame:
    """Every document's counts and figures, and ``typical``: it fits the vocabularies like its language does.

    Only deviations to the worse count: fewer characters per token, less entropy, more byte tokens.  Each is
    measured in usual deviations, and their root sum of squares, averaged over the vocabularies, has to stay
    within ``band``.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; other columns are ignored.  Typical values depend on the
    language and smoothly on the length; a NULL language is one of its own.  The fewer texts a language has near a
    length, the more its values lean on those of all languages.  A text without words is typical of nothing: it has
    no tokens, and ``typical`` is false.  Repeated rows are judged one by one.
    """
    paths = paths or [vocabulary(name) for name in VOCABULARIES]
    names = {_figure(c, i): least for i in range(len(paths)) for c, least in LEAST_SPREAD.items()}
    size = F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")
    figures = stored(measure(docs, paths).withColumn("length_class", size)
                     .withColumn("language", F.coalesce(F.concat(F.lit("in "), "lang"), F.lit("unknown"))), "fertility")
    some = figures.filter("n_tokens > 0")
    common = _typical(some.withColumn("language", F.lit("all")), names).select(
        "length_class", *(F.col(c).alias(f"common_{c}") for c in names))
    own = F.col("texts") / (F.col("texts") + COMMON_DOCS)
    # A small table, so Spark sends it to all tasks and no length or language gathers in one.
    bands = stored(_typical(some, names).join(common, "length_class").select("language", "length_class", *(
        F.struct(*((own * F.col(c)[part] + (1 - own) * F.col(f"common_{c}")[part]).alias(part)
                   for part in ("middle", "spread"))).alias(f"usual_{c}") for c in names)), "fertility-bands")

    def worse(c: str) -> Column:
        usual = F.col(f"usual_{c}")
        sign = 1 if c.startswith("byte_share") else -1
        return F.pow(F.greatest(sign * (F.col(c) - usual["middle"]) / usual["spread"], F.lit(0.0)), 2)

    distance = F.sqrt(sum((worse(c) for c in names), F.lit(0.0)) / len(paths))
    typical = (F.col("n_tokens") > 0) & (distance <= band)
    return figures.join(bands, ["language", "length_class"], "left").select(
        "doc_id", "lang", *COUNTS, *(_figure("n_tokens", i) for i in range(len(paths))), *names, typical.alias("typical"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Basic text rules and the fertility verdict for every document.

    Base rules reject texts of fewer than 10 words, and those with over a fifth of their words in
    5-word runs that repeat.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = judge(read_table(spark, folder, "documents"))
    figures = [c for c in judged.columns if c not in ("doc_id", "lang", "typical", *COUNTS)]
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.col("typical")).alias("kept"),
                         *figures)
